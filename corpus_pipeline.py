"""From raw documents to tokens: filter, de-duplicate, redact, mix and encode, one stage after the other.

Every stage gets the documents that the one before it kept, and returns documents; the
last returns their tokens.  ``run`` writes each stage's result to the shared folder that
the session names in ``spark.checkpoint.dir``, so a lost executor never costs more than
part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm import credentials, jobs, mixing, pieces, simhash, toxicity
from playledger.llm.texts import free_name
from playledger.session import new_work_dir
from playledger.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under one half for toxicity; the labels of ``sf_dir`` teach the score."""
    name = free_name(docs, "_toxicity")
    scored = toxicity.score(docs, jobs.toxicity_model(spark, sf_dir, docs), docs.columns, name)
    return scored.where(F.col(name) < 0.5).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced."""
    return credentials.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, lang, source, the ids of each text, their number, and whether decoding gives the text again."""
    coded = pieces.encode_texts(docs, jobs.tokenizer_file("piece_bpe_32k.model"), ["doc_id", "lang", "source", "text"])
    intact = F.coalesce("text", F.lit("")) == F.col("decoded")
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), intact.alias("intact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
