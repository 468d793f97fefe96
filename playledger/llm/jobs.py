"""Ready-made jobs over the tables of a data folder: each takes (spark, folder) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm import alignment, chat, credentials, languages, mixing, outliers, pieces, simhash, subwords, token_counts, topk, toxicity
from playledger.llm.labelled import fold, labelled_sample
from playledger.sources.tables import read_table

#: Labelled documents per label or language that a classifier learns from at most.
QUALITY_EXAMPLES = 2000
TOXIC_EXAMPLES = 4000
LANGUAGE_EXAMPLES = 400
TOKEN_LIMIT = 2048


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file from ``folder``, or from the folder that TOKENIZER_DIR names."""
    return pieces.read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def quality_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the base rules and are no outliers of their language and source."""
    return outliers.judge_quality(read_table(spark, root, "documents")).select(
        "doc_id", *outliers.COUNTS, "base_failed", "kept", "distance"
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by a classifier learned from labelled ones; a fourth of the labels is held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    learn = fold("doc_id", 4) != 2
    settings = subwords.Settings()
    sample = subwords.part_shares(labelled_sample(docs, labels, "quality", learn, QUALITY_EXAMPLES), ["label"], settings)
    examples = sorted((bytes(r["parts"]), bytes(r["shares"]), r["label"]) for r in sample.toLocalIterator())
    prior = labels.where(learn).agg(F.avg("quality")).first()[0]
    scored = subwords.score(docs, subwords.train(examples, 0.5 if prior is None else prior, settings), ["doc_id"])
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-copies among the documents: three-word shingles, linked at two differing bits or fewer."""
    found = simhash.near_copies(read_table(spark, root, "documents"), shingle_words=3, max_bits=2)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def toxicity_model(spark: SparkSession, root: str, docs: DataFrame) -> toxicity.Model:
    """Letters as they follow each other in ``docs``, and evidence from the labelled documents of ``root``."""
    sample = labelled_sample(read_table(spark, root, "documents"), read_table(spark, root, "labels"), "toxic", fold("doc_id", 5) != 0, TOXIC_EXAMPLES)
    return toxicity.fit(sample, toxicity.letter_costs(docs))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document after undoing disguises; a fifth of the labels is held out."""
    docs = read_table(spark, root, "documents")
    scored = toxicity.score(docs, toxicity_model(spark, root, docs), ["doc_id"])
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repaired_chats(spark: SparkSession, root: str) -> DataFrame:
    """All conversations with legal turns, rendered turn by turn."""
    return chat.render_chats(read_table(spark, root, "conversations"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """How many pieces each document encodes to, and digests of the ids and of the text they decode to."""
    coded = pieces.encode_texts(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"), ["doc_id"])
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        pieces.ids_digest().alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    return mixing.mix_sources(read_table(spark, root, "documents"), ["doc_id"])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = credentials.find_secrets(read_table(spark, root, "documents"), ["doc_id"])
    base = F.filter("spans", lambda s: s["kind"] != "format")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, ("assign", "access", "hex")), F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = topk.whole_vectors(read_table(spark, root, "embeddings"))
    return topk.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed the token limit."""
    counted = token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), ["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in every document."""
    files = map(tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align_tokens(read_table(spark, root, "documents"), *files, ["doc_id"])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the others; a fourth of the documents is held out."""
    docs = read_table(spark, root, "documents")
    model = languages.fit(docs, fold("doc_id", 4) != 2, LANGUAGE_EXAMPLES)
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return languages.name_languages(docs, model, ["doc_id"]).withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
