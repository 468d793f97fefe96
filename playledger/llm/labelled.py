"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_label: int) -> DataFrame:
    """doc_id, text and ``label`` (0 or 1) of up to ``per_label`` documents for each label, by the order of a hash.

    ``learn`` says which rows of ``labels`` may be used.  Rows without id or label are left
    out, and so are ids that occur with several labels.
    """
    usable = labels.where(learn & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    single = usable.groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_most")).where(F.col("label") == F.col("_most"))
    pick = lambda value: single.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
    chosen = pick(0).unionByName(pick(1)).select("doc_id", "label")
    # At most twice per_label rows of two numbers.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
