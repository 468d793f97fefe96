"""Mixing sources to target weights by exact word budgets.

Every document draws a random key from a hash.  Sorted by it within each source, the
documents are taken until the source's budget is spent: whole rounds first where the
budget exceeds the source, then the beginning of one more round.  The sort deals
ranges to partitions, and running sums are a partition's own plus what lies before it,
so no source, however large, has to fit into one task.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.texts import WORD, free_name, row_key, word_count
from playledger.session import checkpointed

SEED = 7


def _running(rows: DataFrame, group: list[str], order: list[str], value: str) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over earlier rows of the same ``group``, in ``order``."""
    dealt = checkpointed(rows.repartitionByRange(*group, *order).withColumn("_at", F.spark_partition_id()))
    totals = dealt.groupBy(*group, "_at").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    within = Window.partitionBy(*group, "_at").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = dealt.withColumn("_own", F.coalesce(F.sum(value).over(within), F.lit(0)))
    same = [own[c].eqNullSafe(starts[c]) for c in [*group, "_at"]]
    return own.join(starts, same).select(*[own[c] for c in rows.columns], (F.col("_own") + F.col("_start")).alias("before"))


def source_targets(sizes: DataFrame, most: int = 3) -> DataFrame:
    """source, source_size and target (double) for rows of source and size.

    Sources in the order of their code points, null last, weigh 1, 2, 3, 1, 2, ...  They
    share the sum of all sizes by weight, but none gets over ``most`` times its own size;
    what that leaves goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("last", F.col("source").isNull().cast("int"))
    ranked = _running(totals.withColumn("one", F.lit(1)).withColumn("all", F.lit(1)), ["all"], ["last", "source"], "one")
    weighed = checkpointed(ranked.select("source", "source_size", (F.col("before") % 3 + 1).alias("weight")))
    # All targets are the lesser of the cap and weight * level.  Raise the level until it spends everything.
    whole = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        full = F.col("source_size") * most < F.col("weight") * level
        now = weighed.agg(
            F.sum(F.when(full, 1).otherwise(0)).alias("capped"),
            F.sum(F.when(full, F.col("source_size") * most).otherwise(0)).alias("spent"),
            F.sum(F.when(~full, F.col("weight")).otherwise(0)).alias("weights"),
        ).first()
        if now["capped"] == capped or not now["weights"]:
            break
        capped, level = now["capped"], (whole - now["spent"]) / now["weights"]
    target = F.least((F.col("source_size") * most).cast("double"), F.col("weight") * F.lit(float(level)))
    return weighed.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, size, source_size, target and taken (words of the row that the mix takes, repeats counted).

    A source's taken words add up to its target, rounded.  The last document taken may be
    taken in part.  Null and empty texts have size 0 and are never taken.  Repeated rows
    are rows of their own; which of them is cut doesn't matter.  ``keep`` must tell
    documents apart for a rerun to take the same ones.
    """
    key = F.xxhash64(F.lit(SEED), *[v for c in keep for v in (F.col(c), F.col(c).isNull())])
    sizes = checkpointed(docs.select(F.struct(*keep).alias("row"), "source", word_count().alias("size"), key.alias("key")))
    targets = checkpointed(source_targets(sizes))
    ordered = _running(sizes, ["source"], ["key", "row", "size"], "size")
    targets = targets.withColumnRenamed("source", "_source")
    budget = F.round("target").cast("long")
    rounds = F.floor(budget / F.greatest("source_size", F.lit(1)))
    rest = budget - rounds * F.col("source_size")
    part = F.least(F.greatest(rest - F.col("before"), F.lit(0)), F.col("size"))
    return ordered.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "row.*", "size", "source_size", "target", (rounds * F.col("size") + part).cast("long").alias("taken")
    )


def first_words(text: str, n: int) -> str:
    """``text`` up to the end of its ``n``-th word."""
    end = 0
    for _, word in zip(range(n), re.finditer(WORD, text)):
        end = word.end()
    return text[:end]


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: repeated, left out, or, once per source at most, cut after a word.

    Null and empty texts take no part in the mix and are left out.
    """
    row, taken, size, copies = (free_name(docs, n) for n in ("_row", "_taken", "_size", "_copies"))
    marked = docs.withColumn(row, row_key(docs))
    mix = mix_sources(marked.select("source", "text", F.col(row).alias("id")), ["id"])
    # Identical rows are one row that is taken as often as all of them.
    taken_rows = mix.groupBy(F.col("id").alias(row)).agg(
        F.sum("taken").alias(taken), F.first("size").alias(size), F.count(F.lit(1)).alias(copies)
    )
    kept = marked.join(checkpointed(taken_rows.where(F.col(taken) > 0)), row)
    kept = kept.where(F.col(copies) == 1).unionByName(kept.where(F.col(copies) > 1).dropDuplicates([row]))

    @F.pandas_udf("string")
    def beginning(text: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([first_words(t, k) if k else None for t, k in zip(text, n)])

    whole = F.floor(F.col(taken) / F.col(size)).cast("int")
    texts = F.concat(F.array_repeat("text", whole), F.array(beginning("text", F.col(taken) % F.col(size))))
    given = kept.withColumn("text", F.explode(F.filter(texts, lambda t: t.isNotNull())))
    return given.select(*docs.columns)
