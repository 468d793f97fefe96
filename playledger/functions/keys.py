"""Surrogate keys and dense numbering without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_OFFSET_BITS = 33
_OFFSET_MASK = (1 << _OFFSET_BITS) - 1


def add_surrogate_key(df: DataFrame, name: str = "songplay_id", base: int = 0) -> DataFrame:
    """Unique, non-negative 64-bit ids computed where each row is produced.

    The id packs the partition number and the row's offset in it, so no shuffle or
    global ordering is needed.  Values are unique but not dense; persist the result
    to keep them fixed.
    """
    return df.select((F.monotonically_increasing_id() + F.lit(base)).alias(name), "*")


def add_dense_index(df: DataFrame, name: str, base: int = 0) -> DataFrame:
    """Number rows ``base, base+1, ...`` in partition order, without gaps.

    Per-partition row counts (one small row per partition) are summed into starting
    offsets and broadcast back, so the numbering stays distributed.  The input should
    be deterministic (a checkpointed or stored table) so that recomputation gives the
    same numbers.
    """
    tagged = df.select(
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_OFFSET_MASK)).alias("_off"),
        "*",
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"),
    ).fillna(0, subset=["_start"])
    out = tagged.join(F.broadcast(starts), "_pid").select(
        (F.lit(base) + F.col("_start") + F.col("_off")).cast("bigint").alias(name),
        *[F.col(c) for c in df.columns],
    )
    return out
