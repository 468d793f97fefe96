"""Previous and next rows within an ordered sequence, without putting a whole
sequence in one task.

A window partitioned by a listener or a session puts all of that key's rows into
one task; one heavy key would make one task as large as its share of the data.
Here each sequence is cut into buckets (for example hours of event time, or
blocks of positions in a session).  Windows run within (key, bucket), so a task
holds at most one bucket.  A small summary with one row per (key, bucket) — its
first and last row — then supplies the neighbours of each bucket's first and last
row, taken from the nearest non-empty bucket before and after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(
    df: DataFrame,
    keys: list[str],
    bucket: Column,
    order: list[Column],
    values: list[str],
) -> DataFrame:
    """Add ``prev_<v>``/``next_<v>`` for each value column and ``_has_prev``/``_has_next``.

    ``order`` must sort ascending into the wanted order and must be monotone with
    ``bucket`` (every row of a bucket sorts after every row of an earlier bucket).
    Rows that tie on every order column get an arbitrary but consistent order.
    """
    sort_key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    payload = F.struct(*[F.col(v) for v in values])
    base = df.select("*", bucket.alias("_bucket"), sort_key.alias("_sort"), payload.alias("_val"))
    local = Window.partitionBy(*keys, "_bucket").orderBy("_sort")
    base = base.select(
        "*",
        F.lag("_val").over(local).alias("_lag"),
        F.lead("_val").over(local).alias("_lead"),
        F.row_number().over(local).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys, "_bucket")).alias("_n"),
    )
    # One row per (key, bucket): its first and last value in sequence order.
    ends = base.groupBy(*keys, "_bucket").agg(
        F.min_by("_val", "_sort").alias("_first"),
        F.max_by("_val", "_sort").alias("_last"),
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    ends = ends.select(
        *keys, "_bucket",
        F.lag("_last").over(across).alias("_prev_bucket_last"),
        F.lead("_first").over(across).alias("_next_bucket_first"),
    )
    joined = base.join(ends, [*keys, "_bucket"])
    prev = F.when(F.col("_rn") == 1, F.col("_prev_bucket_last")).otherwise(F.col("_lag"))
    nxt = F.when(F.col("_rn") == F.col("_n"), F.col("_next_bucket_first")).otherwise(F.col("_lead"))
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[prev.getField(v).alias(f"prev_{v}") for v in values],
        *[nxt.getField(v).alias(f"next_{v}") for v in values],
        prev.isNotNull().alias("_has_prev"),
        nxt.isNotNull().alias("_has_next"),
    )
    return out


def with_running_total(df: DataFrame, keys: list[str], bucket: Column, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and including each row, per key in the order of ``order``.

    Rows of a key must differ in ``order``, and ``bucket`` must be monotone with it.  Sums
    run within (key, bucket); one row per bucket carries the total of all earlier buckets.
    """
    base = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = base.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_sum")).select(
        *keys, "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carried")
    )
    local = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = base.withColumn("_local", F.sum(value).over(local)).join(carried, [*keys, "_bucket"])
    return summed.select(*df.columns, (F.col("_local") + F.col("_carried")).alias(name))


def with_last_known(df: DataFrame, keys: list[str], bucket: Column, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the latest ``value`` that isn't null up to and including each row, per key.

    ``bucket`` must be monotone with ``order``.  Values are looked for within (key, bucket);
    one row per bucket carries on the last value of the buckets before.
    """
    base = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    place = F.when(F.col(value).isNotNull(), F.struct(*order))
    carried = base.groupBy(*keys, "_bucket").agg(F.max_by(value, place).alias("_end")).select(
        *keys, "_bucket", F.last("_end", ignorenulls=True).over(before).alias("_carried")
    )
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = base.withColumn("_local", F.last(value, ignorenulls=True).over(local)).join(carried, [*keys, "_bucket"])
    return found.select(*df.columns, F.coalesce("_local", "_carried").alias(name))
