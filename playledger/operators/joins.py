"""Joins against the catalogue that stay safe when one key holds a large share of rows.

The catalogue side is broadcast only after its row count is proven to be below a
bound.  Beyond the bound the join is a shuffle join in which keys that are hot on
the large side are split over several tasks: their large-side rows get a salt and
the few matching catalogue rows are replicated once per salt value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from playledger.session import checkpointed

# Rows and bytes of a side that may be broadcast; the check reads a bounded prefix.
BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Rows of one key that one task should handle at most before the key is split.
HOT_KEY_ROWS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True if ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def _row_bytes(df: DataFrame) -> Column:
    """Approximate in-memory bytes of a row: text lengths plus fixed-width fields."""
    size = F.lit(16)
    for field in df.schema.fields:
        name = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            size = size + F.coalesce(F.octet_length(name), F.lit(0)) + F.lit(8)
        else:
            size = size + F.lit(8)
    return size


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True if ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes.

    One pass over at most ``max_rows + 1`` rows measures both, so the check itself
    stays bounded however large ``df`` is.
    """
    if max_rows <= 0:
        return False
    probe = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).first()
    return probe["n"] <= max_rows and (probe["b"] or 0) <= max_bytes


def catalogue_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    hot_key_rows: int = HOT_KEY_ROWS,
    distinct: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Inner equi-join of ``big`` and ``small`` on same-named ``keys``.

    Both inputs must already carry the key columns under the same names.  Null keys
    never match.  Every matching pair is returned once.  Set ``distinct`` if no two rows
    of ``big`` are equal, as after an aggregation, and ``unique`` if no two agree in ``keys``:
    no key is hot then, and ``big`` is computed once rather than first for its hot keys.
    """
    if fits_broadcast(small, broadcast_max_rows):
        return big.join(F.broadcast(small), keys, "inner")
    if unique:
        return big.join(small.hint("shuffle_merge"), keys, "inner")
    return salted_join(big, small, keys, hot_key_rows, distinct)


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], hot_key_rows: int, distinct: bool = False) -> DataFrame:
    """Shuffle join that spreads each hot key of ``big`` over several tasks."""
    non_null = F.lit(True)
    for k in keys:
        non_null = non_null & F.col(k).isNotNull()
    # Pre-aggregated per key on the map side; hot keys are few by construction
    # (at most total rows / hot_key_rows of them), so they are safe to broadcast.
    # Written once (it feeds both sides) so the large side is aggregated a single time.
    hot = checkpointed(
        big.where(non_null)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > hot_key_rows)
        .select(*keys, F.ceil(F.col("_rows") / F.lit(hot_key_rows)).cast("int").alias("_fan"))
    )
    # A task that is repeated must send each row to the same salt.  Distinct rows are told
    # apart by their content, since the order of aggregated rows may change; others by
    # their position in the input split, which stays the same for stored tables.
    row_tag: Column = F.xxhash64(*[F.col(f"`{c}`") for c in big.columns] if distinct else [F.monotonically_increasing_id()])
    big_salted = big.join(F.broadcast(hot), keys, "left").select(
        *[F.col(c) for c in big.columns],
        F.when(F.col("_fan").isNull(), F.lit(0)).otherwise(F.pmod(row_tag, F.col("_fan"))).cast("int").alias("_salt"),
    )
    small_salted = small.join(F.broadcast(hot), keys, "left").select(
        *[F.col(c) for c in small.columns],
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_fan"), F.lit(1)) - 1)).alias("_salt"),
    )
    # The size check already ruled out a broadcast of the catalogue side.
    return big_salted.join(small_salted.hint("shuffle_merge"), [*keys, "_salt"], "inner").drop("_salt")
