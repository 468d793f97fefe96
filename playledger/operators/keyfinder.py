"""Finding the smallest sets of columns that identify the rows of a table.

Two different rows tell which columns they differ in, and every key must hold one of these
columns.  The smallest sets that do so for all differences seen so far are tried out on
the table: a set that fails brings new differences, one that holds is a key.  So only a few
sets are ever counted, however many columns there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.session import checkpointed

# Rows from which differences are learned before the whole table is tried.
FIRST_ROWS = 20_000
# Pairs of rows looked up per set that fails.
PAIRS = 1_000
# One in so many groups of equal values is looked at before all of them are.
GROUPS = 16


def _smallest_hitting(differences: set[int], columns: int) -> set[int]:
    """All minimal sets of columns, as bits, that share one with every difference."""
    found = {0}
    for seen in differences:
        grown = {s if s & seen else s | 1 << i for s in found for i in range(columns) if seen >> i & 1}
        found = {s for s in grown if not any(o != s and o & s == o for o in grown)}
    return found


def _differences(rows: DataFrame, sets: set[int], one_in: int = 1, exact: bool = False) -> set[tuple[int, int]]:
    """(set, difference) for the sets that don't identify the rows: columns in which rows differ that agree in the set.

    Groups keep only the numbers of two of their rows, and some groups of each set are enough
    to show that it fails, so that only the rows of these are looked up.  Rows are grouped by a
    hash of their values, which is shorter.  Sets for which only different values with equal
    hashes turn up are tried again with ``exact`` values.  Of ``one_in`` groups only one is formed,
    with all of its rows.
    """
    columns = [c for c in rows.columns if c != "row"]
    pairs = []
    for tried in sorted(sets):
        held = [c for i, c in enumerate(columns) if tried >> i & 1]
        part = rows.where(F.pmod(F.xxhash64(*held), F.lit(one_in)) == 0) if held and one_in > 1 else rows
        groups = part.groupBy(*held) if exact or not held else part.groupBy(F.xxhash64(*held).alias("hash"))
        ends = groups.agg(F.min("row").alias("a"), F.max("row").alias("b")).where("a < b").limit(PAIRS)
        pairs.append(ends.select(F.lit(tried).alias("tried"), "a", "b"))
    ends = checkpointed(reduce(DataFrame.unionByName, pairs)).select("*", F.explode(F.array("a", "b")).alias("row"))
    whole = F.struct(*columns)
    found = rows.join(F.broadcast(ends), "row").groupBy("tried", "a", "b").agg(F.min(whole).alias("x"), F.max(whole).alias("y"))
    bits = [F.when(F.col(f"x.{c}").eqNullSafe(F.col(f"y.{c}")), 0).otherwise(1 << i) for i, c in enumerate(columns)]
    seen = {(r["tried"], r["seen"]) for r in found.select("tried", sum(bits, F.lit(0)).alias("seen")).distinct().collect()}
    shown = {(tried, difference) for tried, difference in seen if not tried & difference}
    unclear = {tried for tried, _ in seen} - {tried for tried, _ in shown}
    return shown | (_differences(rows, unclear, one_in, exact=True) if unclear else set())


def _keys(rows: DataFrame, differences: set[int], parts: tuple[int, ...] = (1,)) -> set[int]:
    """The minimal keys of ``rows`` as bits; differences met on the way are added to ``differences``.

    Sets are tried on one in so many groups as ``parts`` says, in turn, until some of them fail.
    """
    keys: set[int] = set()
    while new := _smallest_hitting(differences, len(rows.columns) - 1) - keys:
        for one_in in parts:
            if failed := _differences(rows, new, one_in):
                break
        if one_in == 1:
            keys |= new - {tried for tried, _ in failed}
        differences |= {seen for _, seen in failed}
    return keys


def table_keys(table: DataFrame) -> list[str]:
    """The minimal keys of ``table``, each as column names joined by commas in the order of the table.

    Equal rows count as one and null equals null.  Only sets of columns reach the driver.
    Differences are first learned from some of the rows and then from some of the groups of
    equal values, which rules out most sets before all rows are grouped by the others.
    """
    names = table.columns
    rows = checkpointed(table.distinct().toDF(*[f"c{i}" for i in range(len(names))]).withColumn("row", F.monotonically_increasing_id()))
    differences: set[int] = set()
    # Only the first partition has numbers this low, so the limit doesn't gather rows of all partitions.
    _keys(checkpointed(rows.where(F.col("row") < FIRST_ROWS).limit(FIRST_ROWS)), differences)
    keys = _keys(rows, differences, (GROUPS, 1))
    if keys == {0}:  # fewer than two rows: every column identifies them
        return list(names)
    return sorted(",".join(n for i, n in enumerate(names) if key >> i & 1) for key in keys)


def discover_table_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_columns) for every minimal key of some tables."""
    spark = next(iter(tables.values())).sparkSession
    found = [(name, key) for name, table in tables.items() for key in table_keys(table)]
    return spark.createDataFrame(found, "table_name string, key_columns string")
