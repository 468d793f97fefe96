"""Sliced reads: a table read in parallel slices by a value range or by bounds.

The same slice predicates serve two sources.  For a database, Spark's JDBC reader
opens one connection per slice, so the slices are read in parallel and each slice's
filter runs inside the database.  For a DataFrame (for example a Parquet table) each
slice is a filtered scan whose predicate reaches the file reader.
"""

from __future__ import annotations

import math

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return repr(value)


def range_predicates(column: str, lower, upper, n: int) -> list[str]:
    """``n`` slices of ``[lower, upper]`` covering every value once; NULLs go first.

    The first slice is open below and the last open above, so values outside the
    bounds (and NULL) are still read exactly once.
    """
    if lower is None or upper is None or n <= 1 or upper <= lower:
        return ["1 = 1"]
    n = min(n, int(upper - lower) + 1) if isinstance(lower, int) else n
    stride = (upper - lower) / n
    cuts = [lower + stride * i for i in range(1, n)]
    if isinstance(lower, int):
        cuts = sorted({math.ceil(c) for c in cuts})
    preds = [f"{column} < {_literal(cuts[0])} OR {column} IS NULL"]
    for lo, hi in zip(cuts, cuts[1:]):
        preds.append(f"{column} >= {_literal(lo)} AND {column} < {_literal(hi)}")
    preds.append(f"{column} >= {_literal(cuts[-1])}")
    return preds


def bound_predicates(column: str, bounds: list) -> list[str]:
    """Ranges between consecutive bounds: half-open, except the last, which is closed.

    Rows outside every range (including NULL) are not read.
    """
    if len(bounds) < 2:
        raise ValueError("need at least two bounds")
    preds = []
    last = len(bounds) - 2
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        op = "<=" if i == last else "<"
        preds.append(f"{column} >= {_literal(lo)} AND {column} {op} {_literal(hi)}")
    return preds


def scan_by_predicates(df: DataFrame, predicates: list[str]) -> DataFrame:
    """Union of one filtered scan per slice predicate."""
    slices = [df.where(F.expr(p)) for p in predicates]
    return reduce(DataFrame.unionByName, slices)


def read_jdbc_by_range(
    spark: SparkSession, url: str, table: str, column: str, n: int, properties: dict | None = None
) -> DataFrame:
    """Read a database table in ``n`` parallel slices of ``column``'s value range.

    The bounds come from a MIN/MAX query run in the database.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds", properties=props
    ).first()
    return spark.read.jdbc(url, table, predicates=range_predicates(column, bounds[0], bounds[1], n), properties=props)


def read_jdbc_by_bounds(
    spark: SparkSession, url: str, table: str, column: str, bounds: list, properties: dict | None = None
) -> DataFrame:
    """Read a database table in slices bounded by ``bounds`` (see ``bound_predicates``)."""
    return spark.read.jdbc(url, table, predicates=bound_predicates(column, bounds), properties=dict(properties or {}))


def read_sql_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """Run ``sql`` inside the database and return its rows as a DataFrame."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
