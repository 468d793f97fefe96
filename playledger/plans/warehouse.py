"""A warehouse folder of published runs, reports and report history.

Layout under ``root``::

    runs/<run_id>/<table>/        one Parquet folder per star table
    reports/<report_id>/          gzip Parquet reports
    _published/                   ledger: one row for what is published together, appended last
    report_history/run_id=<id>/   archived reports, one partition per run id

A run or report becomes visible only when its ledger row is written, after all of
its tables are committed, so a failed build never changes what readers see and
nothing is ever deleted or overwritten in place.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from playledger.operators.checks import try_read_parquet
from playledger.schemas import ALL_TABLES

LEDGER = "_published"


def _stamp() -> str:
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ")


def utc_run_id(when: _dt.datetime | None = None) -> str:
    """A UTC run id such as ``20240101T000000Z``."""
    when = when or _dt.datetime.now(_dt.timezone.utc)
    return when.astimezone(_dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def _append_ledger(spark: SparkSession, path: str, row: dict) -> None:
    # A one-row file: its commit is the single atomic step that publishes.
    spark.createDataFrame([row]).coalesce(1).write.mode("append").parquet(path)


def _latest(spark: SparkSession, path: str, id_col: str) -> dict | None:
    ledger = try_read_parquet(spark, path)
    if ledger is None:
        return None
    rows = ledger.where(F.col(id_col) != "").orderBy(F.col("published_at").desc(), F.col(id_col).desc()).limit(1).collect()
    return rows[0].asDict() if rows else None


def run_path(root: str, run_id: str, table: str | None = None) -> str:
    base = f"{root}/runs/{run_id}"
    return base if table is None else f"{base}/{table}"


def new_run_id() -> str:
    return f"{_stamp()}-{uuid.uuid4().hex[:8]}"


def write_tables(root: str, run_id: str, tables: dict[str, DataFrame]) -> None:
    """Write tables into a run's folder at the same time; the first failure is raised once all ended."""

    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        df.write.mode("errorifexists").parquet(run_path(root, run_id, name))

    with ThreadPoolExecutor(max_workers=max(len(tables), 1)) as pool:
        for result in [pool.submit(write, item) for item in tables.items()]:
            result.result()


def publish(spark: SparkSession, root: str, run_id: str = "", report_id: str = "") -> None:
    """Make a completely written run, a report, or both at the same moment the latest ones."""
    _append_ledger(spark, f"{root}/{LEDGER}", {"run_id": run_id, "report_id": report_id, "published_at": _stamp()})


def publish_run(
    spark: SparkSession,
    root: str,
    star: dict[str, DataFrame],
    run_id: str | None = None,
    checked_first: tuple[str, ...] = ("users", "songs"),
) -> str:
    """Write every table of ``star`` into a new run folder, then publish the run.

    Tables whose rows are validated while written (``checked_first``: a bad user id
    or a missing title fails them) are written before the others, so a rejected
    load stops before the remaining tables are written.  If any write fails the
    exception propagates and the ledger is untouched, so the run is never visible.
    """
    run_id = run_id or new_run_id()
    write_tables(root, run_id, {n: df for n, df in star.items() if n in checked_first})
    write_tables(root, run_id, {n: df for n, df in star.items() if n not in checked_first})
    publish(spark, root, run_id)
    return run_id


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest published run id, or None when nothing is published."""
    row = _latest(spark, f"{root}/{LEDGER}", "run_id")
    return row["run_id"] if row else None


def read_run_table(spark: SparkSession, root: str, run_id: str, table: str) -> DataFrame:
    return spark.read.parquet(run_path(root, run_id, table))


def row_counts(spark: SparkSession, root: str, run_id: str, names: list[str]) -> DataFrame:
    """(table_name, row_count) of a run's tables, counted by Spark from the files."""
    out = None
    for name in names:
        part = read_run_table(spark, root, run_id, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def write_report(spark: SparkSession, root: str, report: DataFrame) -> str:
    """Save a report as gzip Parquet and make it the current report atomically."""
    report_id = save_report(root, report)
    publish(spark, root, report_id=report_id)
    return report_id


def save_report(root: str, report: DataFrame) -> str:
    """Write a report as gzip Parquet without making it the current one."""
    report_id = new_run_id()
    report.write.mode("errorifexists").option("compression", "gzip").parquet(f"{root}/reports/{report_id}")
    return report_id


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The current report (the last one published)."""
    row = _latest(spark, f"{root}/{LEDGER}", "report_id")
    if row is None:
        raise FileNotFoundError(f"no report has been published under {root}")
    return spark.read.parquet(f"{root}/reports/{row['report_id']}")


def history_path(root: str) -> str:
    return f"{root}/report_history"


def archive_report(spark: SparkSession, root: str, report: DataFrame, run_id: str) -> DataFrame:
    """Store a report in the history under ``run_id``; only that run is replaced.

    Dynamic partition overwrite rewrites the ``run_id=<id>`` partition and leaves
    every other run untouched; the current report stays in place.
    """
    (
        report.select("title", "count", F.lit(run_id).alias("run_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(history_path(root))
    )
    return read_history(spark, root, run_id)


def read_history(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    hist = spark.read.parquet(history_path(root))
    if run_id is not None:
        hist = hist.where(F.col("run_id") == F.lit(run_id))
    return hist.select(F.col("run_id").cast("string").alias("run_id"), "title", "count")


def reset_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> str:
    """Publish a run whose tables exist with their declared schemas and no rows.

    Earlier runs stay on disk and readable by id; readers of the latest run now see
    empty tables, so the next daily job rebuilds.  Nothing is dropped in place.
    """
    names = names or list(ALL_TABLES)
    empty = {n: spark.createDataFrame([], ALL_TABLES[n]) for n in names}
    return publish_run(spark, root, empty)


def reset_report(spark: SparkSession, root: str) -> DataFrame:
    """Reset all tables and tell, per table, its rows before (null if it didn't exist), its rows now and its columns."""
    old = latest_run(spark, root)
    held = {n: try_read_parquet(spark, run_path(root, old, n)) if old else None for n in ALL_TABLES}
    before = {n: None if df is None else df.count() for n, df in held.items()}
    new = reset_tables(spark, root)
    rows = []
    for name in ALL_TABLES:
        now = read_run_table(spark, root, new, name)
        rows.append((name, before[name], now.count(), len(now.columns)))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, row_count bigint, column_count int")


def conform_to_schema(df: DataFrame, schema: StructType, columns: list[str] | None = None) -> DataFrame:
    """Bind ``df``'s columns to ``schema`` and cast them, failing on a value that cannot convert.

    Without ``columns`` the columns bind by position; with it, ``df``'s columns fill
    the named target columns in order and the other target columns are null.
    """
    names = [f.name for f in schema.fields]
    if columns is None:
        if len(df.columns) != len(names):
            raise ValueError(f"expected {len(names)} columns, got {len(df.columns)}")
        sources = dict(zip(names, df.columns))
    else:
        unknown = set(columns) - set(names)
        if unknown or len(columns) != len(df.columns):
            raise ValueError(f"cannot bind {df.columns} to {columns}")
        sources = dict(zip(columns, df.columns))
    out = []
    for field in schema.fields:
        if field.name not in sources:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.col(sources[field.name])
        cast = src.try_cast(field.dataType)
        out.append(
            F.when(src.isNull() | cast.isNotNull(), cast)
            .otherwise(F.raise_error(F.concat(F.lit(f"cannot convert to {field.dataType.simpleString()}: "), src.cast("string"))).cast(field.dataType))
            .alias(field.name)
        )
    return df.select(*out)


def append_rows(spark: SparkSession, path: str, df: DataFrame, schema: StructType, columns: list[str] | None = None) -> DataFrame:
    """Append a query result to the table at ``path`` after conforming it to ``schema``.

    Repeating an append adds its rows again, as an insert does.
    """
    conform_to_schema(df, schema, columns).write.mode("append").parquet(path)
    return spark.read.parquet(path)
