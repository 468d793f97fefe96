"""Read the stored Parquet tables of a warehouse or data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


def listen_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listen_events")


def song_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_records")


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def clean_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "clean_files")


def songplay_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "songplay_history")
