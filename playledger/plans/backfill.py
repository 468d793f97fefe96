"""Loading whole days of facts again, so that a repeated or late load never doubles plays.

The stored fact table is never rewritten.  A reload writes the facts of its days beside it
and takes effect with one ledger row; from then on these days are read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.keys import add_surrogate_key
from playledger.functions.timeparts import utc_date
from playledger.operators.star import FACT_COLUMNS, fact_songplays, filter_plays
from playledger.plans import warehouse
from playledger.plans.refresh import published_runs
from playledger.plans.rollup import fact_date


def reload_days(spark: SparkSession, stored: DataFrame, events: DataFrame, catalogue: DataFrame, root: str) -> DataFrame:
    """Replace the facts of every UTC day on which ``events`` holds a play, and return all facts.

    A day whose plays match no song loses its facts.  Facts of other days, and stored ones
    without a time, stay as they are; new ones without a time are not stored.  New ids lie
    above all others.  Reloading the same log again changes nothing but the new ids.
    """
    run = warehouse.new_run_id()
    days = filter_plays(events).where(F.col("ts").isNotNull()).select(utc_date("ts").alias("date"), F.lit(run).alias("run")).distinct()
    top = read_facts(spark, stored, root).agg(F.max("songplay_id")).first()[0]
    facts = fact_songplays(events, catalogue).where(F.col("start_time").isNotNull()).drop("songplay_id")
    numbered = add_surrogate_key(facts, "songplay_id", base=0 if top is None else top + 1)
    warehouse.write_tables(root, run, {"days": days, "songplays": numbered.select("*", fact_date().alias("date"), F.lit(run).alias("run"))})
    warehouse.publish(spark, root, run)
    return read_facts(spark, stored, root)


def read_facts(spark: SparkSession, stored: DataFrame, root: str) -> DataFrame:
    """The stored facts, with each reloaded day as its latest reload left it."""
    runs = published_runs(spark, root)
    if not runs:
        return stored.select(*FACT_COLUMNS)
    read = lambda table: spark.read.parquet(*[warehouse.run_path(root, run, table) for run in runs])
    # One row per calendar day.
    latest = F.broadcast(read("days").groupBy("date").agg(F.max("run").alias("run")))
    kept = stored.withColumn("date", fact_date()).join(latest, "date", "left_anti")
    return kept.select(*FACT_COLUMNS).unionByName(read("songplays").join(latest, ["date", "run"], "left_semi").select(*FACT_COLUMNS))
