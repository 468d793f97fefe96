"""Erasing the personal data of listeners who cancelled, from all places that hold it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators.joins import fits_broadcast
from playledger.plans import warehouse
from playledger.sources.landed import event_file_lines, parse_event_lines

CANCELLED_PAGE = "Cancellation Confirmation"


def erase_cancelled_listeners(spark: SparkSession, events: DataFrame, facts: DataFrame, files: DataFrame, root: str) -> tuple[str, DataFrame]:
    """Publish event log, facts and raw files without the listeners who cancelled.

    Their rows leave ``events`` and ``facts``.  From raw event files go their lines, and all
    lines that can't be read, since those may name anyone; a file that loses every line stays,
    empty.  The three cleaned tables (``listen_events``, ``songplay_history``, ``landed_files``)
    and the account of what was removed (``erased``) become visible together as one run, so
    a failure changes nothing.  Returns the run id and that account: userId, event_rows,
    fact_rows and raw_lines.  Run on the cleaned tables, the job finds nobody.
    """
    run = warehouse.new_run_id()
    path = lambda name: warehouse.run_path(root, run, name)
    cancelled = events.where((F.col("page") == CANCELLED_PAGE) & (F.col("userId") != ""))
    cancelled.select("userId").distinct().write.parquet(path("cancelled"))
    gone = spark.read.parquet(path("cancelled"))
    gone = F.broadcast(gone) if fits_broadcast(gone) else gone

    # Each line's fate is worked out once, without its text.
    parsed = parse_event_lines(event_file_lines(files, blank=True))
    good = F.col("bad_reason").isNull()
    fate = parsed.select("path", "line_no", F.when(good, F.col("userId")).alias("userId"), (good | ~F.col("line").rlike(r"\S")).alias("readable"))
    fate.join(gone.withColumn("erased", F.lit(True)), "userId", "left").write.parquet(path("lines"))
    lines = spark.read.parquet(path("lines"))
    stays = F.col("readable") & F.col("erased").isNull()
    marks = lines.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("line_no", stays.alias("stays")))).alias("marks"), F.bool_and(stays).alias("whole")
    )
    touched = marks.where(~F.col("whole")).select("path", F.col("marks.stays").alias("stays"))
    kept = F.filter(F.split("content", "\n"), lambda line, i: F.get("stays", i))
    cleaned = files.join(touched, "path", "left").withColumn("content", F.when(F.col("stays").isNull(), F.col("content")).otherwise(F.array_join(kept, "\n")))

    names = ("event_rows", "fact_rows", "raw_lines")
    held = (events.select("userId"), facts.select(F.col("user_id").alias("userId")), lines.where("erased").select("userId"))
    none = {name: F.lit(0).cast("bigint").alias(name) for name in names}
    counts = [rows.groupBy("userId").agg(*[F.count(F.lit(1)).alias(n) if n == name else none[n] for n in names]) for name, rows in zip(names, held)]
    # Every listener has a row in ``events``, so the join loses nobody.
    account = counts[0].unionByName(counts[1]).unionByName(counts[2]).join(gone, "userId").groupBy("userId").agg(*[F.sum(n).alias(n) for n in names])
    warehouse.write_tables(root, run, {
        "listen_events": events.join(gone, "userId", "left_anti").select(*events.columns),
        "songplay_history": facts.join(gone, F.col("user_id") == F.col("userId"), "left_anti"),
        "landed_files": cleaned.select(*files.columns),
        "erased": account,
    })
    warehouse.publish(spark, root, run)
    return run, warehouse.read_run_table(spark, root, run, "erased")
