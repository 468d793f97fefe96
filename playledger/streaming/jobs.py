"""Streaming versions of the activity reports and the landed-file loader.

Every query writes through ``foreachBatch`` into a folder per micro-batch
(``batch=<id>``), overwriting that folder when a batch is replayed after a
failure.  With the checkpoint holding source offsets and state, each input row
therefore reaches the sink exactly once across restarts.  Running aggregates use
update mode, so a batch writes only the keys it changed; their counts only grow,
which lets a reader take the latest value per key with a grouped max.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.keys import add_dense_index
from playledger.functions.timeparts import utc_date
from playledger.operators.checks import try_read_parquet
from playledger.operators.joins import BROADCAST_MAX_ROWS, HOT_KEY_ROWS
from playledger.operators.star import FACT_COLUMNS, PLAY_PAGE, fact_songplays, filter_plays
from playledger.schemas import LANDED_FILES, LISTEN_EVENTS
from playledger.sources.landed import EVENT_PREFIX, event_file_lines, parse_event_lines

# Ids of streamed facts: batch id in the high bits, a dense row number below.
_ROW_BITS = 40
# Files that one micro-batch of a stored table reads at most; the next batch goes on from there.
FILES_PER_TRIGGER = 256


def read_table_stream(
    spark: SparkSession, folder: str, schema, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder`` (names matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A stored Parquet table as a stream, whether it is a folder of part files or a single file.

    A single file can't be streamed by its own path, so its folder is, limited to its name.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rpartition("/")[2] == name:
        return read_table_stream(spark, folder, schema, name, max_files_per_trigger)
    return read_table_stream(spark, path, schema, "*.parquet", max_files_per_trigger)


def replay_by_time(
    events: DataFrame, folder: str, step: Callable[[DataFrame], None], files_per_trigger: int = FILES_PER_TRIGGER
) -> None:
    """Let the rows of a stored table arrive in ``folder`` in order of ``ts``, and call ``step`` on the stream after each part.

    Part files of a stored table are in no order of time, so a watermark would take most
    of a large table for late.  The table is cut by time into as many parts as its files
    need triggers; ``step`` runs the stream over what has arrived, from one checkpoint.
    """
    spark = events.sparkSession
    n = max(1, -(-len(events.inputFiles()) // files_per_trigger))
    bounds = events.agg(F.percentile_approx("ts", [i / n for i in range(1, n)], 10_000)).first()[0] if n > 1 else None
    part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("ts"))) if bounds else F.lit(0)
    parts = events.where(F.col("ts").isNotNull()).withColumn("part", part)
    parts.repartitionByRange("part", "ts").write.partitionBy("part").parquet(f"{folder}/parts")
    for k in range(n):
        rows = try_read_parquet(spark, f"{folder}/parts/part={k}")
        if rows is not None:
            rows.write.mode("append").parquet(f"{folder}/arrived")
            step(read_table_stream(spark, f"{folder}/arrived", events.schema))


def event_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The activity log as a stream of Parquet files landing in ``folder``."""
    return read_table_stream(spark, folder, LISTEN_EVENTS, file_glob, max_files_per_trigger)


def landed_file_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed-file rows (path, landed_at, content) as a stream of Parquet files."""
    return read_table_stream(spark, folder, LANDED_FILES, file_glob, max_files_per_trigger)


def _batch_writer(out: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def run(stream: DataFrame, out: str, checkpoint: str, mode: str, writer=None, once: bool = True) -> None:
    """Run a streaming query into ``out``; with ``once`` process what is available and stop."""
    w = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.foreachBatch(writer or _batch_writer(out))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    query = w.start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All rows written by the batches so far (empty if none yet)."""
    df = try_read_parquet(spark, out)
    if df is None:
        return spark.createDataFrame([], schema)
    return df


# --- running plays per song ---------------------------------------------------

def plays_per_song_stream(events: DataFrame) -> DataFrame:
    return filter_plays(events).where(F.col("song").isNotNull()).groupBy("song").agg(
        F.count(F.lit(1)).alias("plays")
    )


def read_plays_per_song(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, out, "song string, plays bigint, batch int")
    return rows.groupBy("song").agg(F.max("plays").alias("plays"))


# --- running daily active users ------------------------------------------------

def daily_user_stream(events: DataFrame, watermark: str | None = None) -> DataFrame:
    """Running plays per (UTC date, userId).

    Without a watermark no row is dropped and (date, listener) state is kept for
    good.  With one (for example ``"3 days"``) rows are grouped by one-day
    event-time windows, so Spark drops a day's state once the watermark passes it
    and discards rows later than that.
    """
    rows = events.where(F.col("ts").isNotNull())
    plays = F.count(F.when(F.col("page") == PLAY_PAGE, 1)).alias("plays")
    if watermark is None:
        return rows.groupBy(utc_date(F.col("ts")).alias("date"), "userId").agg(plays)
    timed = rows.withColumn("event_time", F.timestamp_seconds(F.floor(F.col("ts") / 1000))).withWatermark(
        "event_time", watermark
    )
    return timed.groupBy(F.window("event_time", "1 day").alias("day"), "userId").agg(plays).select(
        F.date_from_unix_date(F.floor(F.unix_seconds(F.col("day.start")) / 86400).cast("int")).alias("date"),
        "userId",
        "plays",
    )


def read_daily_active_users(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, out, "date date, userId string, plays bigint, batch int")
    latest = rows.groupBy("date", "userId").agg(F.max("plays").alias("plays"))
    return (
        latest.groupBy("date")
        .agg(
            F.count(F.when(F.col("userId") != "", 1)).alias("active_users"),
            F.sum("plays").cast("bigint").alias("plays"),
        )
        .where(F.col("active_users") > 0)
    )


# --- hourly plays with a watermark ----------------------------------------------

def hourly_plays_stream(events: DataFrame, watermark: str = "1 hour", ahead: str | None = "1 day") -> DataFrame:
    """Plays per UTC hour window; rows later than the watermark are dropped.

    Plays dated further ahead of the clock than ``ahead`` are left out: one of them would
    move the watermark past everything that still arrives.  With None all plays count, as is
    safe where rows arrive in order of time; the result then doesn't depend on the clock.
    """
    timed = filter_plays(events).where(F.col("ts").isNotNull()).withColumn("event_time", F.timestamp_millis(F.col("ts")))
    if ahead is not None:
        timed = timed.where(F.col("event_time") <= F.current_timestamp() + F.expr(f"interval {ahead}"))
    return (
        timed
        .withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("plays"))
        .select(
            F.unix_millis(F.col("window.start")).alias("window_start_ms"),
            F.unix_millis(F.col("window.end")).alias("window_end_ms"),
            "plays",
        )
    )


def read_hourly_plays(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, out, "window_start_ms bigint, window_end_ms bigint, plays bigint, batch int")
    return rows.groupBy("window_start_ms", "window_end_ms").agg(F.max("plays").alias("plays"))


# --- session windows ------------------------------------------------------------

SESSION_GAP_MS = 1_800_000


def listening_sessions_stream(
    events: DataFrame, gap_ms: int = SESSION_GAP_MS, watermark: str | None = None
) -> DataFrame:
    """Per listener, plays separated by less than ``gap_ms`` form one session.

    Without a watermark, every session stays in state and the query runs in
    complete mode: late rows of any delay still merge sessions, and each trigger
    rewrites the whole result.  With a watermark (for example ``"3 days"``) run it
    in append mode: a session is written once, when the watermark passes its end,
    its state is then dropped, and rows later than the watermark are discarded.
    """
    plays = filter_plays(events).where((F.col("userId") != "") & F.col("ts").isNotNull())
    timed = plays.withColumn("event_time", F.timestamp_millis(F.col("ts")))
    if watermark is not None:
        timed = timed.withWatermark("event_time", watermark)
    return (
        timed
        # Windows that touch are merged, so each ends a millisecond before the gap is reached.
        .groupBy("userId", F.session_window("event_time", f"{gap_ms - 1} milliseconds").alias("s"))
        .agg(F.count(F.lit(1)).alias("plays"))
        .select(
            "userId",
            F.unix_millis(F.col("s.start")).alias("start_ts"),
            (F.unix_millis(F.col("s.end")) + 1).alias("end_ts"),
            "plays",
        )
    )


def read_latest_batch(spark: SparkSession, out: str, schema: str) -> DataFrame:
    rows = read_batches(spark, out, schema)
    if "batch" not in rows.columns:
        return rows
    last = rows.agg(F.max("batch").alias("b")).first()["b"]
    return rows.where(F.col("batch") == F.lit(last)).drop("batch")


# --- dedup ------------------------------------------------------------------------

def dedup_stream(events: DataFrame) -> DataFrame:
    """Drop rows identical to any earlier row of the stream.

    The state keeps one SHA-256 digest (32 bytes) per distinct row rather than the
    row itself, so its size does not grow with the width of the events.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in events.columns])), 256))
    return events.withColumn("_row_digest", digest).dropDuplicates(["_row_digest"]).drop("_row_digest")


# --- stream-static match -----------------------------------------------------------

def fact_batch_writer(
    catalogue: DataFrame,
    out: str,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> Callable[[DataFrame, int], None]:
    """Match each batch of events against a static catalogue and write the fact rows.

    Each batch is joined as a table, so a song that holds much of a batch is split over
    several tasks once the catalogue is too large to broadcast.  Facts are numbered from
    ``batch_id << 40`` upward; a replay rewrites its folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        facts = fact_songplays(batch, catalogue, "truncate", broadcast_max_rows, hot_key_rows).drop("songplay_id").persist()
        numbered = add_dense_index(facts, "songplay_id", base=batch_id << _ROW_BITS)
        numbered.select(*FACT_COLUMNS).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        facts.unpersist()

    return write


# --- landed files -------------------------------------------------------------------

def landed_lines_writer(staging: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    """Split each batch of landed files into good staged lines and quarantined lines."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_event_lines(event_file_lines(batch.where(F.col("path").startswith(EVENT_PREFIX))))
        # Kept between the two writes: the staged columns, and the text of bad lines only.
        text = F.when(F.col("bad_reason").isNotNull(), F.col("line")).alias("line")
        lines = parsed.select("path", "line_no", "page", "userId", "ts", text, "bad_reason").persist()
        good = lines.where(F.col("bad_reason").isNull())
        good.select(F.col("path").alias("source_path"), "line_no", "page", "userId", "ts").write.mode("overwrite").parquet(
            f"{staging}/batch={batch_id}"
        )
        bad = lines.where(F.col("bad_reason").isNotNull())
        bad.select("path", "line_no", "line", F.col("bad_reason").alias("reason")).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        lines.unpersist()

    return write


# Reference SQL (DuckDB) for the final results of the streams.
PLAYS_PER_SONG_SQL = """
SELECT song, count(*) AS plays FROM listen_events
WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY song
"""

LISTENING_SESSIONS_SQL = """
SELECT userId, min(ts) AS start_ts, max(ts) + 1800000 AS end_ts, count(*) AS plays
FROM (
  SELECT userId, ts, sum(new_session) OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
  FROM (
    SELECT userId, ts,
           CASE WHEN ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) < 1800000 THEN 0 ELSE 1 END AS new_session
    FROM listen_events WHERE page = 'NextSong' AND userId <> '' AND ts IS NOT NULL
  ) g
) s GROUP BY userId, sid
"""
