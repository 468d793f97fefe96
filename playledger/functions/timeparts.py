"""Epoch-millisecond times to UTC instants and calendar parts.

All arithmetic is done on whole UTC seconds and UTC day numbers, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts_ms: Column | str) -> Column:
    """Whole seconds of an epoch-millisecond value, remainder dropped (floor)."""
    return F.floor(_col(ts_ms).cast("bigint") / F.lit(1000)).cast("bigint")


def epoch_ms_to_timestamp(ts_ms: Column | str) -> Column:
    """UTC timestamp at whole-second precision; milliseconds are dropped."""
    return F.timestamp_seconds(epoch_seconds(ts_ms))


def utc_date(ts_ms: Column | str) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    days = F.floor(epoch_seconds(ts_ms) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts_ms: Column | str) -> Column:
    return F.pmod(F.floor(epoch_seconds(ts_ms) / F.lit(3600)), F.lit(24)).cast("int")


def utc_weekday(ts_ms: Column | str) -> Column:
    """Weekday with Sunday as 0 and Saturday as 6."""
    return (F.dayofweek(utc_date(ts_ms)) - 1).cast("int")


def utc_text(ts_ms: Column | str) -> Column:
    """The instant as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    secs = epoch_seconds(ts_ms)
    sod = F.pmod(secs, F.lit(SECONDS_PER_DAY))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("bigint").cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_date(ts_ms), "yyyy-MM-dd"),
        F.lit(" "),
        two(F.floor(sod / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(sod, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(sod, F.lit(60))),
    )


def calendar_parts(ts_ms: Column | str) -> list[Column]:
    """hour, day, ISO week, month, calendar year and Sunday-based weekday, as ints."""
    d = utc_date(ts_ms)
    return [
        utc_hour(ts_ms).alias("hour"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.weekofyear(d).cast("int").alias("week"),
        F.month(d).cast("int").alias("month"),
        F.year(d).cast("int").alias("year"),
        utc_weekday(ts_ms).alias("weekday"),
    ]
