"""Market event dates typed by hand, and per-day event calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = dt.date(2017, 1, 1)
DEFAULT_END = dt.date(2026, 12, 31)


def parse_event_date(text) -> Column:
    """Read ``yyyy-MM-dd``, ``yyyy-MM-ddT00:00:00`` or ``MM/dd/yyyy`` (trimmed).

    Anything else, impossible dates included, gives NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    t = F.trim(text)
    return (F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}(T00:00:00)?$"),
                   F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
            .when(t.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(t, "MM/dd/yyyy")))


def event_days(events: DataFrame, kinds=("fomc",)) -> DataFrame:
    """Distinct valid dates of events of the given kinds (and ticker for earnings)."""
    return (events.where(F.col("kind").isin(*kinds))
            .select("kind", "ticker", parse_event_date("event_date").alias("date"))
            .where(F.col("date").isNotNull())
            .dropDuplicates())


def date_spine(spark: SparkSession, start, end, name: str = "date") -> DataFrame:
    """One row per calendar day in the closed range [start, end]."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias(name))


def event_calendar(spark: SparkSession, events: DataFrame, kind: str = "fomc",
                   start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per calendar day with ``is_event_day`` 1 when a valid event of ``kind`` falls on it."""
    days = event_days(events, (kind,)).select("date").distinct().withColumn("hit", F.lit(1))
    spine = date_spine(spark, start, end)
    return (spine.join(days, "date", "left")
            .select("date", F.coalesce("hit", F.lit(0)).alias("is_event_day")))
