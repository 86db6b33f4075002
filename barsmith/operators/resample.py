"""Calendar resampling of daily bars into weekly and monthly bars.

Bins are computed per row (``next_day`` / ``last_day``), aggregated with
partial (map-side) aggregation on (ticker, bin), and gaps between a ticker's
first and last bin are filled from a per-ticker ``sequence`` spine whose size
is bounded by the calendar, not by the number of bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OHLCV = ["open", "high", "low", "close", "adj_close", "volume"]


def _first_non_null(c: str) -> Column:
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("ts")))


def _last_non_null(c: str) -> Column:
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("ts")))


def _with_spine(agg: DataFrame, label: str, step: str) -> DataFrame:
    bounds = agg.groupBy("ticker").agg(F.min(label).alias("lo"), F.max(label).alias("hi"))
    if step == "week":
        seq = F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))
        spine = bounds.select("ticker", F.explode(seq).alias(label))
    else:
        seq = F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))
        spine = (bounds.select("ticker", F.explode(seq).alias("_m"))
                 .select("ticker", F.last_day("_m").alias(label)))
    out = spine.join(agg, ["ticker", label], "left")
    return out.select("ticker", label, *[c for c in OHLCV if c != "volume"],
                      F.coalesce("volume", F.lit(0.0)).alias("volume"))


def resample_weekly(bars: DataFrame) -> DataFrame:
    """Monday-to-Sunday bars labelled by the Sunday (``week_end``).

    First non-NULL open, max high, min low, mean close and adj_close, summed volume.
    """
    d = F.to_date("ts")
    week_end = F.next_day(F.date_sub(d, 1), "Sun")
    agg = (bars.withColumn("week_end", week_end).groupBy("ticker", "week_end").agg(
        _first_non_null("open").alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.avg("close").alias("close"),
        F.avg("adj_close").alias("adj_close"), F.sum("volume").alias("volume")))
    return _with_spine(agg, "week_end", "week")


def resample_monthly(bars: DataFrame) -> DataFrame:
    """Calendar-month bars labelled by the month's last day (``month_end``).

    First non-NULL open, max high, min low, last non-NULL close and adj_close, summed volume.
    """
    agg = (bars.withColumn("month_end", F.last_day(F.to_date("ts"))).groupBy("ticker", "month_end")
           .agg(_first_non_null("open").alias("open"), F.max("high").alias("high"),
                F.min("low").alias("low"), _last_non_null("close").alias("close"),
                _last_non_null("adj_close").alias("adj_close"), F.sum("volume").alias("volume")))
    return _with_spine(agg, "month_end", "month")
