"""Cleaning of landed vendor bars into one bar per (ticker, interval, ts).

Landed bars arrive from several feeds, in any order, with exact copies,
restatements (same key, later ``landed_at``) and dirty prices.  The clean
table keeps, per series, only the preferred feed that actually carries closes,
and the latest version of every bar.

Scale notes: both steps are aggregations (``max_by`` per bar key, ``min`` per
series and feed), so Spark pre-aggregates map-side before the shuffle and a
hot ticker never has to sit in one task as raw rows.  The per-series feed
choice is a table of (ticker, interval) rows; AQE broadcasts it at run time
when its measured size is under the broadcast threshold and otherwise keeps a
sort-merge join, so nothing is broadcast on an unchecked guess.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.numeric import finite

PRICE_COLS = ["open", "high", "low", "close", "adj_close", "volume"]
BAR_KEY = ["feed", "ticker", "interval", "ts"]
CLEAN_COLS = ["ticker", "interval", "ts", "open", "high", "low", "close", "adj_close",
              "volume", "feed"]


def latest_versions(landed: DataFrame, *counts: Column) -> DataFrame:
    """Latest landed version of each (feed, ticker, interval, ts) bar, with any ``counts`` of its rows.

    NaN and infinite prices or volumes become NULL first.  Exact copies share
    their ``landed_at`` and values, so whichever copy ``max_by`` picks is the same row.
    """
    vals = F.struct(*[finite(c).alias(c) for c in PRICE_COLS],
                    F.col("feed_priority"), F.col("landed_at"))
    return (landed.groupBy(*BAR_KEY)
            .agg(F.max_by(vals, F.col("landed_at")).alias("v"), *counts)
            .select("*", "v.*").drop("v"))


def chosen_feeds(versions: DataFrame) -> DataFrame:
    """Per (ticker, interval): the feed with the smallest priority holding a close.

    Ties on priority go to the feed name in ascending order.
    """
    per_feed = (versions.groupBy("ticker", "interval", "feed")
                .agg(F.min("feed_priority").alias("priority"), F.count("close").alias("closes"))
                .where(F.col("closes") > 0))
    return (per_feed.groupBy("ticker", "interval")
            .agg(F.min(F.struct("priority", "feed")).alias("best"))
            .select("ticker", "interval", F.col("best.feed").alias("feed")))


def chosen_feed_rows(landed: DataFrame) -> DataFrame:
    """Latest versions of the bars of each series' chosen feed (close may be NULL)."""
    versions = latest_versions(landed)
    return versions.join(chosen_feeds(versions), ["ticker", "interval", "feed"], "inner")


def fill_prices(rows: DataFrame) -> DataFrame:
    """Missing open/high/low take the close; missing volume is 0.0; adj_close stays."""
    return rows.withColumns({
        "open": F.coalesce("open", "close"),
        "high": F.coalesce("high", "close"),
        "low": F.coalesce("low", "close"),
        "volume": F.coalesce("volume", F.lit(0.0)),
    })


def ingest_bars(landed: DataFrame) -> DataFrame:
    """Clean bars: one row per (ticker, interval, ts) of the chosen feed, close not NULL.

    The result depends neither on row order nor on the order files arrived in,
    so rerunning gives the same rows.
    """
    rows = chosen_feed_rows(landed).where(F.col("close").isNotNull())
    return fill_prices(rows).select(*CLEAN_COLS)


def quarantined_bars(landed: DataFrame) -> DataFrame:
    """Rows of the chosen feeds that cannot be used, with the reason."""
    rows = chosen_feed_rows(landed).where(F.col("close").isNull())
    return rows.select(*CLEAN_COLS, "landed_at", F.lit("null_close").alias("reason"))


def bars_of(clean: DataFrame, interval: str = "1d") -> DataFrame:
    """The clean bars of one interval."""
    return clean.where(F.col("interval") == interval)
