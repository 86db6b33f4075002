"""Indicators that go on from a stored state, so that new bars are added without rereading old ones.

Every series keeps a state of fixed size beside its latest row: the last 49 closes, the smoothed
values, running volume, and the feeds that delivered it. Bars that land later continue from it. A series is
built anew only if a bar it already has was restated or came late, or if a better feed turned up.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.numeric import finite
from barsmith.sources.bars import ingest_bars, latest_versions

SERIES = ["ticker", "interval"]
TABLE_COLS = [*SERIES, "ts", "feed", "close", "close_lag_14", "sma_50", "ema_50", "rsi_14", "atr", "obv"]
STATE = "struct<bars: bigint, closes: array<double>, ema: double, up: double, down: double, atr: double, ranges: array<double>, obv: double>"
FEEDS = "array<struct<priority: int, feed: string>>"
SCHEMA = ("ticker string, interval string, ts timestamp_ntz, feed string, close double, close_lag_14 double, sma_50 double, ema_50 double, "
          f"rsi_14 double, atr double, obv double, state {STATE}, feeds {FEEDS}")
START = {"bars": 0, "closes": [], "ema": None, "up": None, "down": None, "atr": None, "ranges": [], "obv": 0.0}


def _smoothed(x: np.ndarray, alpha: float, before: float | None) -> np.ndarray:
    """s = alpha * x + (1 - alpha) * previous s, going on from ``before`` or from the first value."""
    known = [] if before is None else [before]
    return pd.Series(np.concatenate((known, x))).ewm(alpha=alpha, adjust=False).mean().to_numpy()[len(known):]


def advance(bars: pd.DataFrame, state: dict) -> tuple[pd.DataFrame, dict]:
    """Indicators of ``bars``, which follow on those that ``state`` has seen, and the state after them."""
    bars = bars.sort_values("ts", kind="mergesort").reset_index(drop=True)
    high, low, close, volume = (bars[c].to_numpy(np.float64) for c in ("high", "low", "close", "volume"))
    seen, kept = state["bars"], np.asarray(state["closes"], np.float64)
    closes = np.concatenate((kept, close))
    at = len(kept) + np.arange(len(close))
    number = seen + 1 + np.arange(len(close))
    before = np.where(at > 0, closes[at - 1], np.nan)
    change = np.where(at > 0, close - before, 0.0)
    up, down = (_smoothed(np.maximum(x, 0.0), 1 / 14, state[name]) for x, name in ((change, "up"), (-change, "down")))
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(down == 0, 100.0, 100 - 100 / (1 + up / down))
    spread = np.fmax(high - low, np.fmax(np.abs(high - before), np.abs(low - before)))
    ranges = np.concatenate((state["ranges"], spread)) if seen < 14 else spread
    if seen >= 14:
        atr = _smoothed(spread, 1 / 14, state["atr"])
    else:
        # The first 14 ranges start the average; before that there is none.
        started = np.concatenate(([ranges[:14].mean()], ranges[14:])) if len(ranges) >= 14 else ranges[:0]
        whole = np.concatenate((np.full(min(13, len(ranges)), np.nan), _smoothed(started, 1 / 14, None)))
        atr = whole[len(whole) - len(close):]
    means = np.lib.stride_tricks.sliding_window_view(closes, 50).mean(axis=1) if len(closes) >= 50 else closes[:0]
    sma = np.concatenate((np.full(len(closes) - len(means), np.nan), means))[len(kept):]
    ema = _smoothed(close, 2 / 51, state["ema"])
    obv = state["obv"] + np.cumsum(np.where(close < before, -volume, volume))
    out = bars[[*SERIES, "ts", "feed", "close"]].assign(
        close_lag_14=np.where(at >= 14, closes[np.maximum(at - 14, 0)], np.nan), sma_50=sma, ema_50=ema, rsi_14=np.where(number < 14, np.nan, rsi), atr=atr, obv=obv)
    return out, {"bars": seen + len(close), "closes": closes[-49:].tolist(), "ema": ema[-1], "up": up[-1], "down": down[-1],
                 "atr": None if np.isnan(atr[-1]) else atr[-1], "ranges": ranges.tolist() if len(ranges) < 14 and seen < 14 else [], "obv": obv[-1]}


def _with_state(rows: pd.DataFrame, state: dict, feeds: list) -> pd.DataFrame:
    """The state and the feeds stand on the latest row alone."""
    last = len(rows) - 1
    return rows.assign(state=[None] * last + [state], feeds=[None] * last + [[dict(f) for f in feeds]])


def _by_series(bars: DataFrame, known: DataFrame, run: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """``run`` on the bars of each series and what is known of it; columns are named anew, as both may stem from one table."""
    return bars.groupBy(*SERIES).cogroup(known.toDF(*known.columns).groupBy(*SERIES)).applyInPandas(run, SCHEMA)


def build_table(landed: DataFrame) -> DataFrame:
    """The indicator table of all ``landed`` bars, ready to be refreshed."""
    versions = latest_versions(landed)
    feeds = versions.groupBy(*SERIES, "feed").agg(F.min("feed_priority").alias("priority"), F.count("close").alias("closes"))
    feeds = feeds.where("closes > 0").groupBy(*SERIES).agg(F.array_sort(F.collect_list(F.struct("priority", "feed"))).alias("feeds"))

    def run(bars: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if bars.empty:
            return pd.DataFrame(columns=[*TABLE_COLS, "state", "feeds"])
        return _with_state(*advance(bars, START), [{"priority": f["priority"], "feed": f["feed"]} for f in known["feeds"].iloc[0]])

    bars = ingest_bars(landed).select(*SERIES, "ts", "feed", "high", "low", "close", "volume")
    return _by_series(bars, feeds, run)


def refresh_table(table: DataFrame, later: DataFrame, landed: DataFrame) -> DataFrame:
    """``table`` brought up to date with the bars ``later``; equal to ``build_table`` of all ``landed`` bars.

    For series that only got new bars at their end, their state and these bars are read. ``landed``, with
    ``later`` in it, is read for the other changed series alone.
    """
    latest = table.where(F.col("state").isNotNull()).groupBy(*SERIES).agg(F.max_by(F.struct("ts", "feed", "state", "feeds"), "ts").alias("last"))
    met = later.join(latest.select(*SERIES, F.col("last.ts").alias("last_ts"), F.col("last.feeds").alias("feeds")), SERIES, "left")
    best, own = F.get("feeds", F.lit(0)), F.struct(F.col("feed_priority").alias("priority"), F.col("feed"))
    chosen = F.col("feed") == best["feed"]
    known = F.exists("feeds", lambda f: f["feed"] == F.col("feed"))
    other = ~chosen & finite(F.col("close")).isNotNull() & (~known | (own < best))
    anew = F.col("last_ts").isNull() | (chosen & (F.col("ts") <= F.col("last_ts"))) | other
    rebuilt = met.where(F.coalesce(anew, F.lit(True))).select(*SERIES).distinct()
    new = met.where(chosen).select(*later.columns).join(rebuilt, SERIES, "left_anti")

    def run(bars: pd.DataFrame, last: pd.DataFrame) -> pd.DataFrame:
        if bars.empty or last.empty:
            return pd.DataFrame(columns=[*TABLE_COLS, "state", "feeds"])
        before = last["last"].iloc[0]
        return _with_state(*advance(bars, before["state"]), before["feeds"])

    bars = ingest_bars(new).select(*SERIES, "ts", "feed", "high", "low", "close", "volume")
    continued = _by_series(bars, latest, run)
    kept = table.join(rebuilt, SERIES, "left_anti")
    return kept.unionByName(continued).unionByName(build_table(landed.join(rebuilt, SERIES, "left_semi")))


def differences(a: DataFrame, b: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Bars that only one of two indicator tables has, or whose values differ by more than rounding."""
    values = TABLE_COLS[4:]
    pairs = a.select(*TABLE_COLS[:3], F.struct("feed", *values).alias("a")).join(b.select(*TABLE_COLS[:3], F.struct("feed", *values).alias("b")), TABLE_COLS[:3], "full")

    def same(c: str):
        x, y = finite(F.col(f"a.{c}")), finite(F.col(f"b.{c}"))
        return F.coalesce(F.abs(x - y) <= tolerance * F.greatest(F.abs(x), F.abs(y), F.lit(1.0)), x.isNull() & y.isNull())

    equal = F.col("a").isNotNull() & F.col("b").isNotNull() & F.col("a.feed").eqNullSafe(F.col("b.feed"))
    for c in values:
        equal = equal & same(c)
    return pairs.where(~equal)
