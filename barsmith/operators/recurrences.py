"""Indicators defined by a recurrence on their own previous value.

EMA, Wilder-smoothed RSI and ATR, MACD and the drawdown-recovery length refer
to their own previous output, which no SQL window function can do exactly.
They run in one grouped pandas pass per series (``applyInPandas``, Arrow
batches): the bars are hash-partitioned by series, each group is sorted by
``ts`` and all recurrences are evaluated with vectorised pandas/NumPy kernels.
The pass returns the input columns plus the new ones, so no join back is
needed and the output keeps the series partitioning for the window layers
that follow.

A group is one (ticker, interval) series of clean bars, whose length is bounded
by the calendar (one row per bar time), not by the size of the landed data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barsmith.operators.frames import FRAME_COLS, frame_statistics
from barsmith.operators.windows import ROLL_SIZES, SERIES

EMA_SPANS = (5, 10, 20, 50)
RECOVERY_THRESHOLDS = {"5pct": 0.05, "10pct": 0.10, "20pct": 0.20}

RECURRENCE_FIELDS = (
    [(f"ema_{n}", T.DoubleType()) for n in EMA_SPANS]
    + [("rsi_14", T.DoubleType()), ("macd", T.DoubleType()), ("macd_signal", T.DoubleType()),
       ("macd_diff", T.DoubleType()), ("atr", T.DoubleType())]
    + [(f"recovery_bars_{k}", T.IntegerType()) for k in RECOVERY_THRESHOLDS]
)
FRAME_FIELDS = [(c, T.DoubleType()) for c in FRAME_COLS] + [(f"median_{k}_up", T.IntegerType()) for k in ROLL_SIZES]


def ema(x: pd.Series, alpha: float) -> pd.Series:
    """s_1 = x_1, s_n = alpha*x_n + (1 - alpha)*s_(n-1)."""
    return x.ewm(alpha=alpha, adjust=False).mean()


def rsi(close: pd.Series, n: int = 14) -> pd.Series:
    change = close.diff().fillna(0.0)
    up = ema(change.clip(lower=0.0), 1.0 / n)
    down = ema((-change).clip(lower=0.0), 1.0 / n)
    with np.errstate(divide="ignore", invalid="ignore"):
        val = 100.0 - 100.0 / (1.0 + up / down)
    val = val.where(down != 0, 100.0)
    val.iloc[: n - 1] = np.nan
    return val


def macd(close: pd.Series):
    line = ema(close, 2 / 13) - ema(close, 2 / 27)
    line.iloc[:25] = np.nan
    signal = pd.Series(np.nan, index=close.index)
    if len(close) > 25:
        signal.iloc[25:] = ema(line.iloc[25:], 2 / 10).to_numpy()
    signal.iloc[:33] = np.nan
    return line, signal, line - signal


def atr(high: pd.Series, low: pd.Series, close: pd.Series, n: int = 14) -> pd.Series:
    prev = close.shift(1)
    tr = pd.concat([high - low, (high - prev).abs(), (low - prev).abs()], axis=1).max(axis=1)
    tr.iloc[0] = high.iloc[0] - low.iloc[0]
    out = pd.Series(np.nan, index=close.index)
    if len(close) >= n:
        seeded = tr.iloc[n - 1:].copy()
        seeded.iloc[0] = tr.iloc[:n].mean()
        out.iloc[n - 1:] = ema(seeded, 1.0 / n).to_numpy()
    return out


def next_at_or_above(close: np.ndarray) -> np.ndarray:
    """For each value, the index of the first later one at or above it, or -1; each is put aside and taken up once."""
    found, waiting, values = [-1] * len(close), [], close.tolist()
    for j, value in enumerate(values):
        while waiting and values[waiting[-1]] <= value:
            found[waiting.pop()] = j
        waiting.append(j)
    return np.array(found, np.int64)


def recovery_lengths(low: np.ndarray, close: np.ndarray, threshold: float, later: np.ndarray | None = None) -> pd.Series:
    """Length of the latest completed recovery, carried forward.

    An event opens on row i when (low_i - close_(i-1)) / close_(i-1) <= -threshold;
    it ends on the first row j >= i whose close regains close_(i-1).  Row n shows
    the length j - i of the event with the latest end row <= n, the one opened
    latest among events ending together. ``later`` is ``next_at_or_above(close)``, if known.
    """
    n = len(close)
    out = np.full(n, np.nan)
    if n < 2:
        return pd.Series(out).astype("Int32")
    prev = close[:-1]
    with np.errstate(divide="ignore", invalid="ignore"):
        dd = np.where(prev != 0, (low[1:] - prev) / prev, np.nan)
    opens = np.flatnonzero(dd <= -threshold) + 1
    ends = (next_at_or_above(close) if later is None else later)[opens - 1]
    # Events in opening order; a later opener overwrites an earlier one ending on the same row.
    opens, ends = opens[ends >= 0], ends[ends >= 0]
    out[ends] = ends - opens
    return pd.Series(out).ffill().astype("Int32")


def _series_pass(pdf: pd.DataFrame, recoveries: bool = True) -> pd.DataFrame:
    pdf = pdf.sort_values("ts", kind="mergesort").reset_index(drop=True)
    close = pdf["close"].astype("float64")
    high = pdf["high"].astype("float64")
    low = pdf["low"].astype("float64")
    for n in EMA_SPANS:
        pdf[f"ema_{n}"] = ema(close, 2.0 / (n + 1))
    pdf["rsi_14"] = rsi(close)
    pdf["macd"], pdf["macd_signal"], pdf["macd_diff"] = macd(close)
    pdf["atr"] = atr(high, low, close)
    if not recoveries:
        return pdf
    later = next_at_or_above(close.to_numpy())
    for name, t in RECOVERY_THRESHOLDS.items():
        pdf[f"recovery_bars_{name}"] = recovery_lengths(low.to_numpy(), close.to_numpy(), t, later)
    return pdf


def _trailing(close: np.ndarray, names: set[str]) -> pd.DataFrame:
    """Statistics of the trailing closes, and whether each median is above the bar before's, as far as in ``names``."""
    up = {f"median_{k}_up": f"median_{k}" for k in ROLL_SIZES if f"median_{k}_up" in names}
    found = frame_statistics(close, [c for c in FRAME_COLS if c in names or c in up.values()])
    for flag, median in up.items():
        found[flag] = np.diff(found[median], prepend=np.inf) > 0
    return pd.DataFrame(found, index=range(len(close))).astype({flag: np.int32 for flag in up})


def add_recurrences(bars: DataFrame, series=SERIES, frames: bool = False, names=None) -> DataFrame:
    """Add ema_5..50, rsi_14, macd/macd_signal/macd_diff, atr, recovery_bars_* to each bar.

    With ``frames``, the statistics of its trailing closes (``FRAME_COLS``) and median_*_up as well.

    ``bars`` must carry ``ts``, ``close``, ``high`` and ``low``; all of its
    columns are passed through.  Select narrowly before calling: column pruning
    does not reach through a pandas pass.  With ``names``, only the new columns among
    them are computed.
    """
    added = [(n, t) for n, t in RECURRENCE_FIELDS + FRAME_FIELDS * frames if names is None or n in names]
    out_schema = T.StructType(list(bars.schema.fields) + [T.StructField(n, t, True) for n, t in added])
    cols = [f.name for f in out_schema.fields]
    asked = {n for n, _ in added}
    recoveries = any(f"recovery_bars_{k}" in asked for k in RECOVERY_THRESHOLDS)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = _series_pass(pdf, recoveries)
        if frames:
            out = pd.concat([out, _trailing(out["close"].to_numpy(np.float64), asked)], axis=1)
        return out[cols]

    return bars.groupBy(*series).applyInPandas(run, schema=out_schema)
