"""The per-bar feature table: bars plus indicator, calendar and session columns.

Order of work for every (ticker, interval) series:

1. one repartition of the bare bars on the series key, which every later step reuses;
2. optionally, outside factors joined by exact time with a bounded forward fill;
3. session-bucket history for intraday series (window frames);
4. short native window layers (lags, returns, volatility, volume, stochastic, entropy);
5. one grouped pandas pass for the recurrences (EMA, RSI, MACD, ATR, recovery) and
   the statistics of trailing closes, last, so that wide rows are never shuffled;
6. pure expressions of these: bands, ratios and calendar columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions import calendar as cal
from barsmith.functions.numeric import div
from barsmith.operators import recurrences as rec
from barsmith.operators import sessions as sess
from barsmith.operators import windows as win
from barsmith.operators.factors import FACTOR_COLS, join_bar_factors

BAR_COLS = ["ticker", "interval", "ts", "open", "high", "low", "close", "adj_close", "volume"]

TECHNICAL_COLS = (
    ["sma_13", "sma_20", "sma_26", "sma_50", "rsi_14", "ema_5", "ema_10", "ema_20", "ema_50",
     "macd", "macd_signal", "macd_diff", "bb_bbm", "bb_bbh", "bb_bbl", "bb_width",
     "stoch", "stoch_signal", "atr", "obv", "gap_abs", "gap_pct", "open_to_close_return",
     "gap_atr_norm", "drawdown_from_prev_close", "simple_return", "log_return",
     "volatility_5", "volatility_10", "close_lag_1", "close_lag_7", "close_lag_14"]
    + [f"{p}_{k}" for k in win.ROLL_SIZES for p in ("ma", "min", "max", "std", "norm_band")]
    + ["std_ratio_5_20"]
    + [f"{p}_{k}" for k in win.ROLL_SIZES for p in ("q25", "median", "q75")]
    + [f"{p}_{k}" for k in (5, 10, 20) for p in ("skew", "kurt")]
    + ["close_up"] + [f"median_{k}_up" for k in win.ROLL_SIZES]
    + ["entropy_20", "trend_line_30", "trend_line_60", "trend_line_90",
       "recovery_bars_5pct", "recovery_bars_10pct", "recovery_bars_20pct"]
)
SESSION_COLS = ["bucket", "bucket_return_mean_hist", "bucket_return_vol_hist",
                "bucket_volume_mean_hist", "bucket_return_mean_5d", "bucket_return_vol_5d"]
CALENDAR_COLS = (["dow", "dom", "month", "sin_week", "cos_week", "sin_month", "cos_month",
                  "sin_quarter", "cos_quarter", "sin_year", "cos_year"]
                 + ["is_month_end", "is_month_start", "is_monday", "is_friday", "is_september",
                    "is_turn_of_month", "is_quadruple_witching_week"]
                 + ["is_holiday", "next_is_holiday", "prev_is_holiday", "is_election_day",
                    "next_is_election_day"])
FEATURE_COLS = TECHNICAL_COLS + SESSION_COLS + CALENDAR_COLS


#: What the columns that are computed after the pass over whole series are made of.
MADE_OF = ({f"norm_band_{k}": (f"ma_{k}", f"std_{k}") for k in win.ROLL_SIZES}
           | {"std_ratio_5_20": ("std_5", "std_20"), "gap_atr_norm": ("gap_abs", "atr"), "bb_bbm": ("sma_20",)}
           | {c: ("sma_20", "bb_s") for c in ("bb_bbh", "bb_bbl", "bb_width")})


def technical_features(bars: DataFrame, names=None) -> DataFrame:
    """All ``TECHNICAL_COLS``, or only ``names`` of them; every input column is passed through."""
    return add_technical_features(series_partitioned(bars), names)


def add_technical_features(bars: DataFrame, names=None) -> DataFrame:
    """``technical_features`` of bars that are partitioned by series already."""
    out = win.add_position(bars)
    for step in (win.add_lags, win.add_stochastic, win.add_obv, win.add_returns, win.add_volatility, win.add_sign_entropy):
        out = step(out)
    if names is not None:
        parts = {*names, *(part for n in names for part in MADE_OF.get(n, ()))}
        out = out.select(*(c for c in out.columns if c in bars.columns or c in parts))
    out = rec.add_recurrences(out, frames=True, names=None if names is None else parts)
    upper, lower = (F.col("sma_20") + sign * 2 * F.col("bb_s") for sign in (1, -1))
    made = {f"norm_band_{k}": div(F.col("close") - F.col(f"ma_{k}"), F.col(f"std_{k}")) for k in win.ROLL_SIZES} | {
        "std_ratio_5_20": div(F.col("std_5"), F.col("std_20")), "gap_atr_norm": div(F.col("gap_abs"), F.col("atr")),
        "bb_bbm": F.col("sma_20"), "bb_bbh": upper, "bb_bbl": lower, "bb_width": div(upper - lower, F.col("sma_20"))}
    if names is None:
        return out.withColumns(made).drop("bb_s")
    return out.withColumns({c: made[c] for c in names if c in made}).select(*dict.fromkeys([*bars.columns, *names]))


def series_partitioned(df: DataFrame) -> DataFrame:
    """Hash-partition by (ticker, interval).

    One explicit repartition on the series key satisfies every later step at
    once: windows partitioned by (ticker, interval), by (ticker, interval, bucket)
    and by (ticker, interval, bucket, day), and the grouped pandas pass, all accept a
    partitioning on a subset of their keys.
    """
    return df.repartition(*win.SERIES)


def session_features(feats: DataFrame) -> DataFrame:
    """Session-bucket history for intraday bars; NULL for daily bars (all at midnight).

    Window frames only (no joins), so on a series-partitioned input it adds
    sorts but no shuffle.
    """
    out = sess.add_session_rolling(sess.add_session_history(sess.with_bucket(feats))).drop("_r")
    intraday = F.col("interval") != "1d"
    return out.withColumns({c: F.when(intraday, F.col(c)) for c in SESSION_COLS})


def calendar_features(df: DataFrame) -> DataFrame:
    cols = {}
    cols.update(cal.calendar_cycle_columns("ts"))
    cols.update(cal.calendar_flag_columns("ts"))
    cols.update(cal.holiday_flag_columns("ts"))
    return df.withColumns(cols)


def attach_factors(features: DataFrame, quotes: DataFrame, events: DataFrame,
                   max_ffill: int | None = 3) -> DataFrame:
    """Outside factor columns by exact bar time, forward-filled within each series."""
    return join_bar_factors(features, quotes, events, max_ffill, series=("ticker", "interval"))


def build_features(bars: DataFrame, quotes: DataFrame | None = None,
                   events: DataFrame | None = None, max_ffill: int | None = 3, names=None) -> DataFrame:
    """All feature columns for every bar of ``bars`` (clean bars of any intervals).

    With ``quotes`` (landed factor quotes) and ``events`` (market events) the
    factor closes and the policy-meeting flag are attached as well. With ``names``,
    only these columns are computed, and returned beside the bars' own.
    """
    out, cols = series_partitioned(bars.select(*BAR_COLS)), BAR_COLS + FEATURE_COLS
    if quotes is not None:
        out = attach_factors(out, quotes, events, max_ffill)
        cols = cols + FACTOR_COLS
    out, technical = session_features(out), None
    if names is not None:
        # What isn't asked for must go before the pass over whole series, which needs every column it is given.
        cols, technical = [c for c in cols if c in BAR_COLS or c in names], [c for c in TECHNICAL_COLS if c in names]
        out = out.select(*(c for c in out.columns if c in cols))
    return calendar_features(add_technical_features(out, technical)).select(*cols)
