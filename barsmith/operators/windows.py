"""Per-series technical indicators built from native window functions.

A series is one (ticker, interval) ordered by ``ts``; frames count rows, not
time.  All windows share one partition and order spec, so Spark shuffles the
bars once (hash on the series key) and sorts once; later window layers reuse
that partitioning and ordering.  Every expression stays inside the JVM.

Series length is bounded by the calendar (bars per day x trading days), not
by data volume: after cleaning, even the busiest ticker holds one row per
timestamp, so a series always fits one task however large the landed table is.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.numeric import div, ln_pos

SERIES = ("ticker", "interval")


def series_window(series=SERIES):
    return Window.partitionBy(*series).orderBy("ts")


def frame(n: int, series=SERIES):
    """The last ``n`` rows up to and including the current one."""
    return series_window(series).rowsBetween(-(n - 1), 0)


def running(series=SERIES):
    return series_window(series).rowsBetween(Window.unboundedPreceding, 0)


def _full(n: int, value: Column, series=SERIES) -> Column:
    """``value`` only once the frame holds ``n`` rows."""
    return F.when(F.count(F.lit(1)).over(frame(n, series)) == n, value)


def add_position(df: DataFrame, series=SERIES) -> DataFrame:
    """bar_no: 1-based row number of the bar inside its series; prev_close."""
    w = series_window(series)
    return df.withColumns({
        "bar_no": F.row_number().over(w),
        "prev_close": F.lag("close", 1).over(w),
    })


def add_lags(df: DataFrame, series=SERIES) -> DataFrame:
    """close_lag_1, close_lag_7, close_lag_14: close k bars earlier (NULL when n <= k)."""
    w = series_window(series)
    return df.withColumns({f"close_lag_{k}": F.lag("close", k).over(w) for k in (1, 7, 14)})


def add_sma(df: DataFrame, series=SERIES) -> DataFrame:
    """sma_13, sma_26 on partial frames; sma_20, sma_50 only on full frames."""
    c = F.col("close")
    return df.withColumns({
        "sma_13": F.avg(c).over(frame(13, series)),
        "sma_20": _full(20, F.avg(c).over(frame(20, series)), series),
        "sma_26": F.avg(c).over(frame(26, series)),
        "sma_50": _full(50, F.avg(c).over(frame(50, series)), series),
    })


def add_bollinger(df: DataFrame, series=SERIES) -> DataFrame:
    """20-bar mean +- 2 population std, and band width; NULL until 20 rows."""
    m = _full(20, F.avg("close").over(frame(20, series)), series)
    s = F.stddev_pop("close").over(frame(20, series))
    out = df.withColumns({"bb_bbm": m, "_bb_s": s})
    return out.withColumns({
        "bb_bbh": F.col("bb_bbm") + 2 * F.col("_bb_s"),
        "bb_bbl": F.col("bb_bbm") - 2 * F.col("_bb_s"),
    }).withColumn("bb_width", div(F.col("bb_bbh") - F.col("bb_bbl"), F.col("bb_bbm"))).drop("_bb_s")


def add_stochastic(df: DataFrame, series=SERIES) -> DataFrame:
    """stoch over 14 rows (NULL until 14 rows or on a flat range); 3-row signal."""
    lo = F.min("low").over(frame(14, series))
    hi = F.max("high").over(frame(14, series))
    stoch = _full(14, div(100 * (F.col("close") - lo), hi - lo), series)
    out = df.withColumn("stoch", stoch)
    f3 = frame(3, series)
    return out.withColumn(
        "stoch_signal", F.when(F.count("stoch").over(f3) == 3, F.avg("stoch").over(f3)))


def add_obv(df: DataFrame, series=SERIES) -> DataFrame:
    """On-balance volume: running volume, negative on bars closing below the previous close."""
    prev = F.lag("close", 1).over(series_window(series))
    out = df.withColumn("_obv_dir", F.when(F.col("close") < prev, -1.0).otherwise(1.0))
    return out.withColumn(
        "obv", F.sum(F.col("_obv_dir") * F.col("volume")).over(running(series))).drop("_obv_dir")


def add_returns(df: DataFrame, series=SERIES) -> DataFrame:
    """Gap, intraday, drawdown and close-to-close returns.

    ``gap_atr_norm`` uses the ``atr`` column when present (see recurrences).
    """
    prev = F.lag("close", 1).over(series_window(series))
    out = df.withColumn("_prev", prev)
    p, o, c = F.col("_prev"), F.col("open"), F.col("close")
    atr = F.col("atr") if "atr" in df.columns else F.lit(None).cast("double")
    return out.withColumns({
        "gap_abs": o - p,
        "gap_pct": div(o - p, p),
        "open_to_close_return": div(c - o, o),
        "gap_atr_norm": div(o - p, atr),
        "drawdown_from_prev_close": div(F.col("low") - p, p),
        "simple_return": div(c, p) - 1,
        "log_return": ln_pos(div(c, p)),
    }).drop("_prev")


def add_volatility(df: DataFrame, series=SERIES) -> DataFrame:
    """Sample std of the non-NULL log returns among the last 5 and 10 rows."""
    if "log_return" not in df.columns:
        prev = F.lag("close", 1).over(series_window(series))
        df = df.withColumn("log_return", ln_pos(div(F.col("close"), prev)))
    return df.withColumns({
        f"volatility_{k}": F.stddev_samp("log_return").over(frame(k, series)) for k in (5, 10)
    })


ROLL_SIZES = (5, 10, 20, 50)


def add_rolling_stats(df: DataFrame, series=SERIES) -> DataFrame:
    """ma/min/max/sample std/normalised band over partial 5, 10, 20, 50-row frames."""
    cols = {}
    for k in ROLL_SIZES:
        f = frame(k, series)
        cols[f"ma_{k}"] = F.avg("close").over(f)
        cols[f"min_{k}"] = F.min("close").over(f)
        cols[f"max_{k}"] = F.max("close").over(f)
        cols[f"std_{k}"] = F.stddev_samp("close").over(f)
    out = df.withColumns(cols)
    bands = {f"norm_band_{k}": div(F.col("close") - F.col(f"ma_{k}"), F.col(f"std_{k}"))
             for k in ROLL_SIZES}
    bands["std_ratio_5_20"] = div(F.col("std_5"), F.col("std_20"))
    return out.withColumns(bands)


def sorted_quantile(sorted_values: Column, p: float) -> Column:
    """Linear-interpolation quantile of an ascending array (position p*(m-1)); NULL when empty."""
    m = F.size(sorted_values)
    pos = F.lit(p) * (m - 1)
    lo = F.floor(pos).cast("int")
    hi = F.ceil(pos).cast("int")
    v_lo = F.get(sorted_values, lo)
    v_hi = F.get(sorted_values, hi)
    return F.when(m > 0, v_lo + (pos - lo) * (v_hi - v_lo))


def add_rolling_quantiles(df: DataFrame, series=SERIES) -> DataFrame:
    """Linearly interpolated 25th, 50th, 75th percentiles over partial 5/10/20/50-row frames.

    One ``collect_list`` over the largest frame gathers the trailing closes;
    each smaller frame is a slice of it, sorted once, and the three quantiles
    are read from the sorted array.  This replaces twelve ``percentile``
    windows that would each rebuild their buffer for every frame.
    """
    largest = max(ROLL_SIZES)
    out = df.withColumn("_trail", F.collect_list("close").over(frame(largest, series)))
    cols = {}
    for k in ROLL_SIZES:
        tail = F.slice("_trail", F.greatest(F.size("_trail") - k + 1, F.lit(1)), k)
        cols[f"_sorted_{k}"] = F.array_sort(tail)
    out = out.withColumns(cols)
    qcols = {}
    for k in ROLL_SIZES:
        srt = F.col(f"_sorted_{k}")
        qcols[f"q25_{k}"] = sorted_quantile(srt, 0.25)
        qcols[f"median_{k}"] = sorted_quantile(srt, 0.5)
        qcols[f"q75_{k}"] = sorted_quantile(srt, 0.75)
    return out.withColumns(qcols).drop("_trail", *[f"_sorted_{k}" for k in ROLL_SIZES])


def add_rolling_moments(df: DataFrame, series=SERIES) -> DataFrame:
    """Bias-corrected skewness (m >= 3) and excess kurtosis (m >= 4) of close.

    Spark's ``skewness``/``kurtosis`` are the population moments g1 and g2; with
    m rows in the frame the sample versions are g1*sqrt(m(m-1))/(m-2) and
    ((m+1)*g2 + 6)*(m-1)/((m-2)(m-3)).  A flat frame gives 0 and -3.
    """
    cols = {}
    for k in (5, 10, 20):
        f = frame(k, series)
        m = F.count("close").over(f).cast("double")
        flat = F.min("close").over(f) == F.max("close").over(f)
        g1 = F.skewness("close").over(f)
        g2 = F.kurtosis("close").over(f)
        skew = g1 * F.sqrt(m * (m - 1)) / (m - 2)
        kurt = ((m + 1) * g2 + 6) * (m - 1) / ((m - 2) * (m - 3))
        cols[f"skew_{k}"] = F.when(m >= 3, F.when(flat, F.lit(0.0)).otherwise(skew))
        cols[f"kurt_{k}"] = F.when(m >= 4, F.when(flat, F.lit(-3.0)).otherwise(kurt))
    return df.withColumns(cols)


def add_up_flags(df: DataFrame, series=SERIES) -> DataFrame:
    """close_up and median_k_up: 1 when above the previous row's value, else 0."""
    if "median_5" not in df.columns:
        df = add_rolling_quantiles(df, series)
    w = series_window(series)
    cols = {"close_up": F.when(F.col("close") > F.lag("close", 1).over(w), 1).otherwise(0)}
    for k in ROLL_SIZES:
        c = f"median_{k}"
        cols[f"{c}_up"] = F.when(F.col(c) > F.lag(c, 1).over(w), 1).otherwise(0)
    return df.withColumns(cols)


def add_sign_entropy(df: DataFrame, series=SERIES) -> DataFrame:
    """entropy_20: binary entropy (nats) of the up-close share over 20 rows."""
    if "close_up" not in df.columns:
        w = series_window(series)
        df = df.withColumn(
            "close_up", F.when(F.col("close") > F.lag("close", 1).over(w), 1).otherwise(0))
    p = _full(20, F.avg("close_up").over(frame(20, series)), series)
    out = df.withColumn("_p", p)
    q = F.col("_p")
    ent = F.when((q <= 0) | (q >= 1), F.lit(0.0)).otherwise(
        -q * F.log(q) - (1 - q) * F.log(1 - q))
    return out.withColumn("entropy_20", F.when(q.isNotNull(), ent)).drop("_p")


def add_trend_line(df: DataFrame, series=SERIES) -> DataFrame:
    """Least-squares line of close on bar position over 30/60/90 rows, at the current bar.

    Positions in a frame of m rows ending at bar t are t-m+1 .. t, so the
    line needs only three frame sums: with x_bar = t - (m-1)/2 and
    Sxx = m(m^2-1)/12, slope = (sum(x*close) - x_bar*sum(close)) / Sxx and the
    value at t is mean(close) + slope*(m-1)/2.  Plain sums are far cheaper per
    row than ``regr_slope``/``regr_intercept`` on sliding frames.  Clean bars
    always carry a close; a frame of one row has no line (NULL).
    """
    if "bar_no" not in df.columns:
        df = df.withColumn("bar_no", F.row_number().over(series_window(series)))
    x = F.col("bar_no").cast("double")
    out = df.withColumn("_xy", x * F.col("close"))
    cols = {}
    for k in (30, 60, 90):
        f = frame(k, series)
        m = F.count(F.lit(1)).over(f).cast("double")
        sum_y = F.sum("close").over(f)
        slope = (F.sum("_xy").over(f) - (x - (m - 1) / 2) * sum_y) / (m * (m * m - 1) / 12)
        cols[f"trend_line_{k}"] = F.when(m >= 2, sum_y / m + slope * (m - 1) / 2)
    return out.withColumns(cols).drop("_xy")
