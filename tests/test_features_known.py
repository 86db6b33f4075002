"""Known answers for bar features, calendar flags and session labels."""

import datetime as dt
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from barsmith.functions import calendar as cal
from barsmith.functions.sessions import session_label
from barsmith.operators import recurrences as rec
from barsmith.operators import windows as win

from builders import bars, days


def _by_ts(df, cols):
    return df.orderBy("ts").select("ts", *cols).toPandas()


def test_lags_sma_and_zero_price(spark):
    rows = [{"ts": t, "open": float(i), "high": float(i), "low": float(i), "close": float(i),
             "volume": float(i)} for i, t in enumerate(days(dt.date(2020, 1, 1), 30))]
    out = win.add_volatility(win.add_sma(win.add_lags(bars(spark, rows))))
    pdf = _by_ts(out, ["close_lag_7", "sma_13", "log_return"])
    assert pdf["close_lag_7"].iloc[7] == 0.0
    assert pdf["sma_13"].iloc[12] == 6.0
    # Row 2 divides by a zero close: NULL rather than infinity.
    assert pd.isna(pdf["log_return"].iloc[1])


def test_input_order_does_not_matter(spark):
    rows = [{"ts": t, "close": float(10 + (i * 7) % 5)} for i, t in enumerate(days(dt.date(2021, 3, 1), 40))]
    shuffled = rows[:]
    random.Random(3).shuffle(shuffled)
    a = _by_ts(win.add_rolling_stats(win.add_sma(bars(spark, rows))), ["sma_13", "std_5", "ma_20"])
    b = _by_ts(win.add_rolling_stats(win.add_sma(bars(spark, shuffled).repartition(5))),
               ["sma_13", "std_5", "ma_20"])
    pd.testing.assert_frame_equal(a, b)


def test_up_flags(spark):
    rows = [{"ts": t, "close": c} for t, c in zip(days(dt.date(2020, 1, 1), 3), [1.0, 2.0, 1.0])]
    pdf = _by_ts(win.add_up_flags(bars(spark, rows)), ["close_up"])
    assert pdf["close_up"].tolist() == [0, 1, 0]


def test_returns_row_two(spark):
    vals = [(100, 99, 100), (110, 108, 109), (105, 100, 104), (100, 96, 98)]
    rows = [{"ts": t, "open": float(o), "high": 120.0, "low": float(lo), "close": float(c)}
            for t, (o, lo, c) in zip(days(dt.date(2020, 1, 1), 4), vals)]
    pdf = _by_ts(win.add_returns(bars(spark, rows)), ["gap_pct", "drawdown_from_prev_close",
                                                        "open_to_close_return"])
    assert abs(pdf["gap_pct"].iloc[1] - 0.10) < 1e-12
    assert abs(pdf["drawdown_from_prev_close"].iloc[1] - 0.08) < 1e-12
    assert abs(pdf["open_to_close_return"].iloc[1] + 1 / 110) < 1e-12


def test_recovery_bars(spark):
    lows = [99, 94, 97, 94, 96, 99]
    closes = [100, 99, 98, 95, 97, 100]
    rows = [{"ts": t, "low": float(lo), "high": 200.0, "close": float(c)}
            for t, lo, c in zip(days(dt.date(2020, 1, 1), 6), lows, closes)]
    out = rec.add_recurrences(bars(spark, rows))
    pdf = _by_ts(out, ["recovery_bars_5pct", "recovery_bars_10pct", "recovery_bars_20pct"])
    five = pdf["recovery_bars_5pct"]
    assert pd.isna(five.iloc[1]) and five.iloc[5] == 4
    assert pdf["recovery_bars_10pct"].isna().all() and pdf["recovery_bars_20pct"].isna().all()


def _ema_loop(x, alpha):
    s = [x[0]]
    for v in x[1:]:
        s.append(alpha * v + (1 - alpha) * s[-1])
    return np.array(s)


def test_recurrences_match_loops(spark):
    rng = np.random.default_rng(7)
    close = 100 + np.cumsum(rng.normal(0, 1, 80))
    high = close + rng.uniform(0, 2, 80)
    low = close - rng.uniform(0, 2, 80)
    rows = [{"ts": t, "close": float(c), "high": float(h), "low": float(lo)}
            for t, c, h, lo in zip(days(dt.date(2020, 1, 1), 80), close, high, low)]
    pdf = _by_ts(rec.add_recurrences(bars(spark, rows)), ["ema_10", "rsi_14", "macd", "macd_signal", "atr"])
    assert np.allclose(pdf["ema_10"], _ema_loop(close, 2 / 11), atol=1e-10)
    # RSI with Wilder smoothing, seeded with the row-1 change (0).
    ch = np.concatenate([[0.0], np.diff(close)])
    up = _ema_loop(np.clip(ch, 0, None), 1 / 14)
    dn = _ema_loop(np.clip(-ch, 0, None), 1 / 14)
    rsi = 100 - 100 / (1 + up / dn)
    assert pdf["rsi_14"].iloc[:13].isna().all()
    assert np.allclose(pdf["rsi_14"].iloc[13:], rsi[13:], atol=1e-9)
    line = _ema_loop(close, 2 / 13) - _ema_loop(close, 2 / 27)
    signal = _ema_loop(line[25:], 0.2)
    assert pdf["macd"].iloc[:25].isna().all() and np.allclose(pdf["macd"].iloc[25:], line[25:])
    assert pdf["macd_signal"].iloc[:33].isna().all()
    assert np.allclose(pdf["macd_signal"].iloc[33:], signal[8:])
    prev = np.concatenate([[np.nan], close[:-1]])
    tr = np.nanmax(np.vstack([high - low, np.abs(high - prev), np.abs(low - prev)]), axis=0)
    atr = [np.nan] * 13 + [tr[:14].mean()]
    for v in tr[14:]:
        atr.append((13 * atr[-1] + v) / 14)
    assert np.allclose(pdf["atr"].to_numpy(), np.array(atr), equal_nan=True)


def test_atr_short_series_is_null(spark):
    rows = [{"ts": t, "close": 10.0 + i} for i, t in enumerate(days(dt.date(2020, 1, 1), 10))]
    pdf = _by_ts(rec.add_recurrences(bars(spark, rows)), ["atr"])
    assert pdf["atr"].isna().all()


def test_rolling_moments_and_quantiles_match_pandas(spark):
    rng = np.random.default_rng(11)
    close = np.round(100 + np.cumsum(rng.normal(0, 1, 70)), 2)
    close[30:36] = 50.0  # a flat stretch
    rows = [{"ts": t, "close": float(c)} for t, c in zip(days(dt.date(2020, 1, 1), 70), close)]
    out = win.add_rolling_quantiles(win.add_rolling_moments(bars(spark, rows)))
    pdf = _by_ts(out, ["skew_5", "kurt_10", "median_20", "q25_50"])
    s = pd.Series(close)
    exp_skew = s.rolling(5, min_periods=3).skew()
    exp_kurt = s.rolling(10, min_periods=4).kurt()
    flat = s.rolling(5, min_periods=1).max() == s.rolling(5, min_periods=1).min()
    exp_skew[flat & exp_skew.notna()] = 0.0
    flat10 = s.rolling(10, min_periods=1).max() == s.rolling(10, min_periods=1).min()
    exp_kurt[flat10 & exp_kurt.notna()] = -3.0
    assert np.allclose(pdf["skew_5"], exp_skew, equal_nan=True, atol=1e-6)
    assert np.allclose(pdf["kurt_10"], exp_kurt, equal_nan=True, atol=1e-6)
    assert np.allclose(pdf["median_20"], s.rolling(20, min_periods=1).median())
    assert np.allclose(pdf["q25_50"], s.rolling(50, min_periods=1).quantile(0.25))


def test_trend_line_matches_least_squares(spark):
    close = np.array([3.0, 5.0, 4.0, 8.0, 9.0, 7.0, 12.0])
    rows = [{"ts": t, "close": float(c)} for t, c in zip(days(dt.date(2020, 1, 1), 7), close)]
    pdf = _by_ts(win.add_trend_line(bars(spark, rows)), ["trend_line_30"])
    assert pd.isna(pdf["trend_line_30"].iloc[0])
    for n in range(2, 8):
        x = np.arange(1, n + 1)
        b, a = np.polyfit(x, close[:n], 1)
        assert abs(pdf["trend_line_30"].iloc[n - 1] - (a + b * n)) < 1e-9


def _flags(spark, dates, cols):
    df = spark.createDataFrame([(dt.datetime(d.year, d.month, d.day),) for d in dates], "ts timestamp_ntz")
    return df.select("ts", *[e.alias(k) for k, e in cols.items()]).orderBy("ts").toPandas()


def test_witching_week_and_turn_of_month(spark):
    ds = [d.date() for d in days(dt.date(2024, 9, 2), 25, business=True)]
    pdf = _flags(spark, ds, cal.calendar_flag_columns(F.col("ts")))
    witching = [d.date() for d, f in zip(pdf["ts"], pdf["is_quadruple_witching_week"]) if f]
    assert witching == [dt.date(2024, 9, d) for d in (16, 17, 18, 19, 20)]
    tom = {d.date() for d, f in zip(pdf["ts"], pdf["is_turn_of_month"]) if f}
    assert dt.date(2024, 9, 30) in tom and dt.date(2024, 10, 1) in tom


def test_holidays_and_elections(spark):
    ds = [dt.date(2020, 12, 23), dt.date(2020, 12, 24), dt.date(2020, 12, 28), dt.date(2020, 12, 29)]
    pdf = _flags(spark, ds, cal.holiday_flag_columns(F.col("ts")))
    assert pdf["next_is_holiday"].tolist() == [False, True, False, False]
    ds = [dt.date(2020, 11, 25), dt.date(2020, 11, 26), dt.date(2020, 11, 27), dt.date(2020, 11, 30)]
    pdf = _flags(spark, ds, cal.holiday_flag_columns(F.col("ts")))
    assert pdf["prev_is_holiday"].tolist() == [False, False, True, False]
    ds = [dt.date(2020, 11, 3), dt.date(2022, 11, 8), dt.date(2010, 11, 2), dt.date(2021, 11, 2),
          dt.date(2020, 11, 4)]
    pdf = _flags(spark, ds, cal.holiday_flag_columns(F.col("ts")))
    got = dict(zip([t.date() for t in pdf["ts"]], pdf["is_election_day"]))
    assert got[dt.date(2020, 11, 3)] and got[dt.date(2022, 11, 8)] and got[dt.date(2010, 11, 2)]
    assert not got[dt.date(2021, 11, 2)] and not got[dt.date(2020, 11, 4)]
    # Juneteenth counts from 2021; New Year's Day 2022 (a Saturday) is observed on 2021-12-31.
    ds = [dt.date(2020, 6, 19), dt.date(2021, 6, 18), dt.date(2021, 12, 31), dt.date(2023, 11, 23)]
    pdf = _flags(spark, ds, cal.holiday_flag_columns(F.col("ts")))
    assert pdf["is_holiday"].tolist() == [False, True, True, True]


def test_session_labels(spark):
    times = [dt.datetime(2024, 1, 2, h, m) for h, m in ((8, 30), (10, 0), (13, 0), (15, 45), (17, 30), (16, 0))]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    out = df.select(session_label("ts", "bars").alias("b"), session_label("ts", "features").alias("f"),
                    session_label("ts", "evaluation").alias("e")).toPandas()
    assert out["b"].tolist() == ["after_hours", "open", "midday", "close", "after_hours", "close"]
    assert out["f"].tolist() == ["close", "open", "midday", "close", "close", "close"]
    assert out["e"].tolist() == ["after_hours", "opening", "midday", "close", "after_hours", "after_hours"]


def test_business_day_offsets(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (5, 6, 7, 8)], "d date")
    out = df.select(cal.add_business_days(F.col("d"), 1).alias("p1"),
                    cal.add_business_days(F.col("d"), -1).alias("m1"),
                    cal.add_business_days(F.col("d"), 2).alias("p2")).toPandas()
    assert out["p1"].tolist() == [dt.date(2024, 1, 8)] * 3 + [dt.date(2024, 1, 9)]
    assert out["m1"].tolist() == [dt.date(2024, 1, 4)] + [dt.date(2024, 1, 5)] * 3
    assert out["p2"].tolist() == [dt.date(2024, 1, 9)] * 3 + [dt.date(2024, 1, 10)]


def _session_rolling_brute_force(pdf):
    """Per row: mean and sample std of its bucket's daily mean r over the 5 latest
    valued days strictly before the row's day (plain loops over the table)."""
    pdf = pdf.copy()
    pdf["day"] = pdf["ts"].dt.date
    daily = pdf.groupby(["bucket", "day"])["_r"].mean()
    means, vols = [], []
    for _, row in pdf.iterrows():
        earlier = daily.loc[row["bucket"]]
        earlier = earlier[(earlier.index < row["day"]) & earlier.notna()].sort_index().tail(5)
        means.append(earlier.mean() if len(earlier) else np.nan)
        vols.append(earlier.std(ddof=1) if len(earlier) > 1 else np.nan)
    pdf["mean_bf"], pdf["vol_bf"] = means, vols
    return pdf


def test_recoveries_of_a_long_fall_take_linear_time():
    from barsmith.operators.recurrences import recovery_lengths

    close = np.geomspace(1e9, 1e-9, 1_000_000)
    assert recovery_lengths(close / 2, close, 0.05).isna().all()
    close[-1] = 1e9
    assert recovery_lengths(close / 2, close, 0.05).iloc[-1] == 1
    steps = np.array([10.0, 8.0, 7.0, 9.0, 10.0, 9.5])
    assert recovery_lengths(steps, steps, 0.1).tolist()[3:] == [1, 3, 3]
