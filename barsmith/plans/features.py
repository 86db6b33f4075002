"""Bar-level jobs: cleaning, technical indicators, calendar and session features.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the landed
tables, and returns a lazy DataFrame.  Indicator jobs work on the daily clean
bars; a series is one ticker ordered by bar time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions import calendar as cal
from barsmith.functions.sessions import session_label as session_expr
from barsmith.operators import recurrences as rec
from barsmith.operators import resample as rs
from barsmith.operators import running
from barsmith.operators import sessions as sess
from barsmith.operators import windows as win
from barsmith.operators.event_study import event_study as event_study_op
from barsmith.operators.factors import align_factors as align_factors_op
from barsmith.operators.factors import join_bar_factors
from barsmith.operators.feature_table import series_partitioned
from barsmith.plans.common import CLEAN_BARS_SQL_CTE, clean_bars, interval_bars, intraday_bars
from barsmith.sources.bars import ingest_bars as ingest_bars_op
from barsmith.sources.events import event_calendar as event_calendar_op
from barsmith.sources.sinks import stored
from barsmith.sources.tables import read_table

KEY = ["ticker", "ts"]


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean bar per (ticker, interval, ts) from the chosen feed."""
    return clean_bars(spark, data_dir)


def _daily(spark, data_dir, interval="1d"):
    return interval_bars(spark, data_dir, interval)


def _recurrence_input(spark, data_dir, interval="1d"):
    return _daily(spark, data_dir, interval).select("ticker", "interval", "ts", "high", "low", "close")


def sma(spark: SparkSession, data_dir: str, interval: str = "1d") -> DataFrame:
    out = win.add_sma(_daily(spark, data_dir, interval))
    return out.select(*KEY, "sma_13", "sma_20", "sma_26", "sma_50")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.add_recurrences(_recurrence_input(spark, data_dir)).select(*KEY, "rsi_14")


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rec.add_recurrences(_recurrence_input(spark, data_dir))
    return out.select(*KEY, "ema_5", "ema_10", "ema_20", "ema_50")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rec.add_recurrences(_recurrence_input(spark, data_dir))
    return out.select(*KEY, "macd", "macd_signal", "macd_diff")


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.add_recurrences(_recurrence_input(spark, data_dir)).select(*KEY, "atr")


def recovery_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rec.add_recurrences(_recurrence_input(spark, data_dir))
    return out.select(*KEY, "recovery_bars_5pct", "recovery_bars_10pct", "recovery_bars_20pct")


def bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    out = win.add_bollinger(_daily(spark, data_dir))
    return out.select(*KEY, "bb_bbm", "bb_bbh", "bb_bbl", "bb_width")


def stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.add_stochastic(_daily(spark, data_dir)).select(*KEY, "stoch", "stoch_signal")


def obv(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.add_obv(_daily(spark, data_dir)).select(*KEY, "obv")


RETURN_COLS = ["gap_abs", "gap_pct", "open_to_close_return", "gap_atr_norm",
               "drawdown_from_prev_close", "simple_return", "log_return"]


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = _daily(spark, data_dir).select("ticker", "interval", "ts", "open", "high", "low", "close")
    out = win.add_returns(rec.add_recurrences(bars))
    return out.select(*KEY, *RETURN_COLS)


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    out = win.add_volatility(_daily(spark, data_dir))
    return out.select(*KEY, "volatility_5", "volatility_10")


def lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.add_lags(_daily(spark, data_dir)).select(*KEY, "close_lag_1", "close_lag_7", "close_lag_14")


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    out = win.add_rolling_stats(_daily(spark, data_dir))
    cols = [f"{p}_{k}" for k in win.ROLL_SIZES for p in ("ma", "min", "max", "std", "norm_band")]
    return out.select(*KEY, *cols, "std_ratio_5_20")


def rolling_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    out = win.add_rolling_quantiles(_daily(spark, data_dir))
    cols = [f"{p}_{k}" for k in win.ROLL_SIZES for p in ("q25", "median", "q75")]
    return out.select(*KEY, *cols)


def rolling_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    out = win.add_rolling_moments(_daily(spark, data_dir))
    return out.select(*KEY, *[f"{p}_{k}" for k in (5, 10, 20) for p in ("skew", "kurt")])


def up_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    out = win.add_up_flags(_daily(spark, data_dir))
    return out.select(*KEY, "close_up", *[f"median_{k}_up" for k in win.ROLL_SIZES])


def sign_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.add_sign_entropy(_daily(spark, data_dir)).select(*KEY, "entropy_20")


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    out = win.add_trend_line(_daily(spark, data_dir))
    return out.select(*KEY, "trend_line_30", "trend_line_60", "trend_line_90")


def rolling_stl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust period-7 STL of the trailing 30/60/90 closes, last point of each frame."""
    from barsmith.operators.decompose import STL_COLS, add_rolling_stl

    bars = _daily(spark, data_dir).select("ticker", "interval", "ts", "close")
    return add_rolling_stl(bars).select(*KEY, *STL_COLS)


def session_label(spark: SparkSession, data_dir: str, scheme: str = "bars") -> DataFrame:
    """Session bucket of every intraday bar under the ``bars``, ``features`` or ``evaluation`` scheme."""
    bars = intraday_bars(spark, data_dir)
    return bars.select("ticker", "interval", "ts", session_expr("ts", scheme).alias("session"))


def session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    out = sess.add_session_history(intraday_bars(spark, data_dir))
    return out.select("ticker", "interval", "ts", "bucket", "bucket_return_mean_hist",
                      "bucket_return_vol_hist", "bucket_volume_mean_hist")


def session_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    out = sess.add_session_rolling(intraday_bars(spark, data_dir))
    return out.select("ticker", "interval", "ts", "bucket_return_mean_5d", "bucket_return_vol_5d")


def calendar_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = _daily(spark, data_dir).select(*KEY)
    return bars.withColumns(cal.calendar_cycle_columns("ts"))


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir).select(*KEY).withColumns(cal.calendar_flag_columns("ts"))


def holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir).select(*KEY).withColumns(cal.holiday_flag_columns("ts"))


def next_target_ts(last_ts, step, interval):
    """1d: next business day at midnight; intraday: last bar plus the last positive step, else 5 minutes."""
    daily = F.to_timestamp_ntz(cal.next_business_day(F.to_date(last_ts)))
    five = F.expr("INTERVAL 5 MINUTES")
    intraday = F.when(step.isNotNull() & (step > F.expr("INTERVAL 0 SECONDS")), last_ts + step) \
        .otherwise(last_ts + five)
    return F.when(interval == "1d", daily).otherwise(intraday)


def last_bars(bars: DataFrame) -> DataFrame:
    """Per (ticker, interval): last_ts, its close and the step from the bar before it."""
    w = Window.partitionBy("ticker", "interval").orderBy("ts")
    stepped = bars.withColumn("_step", F.col("ts") - F.lag("ts", 1).over(w))
    last = F.struct("ts", "close", "_step")
    return (stepped.groupBy("ticker", "interval").agg(F.max_by(last, "ts").alias("l"))
            .select("ticker", "interval", F.col("l.ts").alias("last_ts"),
                    F.col("l.close").alias("last_close"), F.col("l._step").alias("last_step")))


def next_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    last = last_bars(clean_bars(spark, data_dir).select("ticker", "interval", "ts", "close"))
    return last.select("ticker", "interval", "last_ts",
                       next_target_ts(F.col("last_ts"), F.col("last_step"), F.col("interval")).alias("target_ts"))


def persistence(last: DataFrame) -> DataFrame:
    """The next value of each series in ``last`` (see ``last_bars``) equals its last close."""
    return last.select("ticker", "interval", F.lit("_NaiveModel").alias("model"),
                       F.col("last_close").alias("actual"), F.col("last_close").alias("pred"),
                       next_target_ts(F.col("last_ts"), F.col("last_step"), F.col("interval")).alias("target_ts"))


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence forecast: the next value of each series equals its last close."""
    return persistence(last_bars(clean_bars(spark, data_dir).select("ticker", "interval", "ts", "close")))


def in_training_window(daily_months: int = 12, daily_days: int = 50, intraday_rows: int = 20000) -> Column:
    """Whether a bar is in the recent training window of its (ticker, interval) series."""
    series = Window.partitionBy("ticker", "interval")
    newest_first = series.orderBy(F.col("ts").desc())
    last = F.max("ts").over(series)
    start = F.to_timestamp_ntz(F.date_sub(F.add_months(F.to_date(last), -daily_months), daily_days)) \
        + (last - F.to_timestamp_ntz(F.to_date(last)))
    return F.when(F.col("interval") == "1d", F.col("ts") >= start) \
        .otherwise(F.row_number().over(newest_first) <= intraday_rows)


def training_window(bars: DataFrame, daily_months: int = 12, daily_days: int = 50,
                    intraday_rows: int = 20000) -> DataFrame:
    """Keep the recent training window of each (ticker, interval) series."""
    keep = in_training_window(daily_months, daily_days, intraday_rows)
    return bars.where(F.col("interval").isNotNull()).withColumn("_keep", keep).where("_keep").drop("_keep")


def training_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = clean_bars(spark, data_dir).select("ticker", "interval", "ts", "close")
    return training_window(bars).select("ticker", "interval", "ts", "close")


def resample_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.resample_weekly(_daily(spark, data_dir))


def resample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.resample_monthly(_daily(spark, data_dir))


def event_calendar(spark: SparkSession, data_dir: str, kind: str = "fomc") -> DataFrame:
    return event_calendar_op(spark, read_table(spark, data_dir, "market_events"), kind)


def align_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return align_factors_op(spark, _daily(spark, data_dir).select("ts"),
                            read_table(spark, data_dir, "factor_quotes"),
                            read_table(spark, data_dir, "market_events"))


def join_factors(spark: SparkSession, data_dir: str, interval: str = "1d",
                 max_ffill: int | None = 3) -> DataFrame:
    """Bars of one interval with factor columns matched on exact time (see ``join_bar_factors``)."""
    bars = _daily(spark, data_dir, interval).select("ticker", "interval", "ts", "close")
    out = join_bar_factors(bars, read_table(spark, data_dir, "factor_quotes"),
                           read_table(spark, data_dir, "market_events"), max_ffill)
    return out.select("ticker", "ts", "close", "vix_close", "credit_spread_proxy_close",
                      "rates_10y_close", "is_fomc_day")


# ---------------------------------------------------------------------------
# DuckDB reference SQL (views named after the landed tables).

INGEST_BARS_SQL = CLEAN_BARS_SQL_CTE + "SELECT * FROM clean"

SMA_SQL = CLEAN_BARS_SQL_CTE + """
SELECT ticker, ts,
       avg(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS sma_13,
       CASE WHEN count(*) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
            THEN avg(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma_20,
       avg(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) AS sma_26,
       CASE WHEN count(*) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50
            THEN avg(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50
FROM daily
"""

LAGS_SQL = CLEAN_BARS_SQL_CTE + """
SELECT ticker, ts,
       lag(close, 1) OVER (PARTITION BY ticker ORDER BY ts) AS close_lag_1,
       lag(close, 7) OVER (PARTITION BY ticker ORDER BY ts) AS close_lag_7,
       lag(close, 14) OVER (PARTITION BY ticker ORDER BY ts) AS close_lag_14
FROM daily
"""

BOLLINGER_SQL = CLEAN_BARS_SQL_CTE + """, b AS (
  SELECT ticker, ts,
         CASE WHEN count(*) OVER w = 20 THEN avg(close) OVER w END AS bb_bbm,
         stddev_pop(close) OVER w AS s
  FROM daily
  WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT ticker, ts, bb_bbm, bb_bbm + 2 * s AS bb_bbh, bb_bbm - 2 * s AS bb_bbl,
       CASE WHEN bb_bbm <> 0 THEN ((bb_bbm + 2 * s) - (bb_bbm - 2 * s)) / bb_bbm END AS bb_width
FROM b
"""

OBV_SQL = CLEAN_BARS_SQL_CTE + """, d AS (
  SELECT ticker, ts, volume,
         CASE WHEN close < lag(close) OVER (PARTITION BY ticker ORDER BY ts) THEN -1.0 ELSE 1.0 END AS dir
  FROM daily)
SELECT ticker, ts,
       sum(dir * volume) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS obv
FROM d
"""

CALENDAR_CYCLES_SQL = CLEAN_BARS_SQL_CTE + """
SELECT ticker, ts, isodow(ts)::INTEGER - 1 AS dow, day(ts)::INTEGER AS dom, month(ts)::INTEGER AS month,
       sin(2 * pi() * dayofyear(ts) / 7.0) AS sin_week, cos(2 * pi() * dayofyear(ts) / 7.0) AS cos_week,
       sin(2 * pi() * dayofyear(ts) / 30.5) AS sin_month, cos(2 * pi() * dayofyear(ts) / 30.5) AS cos_month,
       sin(2 * pi() * dayofyear(ts) / 91.25) AS sin_quarter, cos(2 * pi() * dayofyear(ts) / 91.25) AS cos_quarter,
       sin(2 * pi() * dayofyear(ts) / 365.0) AS sin_year, cos(2 * pi() * dayofyear(ts) / 365.0) AS cos_year
FROM daily
"""

SESSION_LABEL_SQL = CLEAN_BARS_SQL_CTE + """
SELECT ticker, "interval", ts,
       CASE WHEN hour(ts) * 60 + minute(ts) >= 570 AND hour(ts) * 60 + minute(ts) < 690 THEN 'open'
            WHEN hour(ts) * 60 + minute(ts) >= 690 AND hour(ts) * 60 + minute(ts) < 900 THEN 'midday'
            WHEN hour(ts) * 60 + minute(ts) >= 900 AND hour(ts) * 60 + minute(ts) <= 960 THEN 'close'
            ELSE 'after_hours' END AS session
FROM clean WHERE "interval" IN ('1h', '5m')
"""

NAIVE_FORECAST_SQL = CLEAN_BARS_SQL_CTE + """, last2 AS (
  SELECT ticker, "interval", ts, close,
         ts - lag(ts) OVER (PARTITION BY ticker, "interval" ORDER BY ts) AS step,
         row_number() OVER (PARTITION BY ticker, "interval" ORDER BY ts DESC) AS rn
  FROM clean)
SELECT ticker, "interval", '_NaiveModel' AS model, close AS actual, close AS pred,
       CASE WHEN "interval" = '1d' THEN
              CAST(CAST(ts AS DATE) + CASE isodow(ts) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS TIMESTAMP)
            WHEN step IS NOT NULL AND step > INTERVAL 0 SECOND THEN ts + step
            ELSE ts + INTERVAL 5 MINUTE END AS target_ts
FROM last2 WHERE rn = 1
"""

EVENT_CALENDAR_SQL = """
WITH parsed AS (
  SELECT CASE WHEN regexp_full_match(trim(event_date), '\\d{4}-\\d{2}-\\d{2}(T00:00:00)?')
                THEN try_strptime(substr(trim(event_date), 1, 10), '%Y-%m-%d')
              WHEN regexp_full_match(trim(event_date), '\\d{2}/\\d{2}/\\d{4}')
                THEN try_strptime(trim(event_date), '%m/%d/%Y') END::DATE AS d
  FROM market_events WHERE kind = 'fomc'),
days AS (SELECT unnest(generate_series(DATE '2017-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS date)
SELECT date, CASE WHEN date IN (SELECT d FROM parsed WHERE d IS NOT NULL) THEN 1 ELSE 0 END AS is_event_day
FROM days
"""


def indicator_table(landed: DataFrame) -> DataFrame:
    """Main features of every clean bar of ``landed``, from whole series."""
    bars = series_partitioned(ingest_bars_op(landed).select("ticker", "interval", "ts", "feed", "high", "low", "close", "volume"))
    return rec.add_recurrences(win.add_obv(win.add_sma(win.add_lags(bars)))).select(*running.TABLE_COLS)


def feature_table_snapshot(spark: SparkSession, data_dir: str, days_back: int = 10) -> DataFrame:
    """Main features of every bar as they stood ``days_back`` days before the latest bar's date.

    Only rows landed by then count, so a bar restated later shows its earlier values and a later
    arrival is absent. The table is stored with the state of each series. From it the rows landed
    since are added, and the outcome is held against a table built from all rows: a difference fails the job.
    """
    landed = read_table(spark, data_dir, "price_bars")
    moment = landed.agg(F.date_sub(F.to_date(F.max("ts")), days_back).cast("timestamp").alias("at")).scalar()
    snapshot = stored(running.build_table(landed.where(F.col("landed_at") <= moment)), "snapshot")
    refreshed = running.refresh_table(snapshot, landed.where(F.col("landed_at") > moment), landed.where(F.col("landed_at").isNotNull()))
    wrong = running.differences(refreshed, indicator_table(landed.where(F.col("landed_at").isNotNull()))).count()
    if wrong:
        raise ValueError(f"{wrong} bars of the refreshed table differ from those of a full build")
    return snapshot.select(*running.TABLE_COLS)


def event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns in the five bars before and after earnings, policy meetings and inflation releases."""
    return event_study_op(_daily(spark, data_dir), read_table(spark, data_dir, "market_events"))
