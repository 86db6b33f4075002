"""Forecast jobs: clean forecast files, realise them against bars, score and report.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.aliases import algo_of_run_model, canonical_model_sql, ticker_of_run_model
from barsmith.functions.calendar import utc_date
from barsmith.operators import evaluation as ev
from barsmith.operators import reports as rp
from barsmith.operators import track_record as track
from barsmith.plans.common import interval_bars, predictions
from barsmith.session import scratch_path
from barsmith.sources.sinks import write_partitioned
from barsmith.sources.tables import read_table


def ingest_forecast_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean predictions table: one row per distinct readable forecast row."""
    return predictions(spark, data_dir)


def realized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised forecasts including the previous close (``prev``)."""
    return ev.realize(predictions(spark, data_dir),
                      interval_bars(spark, data_dir, "1d").select("ticker", "ts", "close"),
                      read_table(spark, data_dir, "market_events"))


def realize_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return realized(spark, data_dir).select(*ev.REALIZED_COLS)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.regression_metrics(realized(spark, data_dir))


def add_to_track_record(spark: SparkSession, data_dir: str, sums_path: str, run_dates: list[dt.date] | None = None) -> int:
    """Store the error sums of the forecasts made on ``run_dates`` (all by default); a date that is stored already is replaced."""
    rows = realized(spark, data_dir)
    chosen = rows if run_dates is None else rows.where(F.col("run_date").isin(run_dates))
    return write_partitioned(track.error_sums(chosen), sums_path, ["run_date"])


def model_track_record(spark: SparkSession, data_dir: str, sums_path: str | None = None) -> DataFrame:
    """How good has each model been so far, day by day?

    Reads the stored sums under ``sums_path`` alone, which ``add_to_track_record`` keeps up to date;
    without a path, those of all forecasts are stored first.
    """
    if sums_path is None:
        sums_path = scratch_path(spark, f"track-record-{uuid.uuid4().hex}")
        add_to_track_record(spark, data_dir, sums_path)
    return track.track_record(spark.read.schema(track.SCHEMA).parquet(sums_path))


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.segment_metrics(realized(spark, data_dir))


def regime_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.regime_metrics(realized(spark, data_dir))


def drift_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.drift_score(ev.regime_groups(realized(spark, data_dir)))


def prediction_shift(spark: SparkSession, data_dir: str, prev_date=None, curr_date=None,
                     threshold: float = 0.1) -> DataFrame:
    """Forecast shift between two run dates (default: the two latest run dates)."""
    preds = predictions(spark, data_dir)
    if prev_date is None or curr_date is None:
        dates = preds.select("run_date").distinct()
        last_two = dates.orderBy(F.col("run_date").desc()).limit(2)
        prev_date, curr_date = last_two.agg(F.min("run_date")).scalar(), last_two.agg(F.max("run_date")).scalar()
    return ev.prediction_shift(preds, prev_date, curr_date, threshold)


def test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct test-set training metrics with ticker and canonical model parsed."""
    tm = read_table(spark, data_dir, "train_metrics").where(F.col("dataset") == "test").dropDuplicates()
    return tm.select("run_at", utc_date("run_at").alias("run_day"),
                     ticker_of_run_model("model").alias("ticker"),
                     algo_of_run_model("model").alias("model"), "retrained",
                     "mae", "mse", "rmse", "mape", "r2", "evs")


def top3_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    tm = test_metrics(spark, data_dir).where(F.col("rmse").isNotNull())
    return ev.top3_ensemble(predictions(spark, data_dir), tm)


def clean_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.clean_outcomes(realized(spark, data_dir))


def error_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.error_matrix(clean_outcomes(spark, data_dir))


def direction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.direction_accuracy(clean_outcomes(spark, data_dir))


def error_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.error_profiles(clean_outcomes(spark, data_dir))


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.forecast_coverage(predictions(spark, data_dir), read_table(spark, data_dir, "watchlist"))


def model_stability(spark: SparkSession, data_dir: str, runs: int = 20) -> DataFrame:
    """Mean test MAE per (ticker, model) over the latest ``runs`` run dates."""
    tm = test_metrics(spark, data_dir)
    dates = tm.select("run_day").distinct()
    recent = (dates.orderBy(F.col("run_day").desc()).limit(runs))
    kept = tm.join(F.broadcast(recent), "run_day", "left_semi")
    return kept.groupBy("ticker", "model").agg(F.avg("mae").alias("mean_mae"),
                                                F.count("mae").alias("rows"))


def ranked_models(tm: DataFrame) -> DataFrame:
    """Per ticker's latest run: each model's MAE (retrained row preferred, the lower of two) and its rank."""
    latest = tm.groupBy("ticker").agg(F.max("run_at").alias("run_at"))
    last_run = tm.join(latest, ["ticker", "run_at"], "left_semi")
    per_model = last_run.groupBy("ticker", "model").agg(
        F.max_by("mae", F.struct("retrained", F.col("mae").isNotNull(), -F.col("mae"))).alias("mae"))
    w = Window.partitionBy("ticker").orderBy(F.col("mae").asc_nulls_last(), "model")
    return per_model.withColumn("rank", F.row_number().over(w))


def rank_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_models(test_metrics(spark, data_dir)).select("ticker", "model", "mae", "rank")


def model_leaderboard(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    tm = test_metrics(spark, data_dir).where(F.col("mae").isNotNull())
    latest = tm.agg(F.max("run_day").alias("run_day"))
    last = tm.join(F.broadcast(latest), "run_day", "left_semi")
    order = [F.col("mae"), F.col("ticker"), F.col("model"), F.col("retrained")]
    top = last.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "ticker", "model", "retrained", "mae", "rmse")


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.top_features(read_table(spark, data_dir, "importances"))


def driver_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.driver_stability(read_table(spark, data_dir, "importances"))


# ---------------------------------------------------------------------------
# DuckDB reference SQL (views named after the landed tables).

CLEAN_FORECASTS_SQL_CTE = """
WITH raw AS (SELECT DISTINCT * FROM forecasts),
parsed AS (
  SELECT CASE WHEN regexp_full_match(substr(trim(file_name), 1, 10), '\\d{4}-\\d{2}-\\d{2}')
              THEN try_strptime(substr(trim(file_name), 1, 10), '%Y-%m-%d')::DATE END AS run_date,
         ticker, """ + canonical_model_sql("model") + """ AS model,
         CASE WHEN isfinite(actual) THEN actual END AS actual,
         TRY_CAST(regexp_replace(regexp_replace(pred, '\\s+', '', 'g'), '^\\[(.*)\\]$', '\\1') AS DOUBLE) AS pv,
         CASE WHEN regexp_full_match(substr(trim(predicted), 1, 10), '\\d{4}-\\d{2}-\\d{2}')
              THEN try_strptime(substr(trim(predicted), 1, 10), '%Y-%m-%d')::DATE END AS pdate
  FROM raw),
clean_forecasts AS (
  SELECT DISTINCT run_date, ticker, model, actual, pv AS pred, coalesce(pdate, run_date) AS target_date,
         pv - actual AS delta, CASE WHEN actual = 0 THEN 0.0 ELSE (pv - actual) / actual END AS delta_pct
  FROM parsed WHERE pv IS NOT NULL AND isfinite(pv) AND actual IS NOT NULL)
"""

INGEST_FORECAST_FILES_SQL = CLEAN_FORECASTS_SQL_CTE + "SELECT * FROM clean_forecasts"

MODEL_STABILITY_SQL = """
WITH tm AS (
  SELECT DISTINCT * FROM train_metrics WHERE dataset = 'test'),
parsed AS (
  SELECT CAST(run_at AT TIME ZONE 'UTC' AS DATE) AS run_day, split_part(model, '_', 1) AS ticker,
         """ + canonical_model_sql("substr(model, instr(model, '_') + 1)") + """ AS model, mae
  FROM tm),
recent AS (SELECT DISTINCT run_day FROM parsed ORDER BY run_day DESC LIMIT 20)
SELECT ticker, model, avg(mae) AS mean_mae, count(mae) AS rows
FROM parsed WHERE run_day IN (SELECT run_day FROM recent)
GROUP BY ticker, model
"""
