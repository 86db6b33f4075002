"""End-to-end jobs that chain the operators the way a daily run does.

* ``build_feature_table``: clean bars -> full feature table with outside factors.
* ``refresh_feature_table_from``: upsert a stored feature table from new bars.
* ``train_models_job``: window, label, split, select, fit with time-aware search,
  and record models, metrics and importances.
* ``predict_and_evaluate_job``: score the newest models, add the ensemble,
  realise matured forecasts, write outcome and segment metrics.
* ``ingest_audit_job``: landed rows -> clean tables, quarantine, run log and row account.
* ``publish_forecasts_job``: the day's forecast table of all models and their ensemble.
* ``daily_trading_job``: signals -> picks -> standalone trades -> ledger,
  equity and summary tables.
* ``paper_account_job``: the daily picks traded with shared cash, one account per strategy.

Jobs that write take an output folder or make one; the query forms return the main table.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.aliases import ENSEMBLE_MODEL
from barsmith.operators import account
from barsmith.operators import evaluation as ev
from barsmith.operators import ledger as lg
from barsmith.operators import registry as reg
from barsmith.operators import signals as sg
from barsmith.operators import training as tr
from barsmith.operators import trees
from barsmith.operators.feature_table import build_features
from barsmith.operators.refresh import refresh_features
from barsmith.plans import features as ft_plans
from barsmith.plans import forecasting as fc_plans
from barsmith.plans import modeling as md_plans
from barsmith.plans import trading as tr_plans
from barsmith.plans.common import CLEAN_BARS_SQL_CTE, clean_bars, interval_bars
from barsmith.session import scratch_path
from barsmith.sources import audit
from barsmith.sources.bars import CLEAN_COLS, fill_prices
from barsmith.sources.forecasts import PREDICTION_COLS
from barsmith.sources.sinks import append_run_log, stored, write_if_rows, write_partitioned
from barsmith.sources.tables import read_table


def build_feature_table(spark: SparkSession, data_dir: str, with_factors: bool = True) -> DataFrame:
    """Every clean bar of every interval with ~125 feature columns (and factor columns)."""
    if not with_factors:
        return build_features(clean_bars(spark, data_dir))
    return build_features(clean_bars(spark, data_dir), read_table(spark, data_dir, "factor_quotes"),
                          read_table(spark, data_dir, "market_events"))


def write_feature_table(spark: SparkSession, data_dir: str, out_path: str) -> int:
    """Build and write the feature table partitioned by interval; returns rows written."""
    return write_partitioned(build_feature_table(spark, data_dir), out_path, ["interval"])


def refresh_feature_table_from(spark: SparkSession, data_dir: str, features: DataFrame,
                               with_factors: bool = True) -> DataFrame:
    """Refresh the feature table ``features`` against the current clean bars of ``data_dir``."""
    if not with_factors:
        return refresh_features(features, clean_bars(spark, data_dir))
    return refresh_features(features, clean_bars(spark, data_dir),
                            read_table(spark, data_dir, "factor_quotes"),
                            read_table(spark, data_dir, "market_events"))


MODEL_FAMILIES = ["Ridge", "ARIMAModel", "RandomForestRegressor", "GBTRegressor"]
MODEL_COLS = ("ticker string, model string, retrained int, features array<string>, intercept double, "
              "coefficients array<double>, params map<string,double>, path string")
IMPORTANCE_COLS = ("ticker string, feature string, importance_mean double, importance_std double, "
                   "importance_mean_minus_std double, model string")


def _linear_models(fits: DataFrame, name: str, features: list[str], params: Column) -> DataFrame:
    return fits.select("ticker", F.lit(name).alias("model"), "retrained", F.array(*map(F.lit, features)).alias("features"),
                       "intercept", "coefficients", params.alias("params"), F.lit(None).cast("string").alias("path"))


def train_models_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Fit several model families to every daily series and record models, metrics and importances.

    The split feature rows are written once; ridge (grid-searched, then refitted on
    the features that matter), AR(1), random forest and boosted trees all read them.
    The parameters of the trees are chosen on time-ordered folds of the training rows.
    Returns one row per ticker, model and ``retrained`` flag with its test metrics and
    ``status``: ``fitted``, or ``no_fit`` for a series with too little history or a
    degenerate one, which never stops the others.

    Under ``out_path`` (a folder of its own under the checkpoint folder by default), by
    run date: ``train_metrics``, as returned; ``models``, with coefficients, or for the
    trees, which all tickers share, the folder of the saved model; and ``importances``,
    by permutation on the test rows or, for the trees, by share of the gain in all splits.
    """
    out_path = out_path or scratch_path(spark, f"trained-{uuid.uuid4().hex}")
    daily = stored(interval_bars(spark, data_dir, "1d"), "daily-bars")
    rows = stored(md_plans.model_rows(spark, data_dir, daily), "model-rows")
    test, numbers = rows.where(F.col("dataset") == "test"), ["rows", "mae", "rmse", "mape"]
    ridge, ar1 = stored(md_plans.ridge_models(rows), "ridge-models"), stored(md_plans.ar1_models(rows), "ar1-models")
    ar1_test = md_plans.ar1_test_rows(rows)
    fits = md_plans.ridge_metrics(rows, ridge).select("ticker", "model", "retrained", *numbers)
    others = [tr.test_metrics_of(ar1_test, ar1, ["target_lag_1"]).withColumn("model", F.lit("ARIMAModel"))]
    models = [_linear_models(ridge, "Ridge", tr.RIDGE_FEATURES, F.create_map(F.lit("alpha"), F.col("alpha"))),
              _linear_models(ar1.withColumn("retrained", F.lit(0)), "ARIMAModel", ["target_lag_1"], F.create_map().cast("map<string,double>"))]
    importances = [
        tr.permutation_importance(test, ridge.where("retrained = 0").select("ticker", "intercept", "coefficients")).withColumn("model", F.lit("Ridge")),
        tr.permutation_importance(ar1_test, ar1, ["target_lag_1"]).withColumn("model", F.lit("ARIMAModel"))]
    saved, gains = [], []
    for name, estimator, grid in (("RandomForestRegressor", trees.forest, trees.FOREST_GRID), ("GBTRegressor", trees.boosted, trees.BOOSTED_PRESETS)):
        model, params, scores = trees.search(rows, estimator, grid, name)
        path = os.path.join(out_path, "tree_models", f"{name}-{uuid.uuid4().hex}")
        model.save(path)
        others.append(scores)
        saved.append((None, name, 0, trees.TREE_FEATURES, None, None, {k: float(v) for k, v in params.items()}, path))
        gains += [(None, f, float(v), None, None, name) for f, v in zip(trees.TREE_FEATURES, model.featureImportances.toArray())]
    for other in others:
        fits = fits.unionByName(other.withColumn("retrained", F.lit(0)).select("ticker", "model", "retrained", *numbers))
    fits = stored(fits.where(F.col("mae").isNotNull()), "fits")
    series = daily.select("ticker").distinct()
    planned = series.select("ticker", F.explode(F.array(*map(F.lit, MODEL_FAMILIES))).alias("model"))
    missing = planned.join(fits, ["ticker", "model"], "left_anti").select(
        "ticker", "model", F.lit(0).alias("retrained"), F.lit(0).cast("long").alias("rows"),
        *[F.lit(None).cast("double").alias(c) for c in numbers[1:]], F.lit("no_fit").alias("status"))
    metrics = stored(fits.withColumn("status", F.lit("fitted")).unionByName(missing), "train-metrics")
    outputs = {"train_metrics": metrics,
               "models": models[0].unionByName(models[1]).unionByName(spark.createDataFrame(saved, MODEL_COLS)),
               "importances": importances[0].unionByName(importances[1]).unionByName(spark.createDataFrame(gains, IMPORTANCE_COLS))}
    for name, table in outputs.items():
        write_partitioned(table.withColumn("run_date", F.current_date()), os.path.join(out_path, name), ["run_date"])
    return metrics


def latest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest test RMSE of each model in its ticker's latest training run."""
    tests = fc_plans.test_metrics(spark, data_dir).where(F.col("rmse").isNotNull())
    latest = tests.groupBy("ticker").agg(F.max("run_at").alias("run_at"))
    return tests.join(latest, ["ticker", "run_at"], "left_semi").groupBy("ticker", "model").agg(F.min("rmse").alias("rmse"))


def mean_forecast(rows: DataFrame) -> DataFrame:
    """One ensemble row per series: the mean of the forecasts in ``rows``."""
    return rows.groupBy("ticker", "interval").agg(
        F.lit(ENSEMBLE_MODEL).alias("model"), F.lit(None).cast("long").alias("model_id"), F.max("actual").alias("actual"),
        F.avg("pred").alias("pred"), F.max("target_ts").alias("target_ts"))


def top_three(scored: DataFrame, errors: DataFrame) -> DataFrame:
    """Mean forecast of each series' three scored models with the lowest error (ties by name)."""
    order = Window.partitionBy("ticker", "interval").orderBy("rmse", "model")
    ranked = scored.join(errors, ["ticker", "model"]).withColumn("_at", F.row_number().over(order))
    return mean_forecast(ranked.where(F.col("_at") <= 3))


def publish_forecasts_job(spark: SparkSession, data_dir: str, out_path: str | None = None,
                          run_date: dt.date | None = None) -> DataFrame:
    """Publish the day's forecasts: every newest model, persistence and the top-three ensemble.

    Persistence and ensemble rows cover the watchlist's series with two bars at least.
    A ticker that was never evaluated gets the mean of all its forecasts as its ensemble;
    one whose scored models were not evaluated gets none. The forecasts, and the number of
    models left out by reason, are written under ``out_path`` (a folder of their own under
    the checkpoint folder by default) for ``run_date`` (today by default). A rerun replaces
    that date only, and an empty result still leaves a table with its columns.
    """
    candidates, valid, latest = md_plans.scoring_inputs(spark, data_dir)
    scored = stored(reg.score_models(md_plans.usable_models(candidates, valid), latest)
                    .withColumnRenamed("algo", "model"), "scored")
    # A series with one bar has no step from the bar before.
    last = ft_plans.last_bars(clean_bars(spark, data_dir).select("ticker", "interval", "ts", "close"))
    listed = read_table(spark, data_dir, "watchlist").select("ticker").distinct()
    naive = ft_plans.persistence(last.where(F.col("last_step").isNotNull()).join(listed, "ticker", "left_semi"))
    singles = stored(scored.unionByName(naive.withColumn("model_id", F.lit(None).cast("long"))), "single-forecasts")
    errors = stored(latest_errors(spark, data_dir), "model-errors")
    unrated = singles.join(errors.select("ticker").distinct(), "ticker", "left_anti")
    forecasts = singles.unionByName(top_three(scored, errors)).unionByName(mean_forecast(unrated))

    out_path = out_path or scratch_path(spark, f"published-{uuid.uuid4().hex}")
    day = f"run_date={run_date or dt.date.today()}"
    reg.skipped_models(candidates, valid, scored).write.mode("overwrite").parquet(os.path.join(out_path, "unscored", day))
    published = os.path.join(out_path, "forecasts", day)
    columns = ["ticker", "interval", "model", "model_id", "actual", "pred", "target_ts"]
    forecasts.select(*columns).write.mode("overwrite").parquet(published)
    return spark.read.schema(forecasts.select(*columns).schema).parquet(published)


def predict_and_evaluate_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Forecast each series' next close and say how good the same model's forecasts have been.

    The newest registry models are scored on the latest features. The ensemble
    (``Top3Ensamble``) is the mean of the three with the lowest test RMSE in the
    ticker's latest training run. Both are held against all matured forecasts of the
    same ticker and model. The forecasts, outcomes and segment metrics are written under
    ``out_path`` (a folder of its own under the checkpoint folder by default).
    """
    out_path = out_path or scratch_path(spark, f"predicted-{uuid.uuid4().hex}")
    scored = stored(md_plans.score_latest(spark, data_dir).withColumnRenamed("algo", "model"), "scored")
    forecasts = stored(scored.unionByName(top_three(scored, latest_errors(spark, data_dir))), "forecasts")
    realised = stored(fc_plans.realized(spark, data_dir), "realised")
    write_partitioned(forecasts.withColumn("run_date", F.current_date()), os.path.join(out_path, "predictions"), ["run_date"])
    write_partitioned(realised.select(*ev.REALIZED_COLS), os.path.join(out_path, "outcomes"), ["run_date"])
    write_partitioned(ev.segment_metrics(realised), os.path.join(out_path, "segment_metrics"), ["segment_type", "model"])
    return forecasts.join(ev.regression_metrics(realised), ["ticker", "model"], "left")


def daily_trading_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Signals from each day's forecasts, daily picks, standalone trades written as
    a ledger, then equity and the per-strategy summary of that ledger.

    All three are written under ``out_path`` (a folder of its own under the checkpoint
    folder by default). Returns the strategy summary.
    """
    out_path = out_path or scratch_path(spark, f"traded-{uuid.uuid4().hex}")
    signals = tr_plans.strategy_signals(spark, data_dir)
    daily = interval_bars(spark, data_dir, "1d").select("ticker", "ts", "close")
    trades = sg.signal_outcomes(signals, daily)
    ledger = stored(sg.trades_to_ledger(trades), "ledger")
    equity = stored(lg.ledger_equity(ledger, daily), "equity")
    summary = stored(lg.strategy_summary(ledger, equity), "strategy-summary")
    for name, table in (("ledger", ledger), ("equity", equity), ("strategy_summary", summary)):
        write_partitioned(table, os.path.join(out_path, name), ["strategy"])
    return summary


def paper_account_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """What would each strategy's account be worth, had it traded the daily picks?

    Under ``out_path`` (a folder of its own under the checkpoint folder by default):
    ``accounts`` with a row per strategy and day, ``trades`` with the reason of each
    sale, and ``open_positions`` as they are after the last day. Returns the accounts.
    """
    out_path = out_path or scratch_path(spark, f"accounts-{uuid.uuid4().hex}")
    signals = stored(tr_plans.strategy_signals(spark, data_dir), "signals")
    days = stored(account.paper_accounts(signals, interval_bars(spark, data_dir, "1d").select("ticker", "ts", "close")), "account-days")
    last = days.agg(F.max("day")).scalar()
    outputs = {"accounts": days.select(*account.ACCOUNT_COLS),
               "trades": days.select("strategy", "day", F.inline("trades")),
               "open_positions": days.where(F.col("day") == last).select("strategy", "day", F.inline("holdings"))}
    for name, table in outputs.items():
        table.write.mode("overwrite").parquet(os.path.join(out_path, name))
    return outputs["accounts"]


def ingest_audit_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write clean bars and forecasts, set unusable rows aside, and account for every landed row.

    Under ``out_path`` (a folder of its own under the checkpoint folder by default): ``bars``
    and ``quarantined_bars`` by interval, ``predictions`` and ``quarantined_forecasts`` by run
    date, and ``run_log`` with a row per table. A rerun replaces only the partitions it
    writes; a table without rows is not written at all, so it never replaces good data.
    Returns the number of landed rows per source, slice and outcome.
    """
    out_path = out_path or scratch_path(spark, f"ingested-{uuid.uuid4().hex}")
    bars = stored(audit.judged_bars(read_table(spark, data_dir, "price_bars")), "judged-bars")
    forecasts = audit.judged_forecasts(read_table(spark, data_dir, "forecasts"))
    written, unusable = F.col("outcome") == "written", F.col("outcome").isin("null_close", "unreadable_pred", "missing_actual")
    reason = F.col("outcome").alias("reason")
    outputs = [
        ("bars", fill_prices(bars.where(written)).select(*CLEAN_COLS), "interval"),
        ("quarantined_bars", bars.where(unusable).select(*CLEAN_COLS, "landed_at", reason), "interval"),
        ("predictions", forecasts.where(written).select(*PREDICTION_COLS).dropDuplicates(), "run_date"),
        ("quarantined_forecasts", forecasts.where(unusable).select(
            "file_name", "run_date", "ticker", "model", "pred_text", "actual", reason), "run_date"),
    ]
    for name, table, part in outputs:
        rows = write_if_rows(table, os.path.join(out_path, name), [part])
        append_run_log(spark, os.path.join(out_path, "run_log"), dt.date.today(), name, rows, len(table.columns))
    return audit.row_account(bars, "price_bars", F.col("interval")).unionByName(
        audit.row_account(forecasts, "forecasts", F.substring("file_name", 1, 10)))


# DuckDB reference SQL for the row account of ``ingest_audit_job``.
INGEST_AUDIT_SQL = CLEAN_BARS_SQL_CTE + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY feed, ticker, "interval", ts, landed_at) AS copy_no,
         max(landed_at) OVER (PARTITION BY feed, ticker, "interval", ts) AS newest
  FROM landed),
bar_rows AS (
  SELECT n."interval" AS slice,
         CASE WHEN copy_no > 1 THEN 'copy' WHEN landed_at < newest THEN 'superseded'
              WHEN c.feed <> n.feed THEN 'other_feed' WHEN close IS NULL THEN 'null_close' ELSE 'written' END AS outcome
  FROM numbered n LEFT JOIN chosen c ON c.ticker = n.ticker AND c."interval" = n."interval"),
forecast_groups AS (SELECT *, count(*) AS n FROM forecasts GROUP BY ALL),
read_forecasts AS (
  SELECT n, actual, substr(file_name, 1, 10) AS slice,
         TRY_CAST(regexp_replace(regexp_replace(pred, '\\s+', '', 'g'), '^\\[(.*)\\]$', '\\1') AS DOUBLE) AS pv
  FROM forecast_groups)
SELECT 'price_bars' AS source, slice, outcome, count(*) AS rows FROM bar_rows GROUP BY ALL
UNION ALL
SELECT 'forecasts', slice, 'copy', CAST(sum(n - 1) AS BIGINT) FROM read_forecasts GROUP BY slice HAVING sum(n - 1) > 0
UNION ALL
SELECT 'forecasts', slice,
       CASE WHEN pv IS NULL OR NOT isfinite(pv) THEN 'unreadable_pred'
            WHEN actual IS NULL OR isnan(actual) THEN 'missing_actual' ELSE 'written' END AS outcome, count(*)
FROM read_forecasts GROUP BY slice, outcome
"""
