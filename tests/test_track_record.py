"""Errors to date from stored sums, against metrics of all forecasts at once."""

import pandas as pd
from pyspark.sql import functions as F

from barsmith.plans import forecasting


def test_dates_add_up_however_they_come(spark, tiny, tmp_path):
    realized = forecasting.realize_predictions(spark, tiny).toPandas()
    dates = sorted(realized.run_date.unique())
    half = len(dates) // 2
    for part in (dates[half:], dates[:half], dates[half - 2:half + 1]):  # the last dates are run again
        forecasting.add_to_track_record(spark, tiny, str(tmp_path / "sums"), list(part))
    keys = ["ticker", "model", "target_date"]
    record = forecasting.model_track_record(spark, tiny, str(tmp_path / "sums")).toPandas().sort_values(keys, ignore_index=True)
    at_once = forecasting.model_track_record(spark, tiny).toPandas().sort_values(keys, ignore_index=True)
    pd.testing.assert_frame_equal(record, at_once, rtol=1e-9)
    assert len(record) == len(realized.drop_duplicates(keys))

    latest = record.drop_duplicates(["ticker", "model"], keep="last").set_index(["ticker", "model"])
    metrics = forecasting.regression_metrics(spark, tiny).withColumn("rows", F.col("rows").cast("long")).toPandas().set_index(["ticker", "model"])
    columns = ["rows", "mae", "rmse", "mape", "r2"]
    pd.testing.assert_frame_equal(latest[columns].sort_index(), metrics[columns].sort_index(), rtol=1e-7, check_dtype=False)

    row = record.iloc[len(record) // 2]
    same = realized.model.isna() if row.model is None else realized.model == row.model
    own = realized[(realized.ticker == row.ticker) & same & (realized.target_date <= row.target_date)]
    assert row.rows == len(own) and abs(row.naive_mae - own.real_delta.abs().mean()) < 1e-9
    assert abs(row.hit_rate - own.direction.dropna().astype(float).mean()) < 1e-9
