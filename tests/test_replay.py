"""Model versions replayed over their time in service, against scoring the series cut off at each bar."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith.operators import registry
from barsmith.plans import modeling
from barsmith.schemas import MODEL_REGISTRY
from barsmith.sources.tables import read_table


def test_service_times(spark):
    rows = [(i, f"A_1d_{algo}_x", "A", "1d", dt.datetime.fromisoformat(day), ["close"], "", "diff", 0.0, [1.0], None, "") for i, algo, day in [
        (1, "RF", "2024-01-01"), (2, "rf", "2024-01-03"), (3, "RF", "2024-01-03"), (4, "RF", "2024-01-09"), (5, "ridge", "2024-01-02")]]
    found = registry.service_times(spark.createDataFrame(rows, MODEL_REGISTRY)).orderBy("model_id").collect()
    assert [(r["model_id"], r["until"] and r["until"].day) for r in found] == [(1, 3), (3, 9), (4, None), (5, None)]


def test_replay_equals_scoring_the_series_as_it_stood(spark, small, tmp_path):
    replayed = modeling.replay_models_job(spark, small).toPandas()
    assert replayed["model_id"].is_unique and (replayed["bars"] > 0).all() and replayed["hit_rate"].between(0, 1).all()
    # Versions with few bars in service, each bar scored by the job for latest bars on a table that ends there.
    listed = read_table(spark, small, "watchlist").toPandas()["ticker"]
    model = replayed[(replayed["interval"] == "1d") & (replayed["bars"] <= 3) & replayed["ticker"].isin(listed)].sort_values("model_id").iloc[0]
    versions = read_table(spark, small, "model_registry")
    own = versions.where(F.col("model_id") == int(model["model_id"]))
    usable = modeling.usable_models(versions, registry.validate_model_schema(versions))
    times = registry.service_times(usable).where(F.col("model_id") == int(model["model_id"])).first()
    bars = modeling.ingest_bars(read_table(spark, small, "price_bars").where((F.col("ticker") == model["ticker"]) & (F.col("interval") == "1d"))).orderBy("ts").toPandas()
    served = [i for i in range(len(bars) - 1) if bars["ts"][i] > times["trained_at"] and (times["until"] is None or bars["ts"][i] <= times["until"])]
    assert len(served) == model["bars"]
    own.write.parquet(str(tmp_path / "model_registry.parquet"))
    for table in ("factor_quotes", "market_events", "watchlist"):
        read_table(spark, small, table).write.parquet(str(tmp_path / f"{table}.parquet"))
    errors = []
    for i in served:
        cut = read_table(spark, small, "price_bars").where((F.col("ticker") == model["ticker"]) & (F.col("ts") <= F.lit(bars["ts"][i]).cast("timestamp_ntz")))
        cut.write.mode("overwrite").parquet(str(tmp_path / "price_bars.parquet"))
        errors.append(abs(modeling.score_latest(spark, str(tmp_path)).first()["pred"] - bars["close"][i + 1]))
    assert sum(errors) / len(errors) == pytest.approx(model["mae"], rel=1e-9)
