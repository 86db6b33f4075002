"""Model registry: newest versions, feature-schema checks and scoring of linear models.

Scoring is a join, not a loop: each model row is joined to its series' latest
feature values, held as one map from feature name to value, and the dot
product of coefficients and values is folded over the feature list with a
higher-order function inside the JVM.  No explode, no regrouping: the work is
one join that scales with the number of models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.aliases import algo_of_registry_name
from barsmith.functions.numeric import finite


def feature_tuple_text(features) -> F.Column:
    """The feature list written as a Python tuple literal: ('a', 'b') or ('a',)."""
    features = F.col(features) if isinstance(features, str) else features
    quoted = F.transform(features, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    body = F.array_join(quoted, ", ")
    trailing = F.when(F.size(features) == 1, F.lit(",")).otherwise(F.lit(""))
    return F.concat(F.lit("("), body, trailing, F.lit(")"))


def expected_schema_hash(features) -> F.Column:
    """First 10 lower-case hex digits of SHA-1 of the UTF-8 tuple text."""
    return F.substring(F.sha1(F.encode(feature_tuple_text(features), "UTF-8")), 1, 10)


def validate_model_schema(registry: DataFrame) -> DataFrame:
    exp = expected_schema_hash("features")
    return registry.select("model_id", "schema_hash", exp.alias("expected_hash"),
                           F.coalesce(F.col("schema_hash") == exp, F.lit(False)).alias("valid"))


def latest_models(registry: DataFrame, watchlist: DataFrame, clean_bars: DataFrame) -> DataFrame:
    """Newest version per (ticker, interval, algo) for watchlist tickers with >= 2 bars.

    Ties on ``trained_at`` go to the larger ``model_id``.
    """
    listed = watchlist.select("ticker").distinct()
    counts = (clean_bars.groupBy("ticker", "interval").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= 2).select("ticker", "interval"))
    models = (registry.withColumn("algo", algo_of_registry_name("model_name"))
              .join(listed, "ticker", "left_semi")
              .join(counts, ["ticker", "interval"], "left_semi"))
    newest = models.groupBy("ticker", "interval", "algo").agg(
        F.max(F.struct("trained_at", "model_id")).alias("_best"))
    return newest.select("ticker", "interval", "algo", F.col("_best.model_id").alias("model_id"),
                         F.col("_best.trained_at").alias("trained_at"))


def latest_rows(features: DataFrame, names: list[str], raw: tuple = ()) -> DataFrame:
    """One row per (ticker, interval): the latest bar's ``names`` as doubles in ``_v``,
    its ``raw`` columns as they are in ``_r``, and in ``_f`` which names have a value on any bar.

    A grouped ``max_by``, pre-aggregated map-side; ``features`` partitioned by
    series needs no shuffle for it.
    """
    aggs = [F.max_by(F.struct(*[finite(F.col(n).cast("double")).alias(n) for n in names]), "ts").alias("_v"),
            F.struct(*[F.max(finite(F.col(n).cast("double")).isNotNull()).alias(n) for n in names]).alias("_f"),
            F.max("ts").alias("last_ts")]
    if raw:
        aggs.append(F.max_by(F.struct(*raw), "ts").alias("_r"))
    return features.groupBy("ticker", "interval").agg(*aggs)


def name_map(row: str, names: list[str]) -> Column:
    """The fields ``names`` of the struct column ``row`` as a map from name to value."""
    return F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[F.col(f"{row}.{n}") for n in names]))


def input_gaps(models: DataFrame, latest: DataFrame) -> DataFrame:
    """Per model, how many entries of its feature list are absent, all_null, imputed or present.

    ``models``: model_id, ticker, interval, features, feature_medians. ``latest``: ticker,
    interval, values (map of name to latest value) and filled (map of name to whether
    any bar has a value). Entries are judged in that order, as ``score_models`` reads them.
    """
    lone_lag = F.lit("target_lag_1")

    def group(name: Column, i: Column) -> Column:
        name = F.when(name == lone_lag, F.lit("delta")).otherwise(name)
        return (F.when(~F.map_contains_key("values", name), "absent")
                .when(~F.element_at("filled", name), "all_null")
                .when(F.element_at("values", name).isNotNull(), "present")
                .when(F.get("feature_medians", i).isNotNull(), "imputed_median").otherwise("imputed_zero"))

    judged = (models.join(latest, ["ticker", "interval"])
              .select("model_id", "ticker", "interval", F.transform("features", group).alias("groups")))
    return judged.select("model_id", "ticker", "interval", *[
        F.size(F.filter("groups", lambda g: g == wanted)).cast("long").alias(wanted)
        for wanted in ("absent", "all_null", "imputed_median", "imputed_zero", "present")])


def service_times(models: DataFrame) -> DataFrame:
    """``models`` with ``algo`` and ``until``, when the next version of the same ticker, interval and algo was trained.

    Of versions trained at the same moment, only the one with the largest ``model_id`` ever serves.
    """
    kind = ["ticker", "interval", "algo"]
    moment = Window.partitionBy(*kind, "trained_at")
    named = models.withColumn("algo", algo_of_registry_name("model_name")).withColumn("_last", F.max("model_id").over(moment))
    return (named.where(F.col("model_id") == F.col("_last")).drop("_last")
            .withColumn("until", F.lead("trained_at").over(Window.partitionBy(*kind).orderBy("trained_at"))))


def forecast_price() -> Column:
    """The price forecast of a linear model (features, coefficients, feature_medians, intercept, target_type)
    for the inputs ``values`` (map of feature name to value) and ``last_close``.

    A feature missing from the map counts 0; a NULL value takes the stored
    median at its position, else 0.  A lone ``target_lag_1`` reads ``delta``.
    """
    lone_lag = (F.size("features") == 1) & (F.get(F.col("features"), 0) == "target_lag_1")

    def term(acc, i):
        name = F.when(lone_lag, F.lit("delta")).otherwise(F.get(F.col("features"), i))
        x = F.when(F.map_contains_key("values", name),
                   F.coalesce(F.element_at("values", name), F.get(F.col("feature_medians"), i),
                              F.lit(0.0))).otherwise(F.lit(0.0))
        return acc + F.coalesce(F.get(F.col("coefficients"), i) * x, F.lit(0.0))

    positions = F.sequence(F.lit(0), F.size("features") - 1)
    dot = F.when(F.size("features") > 0, F.aggregate(positions, F.lit(0.0), term)).otherwise(0.0)
    out, close = F.col("intercept") + dot, F.col("last_close")
    return (F.when(F.col("target_type") == "diff", close + out)
            .when(F.col("target_type") == "return", close * (1 + out))
            .otherwise(out))


def score_models(models: DataFrame, latest: DataFrame) -> DataFrame:
    """Score linear/autoregressive models on their series' latest feature values.

    ``models``: model_id, ticker, interval, algo and what ``forecast_price`` reads of a model.
    ``latest``: ticker, interval, values, last_close, target_ts.
    """
    return models.join(latest, ["ticker", "interval"], "inner").select(
        "ticker", "interval", "algo", "model_id", F.col("last_close").alias("actual"), forecast_price().alias("pred"), "target_ts")


def skipped_models(candidates: DataFrame, valid: DataFrame, scored: DataFrame) -> DataFrame:
    """Count of candidate models not scored, by reason."""
    c = candidates.join(valid.select("model_id", "valid"), "model_id", "left")
    reason = (F.when(F.col("coefficients").isNull() | F.col("intercept").isNull(), "no_coefficients")
              .when(~F.coalesce("valid", F.lit(False)), "schema_mismatch")
              .otherwise("no_latest_bar"))
    unscored = c.join(scored.select("model_id"), "model_id", "left_anti")
    return unscored.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("models"))
