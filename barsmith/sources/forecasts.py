"""Cleaning of dated forecast-file rows into a predictions table.

Forecast files come in several shapes: current files with a model column,
legacy files without model or actual and with bracketed numbers such as
``[50.8481]``, target dates written with or without a time, and junk
numbers (``nan``, ``err``, ``1e999``, empty).  Every shape is accepted; rows
whose forecast or last close cannot be read are quarantined, not dropped
silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.aliases import ENSEMBLE_MODEL, canonical_model
from barsmith.functions.numeric import div, finite

PREDICTION_COLS = ["run_date", "ticker", "model", "actual", "pred", "target_date", "delta",
                   "delta_pct"]


def parse_pred(text) -> "F.Column":
    """Blanks and one pair of square brackets removed, then read as a finite number."""
    text = F.col(text) if isinstance(text, str) else text
    compact = F.regexp_replace(text, r"\s+", "")
    unwrapped = F.regexp_replace(compact, r"^\[(.*)\]$", "$1")
    return finite(unwrapped.try_cast("double"))


def _date_prefix(text) -> "F.Column":
    text = F.col(text) if isinstance(text, str) else text
    head = F.substring(F.trim(text), 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def repaired(rows: DataFrame, *keep: str) -> DataFrame:
    """Each forecast row with its fields repaired (pred/actual may be NULL), and the columns ``keep``."""
    run_date = _date_prefix(F.col("file_name"))
    pred = parse_pred("pred")
    actual = finite("actual")
    return (rows
            .select(
                run_date.alias("run_date"),
                F.col("ticker"),
                canonical_model("model").alias("model"),
                actual.alias("actual"),
                pred.alias("pred"),
                F.coalesce(_date_prefix("predicted"), run_date).alias("target_date"),
                F.col("file_name"), F.col("pred").alias("pred_text"), *keep)
            .withColumns({
                "delta": F.col("pred") - F.col("actual"),
                "delta_pct": F.when(F.col("actual") == 0, F.lit(0.0))
                .otherwise(div(F.col("pred") - F.col("actual"), F.col("actual"))),
            }))


def parsed_forecasts(raw: DataFrame) -> DataFrame:
    """Every distinct forecast row with its fields repaired."""
    return repaired(raw.dropDuplicates())


def ingest_forecast_files(raw: DataFrame) -> DataFrame:
    """Clean predictions: rows with a readable pred and actual, one per distinct row."""
    rows = parsed_forecasts(raw).where(F.col("pred").isNotNull() & F.col("actual").isNotNull())
    return rows.select(*PREDICTION_COLS).dropDuplicates()


def quarantined_forecasts(raw: DataFrame) -> DataFrame:
    """Rows that cannot be used, with the reason."""
    rows = parsed_forecasts(raw).where(F.col("pred").isNull() | F.col("actual").isNull())
    reason = F.when(F.col("pred").isNull(), "unreadable_pred").otherwise("missing_actual")
    return rows.select("file_name", "run_date", "ticker", "model", "pred_text", "actual",
                       reason.alias("reason"))


def model_forecasts(predictions: DataFrame) -> DataFrame:
    """Predictions of individual models (the stored ensemble rows removed)."""
    return predictions.where(F.col("model").isNull() | (F.col("model") != ENSEMBLE_MODEL))
