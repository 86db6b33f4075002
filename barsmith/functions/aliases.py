"""Canonical model names and parsing of model / ticker fields."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model aliases, keyed by their lower-cased alphanumeric characters, and the
# canonical model name each one stands for.
MODEL_ALIASES = {
    "rf": "RandomForestRegressor",
    "randomforest": "RandomForestRegressor",
    "randomforestregressor": "RandomForestRegressor",
    "linreg": "Ridge",
    "linearregression": "Ridge",
    "ridge": "Ridge",
    "xgb": "XGBRegressor",
    "xgbregressor": "XGBRegressor",
    "lgbm": "LGBMRegressor",
    "lgbmregressor": "LGBMRegressor",
    "arima": "ARIMAModel",
    "arimamodel": "ARIMAModel",
    "lstm": "LSTM",
    "lstmmodel": "LSTM",
    "sequential": "LSTM",
}

ENSEMBLE_MODEL = "Top3Ensamble"
NAIVE_MODEL = "_NaiveModel"



def _alias_map() -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(MODEL_ALIASES.items())])


def canonical_model(raw) -> Column:
    """Map an alias to its canonical name; unknown names stay as trimmed text; NULL stays NULL."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    key = F.regexp_replace(F.lower(raw), "[^a-z0-9]", "")
    return F.coalesce(F.try_element_at(_alias_map(), key), F.trim(raw))


def ticker_of_run_model(model) -> Column:
    """Ticker of a ``TICKER_alias`` training-run model name (text before the first underscore)."""
    model = F.col(model) if isinstance(model, str) else model
    return F.substring_index(model, "_", 1)


def algo_of_run_model(model) -> Column:
    """Canonical model of a ``TICKER_alias`` name (the rest after the first underscore)."""
    model = F.col(model) if isinstance(model, str) else model
    return canonical_model(F.substr(model, F.instr(model, "_") + 1))


def algo_of_registry_name(name) -> Column:
    """ALGO of a ``TICKER_INTERVAL_ALGO_HASH8`` registry name: text between the
    second underscore and the last underscore, mapped to its canonical model."""
    name = F.col(name) if isinstance(name, str) else name
    no_hash = F.regexp_extract(name, r"^(.*)_[^_]*$", 1)
    first_two = F.substring_index(no_hash, "_", 2)
    algo = F.substr(no_hash, F.length(first_two) + 2)
    return canonical_model(algo)


def canonical_model_sql(expr: str) -> str:
    """The same alias mapping as a DuckDB SQL expression over ``expr``."""
    key = f"regexp_replace(lower({expr}), '[^a-z0-9]', '', 'g')"
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in MODEL_ALIASES.items())
    return f"CASE WHEN {expr} IS NULL THEN NULL ELSE coalesce(CASE {key} {cases} END, trim({expr})) END"
