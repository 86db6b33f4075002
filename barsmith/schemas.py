"""Declared schemas of the landed input tables and of our clean tables."""

from pyspark.sql import types as T

_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
_NTZ, _TS, _DATE = T.TimestampNTZType(), T.TimestampType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRICE_BARS = _struct(
    ("feed", _S), ("feed_priority", _I), ("ticker", _S), ("interval", _S), ("ts", _NTZ),
    ("open", _D), ("high", _D), ("low", _D), ("close", _D), ("adj_close", _D), ("volume", _D),
    ("landed_at", _TS),
)

FACTOR_QUOTES = _struct(
    ("factor", _S), ("ts", _NTZ), ("close", _D), ("adj_close", _D), ("landed_at", _TS),
)

MARKET_EVENTS = _struct(
    ("event_id", _L), ("kind", _S), ("ticker", _S), ("event_date", _S), ("timing", _S),
)

WATCHLIST = _struct(
    ("ticker", _S), ("portfolio", _S), ("target_col", _S), ("added_on", _DATE),
)

MODEL_REGISTRY = _struct(
    ("model_id", _L), ("model_name", _S), ("ticker", _S), ("interval", _S), ("trained_at", _TS),
    ("features", T.ArrayType(_S)), ("schema_hash", _S), ("target_type", _S),
    ("intercept", _D), ("coefficients", T.ArrayType(_D)), ("feature_medians", T.ArrayType(_D)),
    ("params", _S),
)

TRAIN_METRICS = _struct(
    ("run_at", _TS), ("model", _S), ("dataset", _S), ("retrained", _I),
    ("mae", _D), ("mse", _D), ("rmse", _D), ("mape", _D), ("r2", _D), ("evs", _D),
    ("train_window", _S),
)

IMPORTANCES = _struct(
    ("run_at", _TS), ("model", _S), ("feature", _S), ("importance_mean", _D),
    ("importance_std", _D), ("importance_mean_minus_std", _D), ("used_in_retrain", _I),
)

FORECASTS = _struct(
    ("file_name", _S), ("ticker", _S), ("model", _S), ("actual", _D), ("pred", _S),
    ("training_window", _S), ("predict_moment", _S), ("predicted", _S), ("parameters", _S),
)

LEDGER_ENTRIES = _struct(
    ("entry_id", _L), ("strategy", _S), ("trade_date", _DATE), ("ticker", _S), ("event", _S),
    ("shares", _L), ("signal_price", _D), ("execution_price", _D), ("notional", _D),
    ("commission", _D), ("gross_pnl", _D), ("net_pnl", _D), ("close_reason", _S),
)

RUN_STEPS = _struct(
    ("run_date", _DATE), ("step", _S), ("finished_at", _TS), ("row_count", _L),
    ("column_count", _I), ("error", _S),
)

TRAINING_PLAN = _struct(
    ("plan_id", _L), ("ticker", _S), ("interval", _S), ("family", _S), ("features", T.ArrayType(_S)),
)

QUOTE_FILES = _struct(("file_id", _L), ("landed_at", _TS), ("body", _S))

TABLES = {
    "price_bars": PRICE_BARS,
    "factor_quotes": FACTOR_QUOTES,
    "market_events": MARKET_EVENTS,
    "watchlist": WATCHLIST,
    "model_registry": MODEL_REGISTRY,
    "train_metrics": TRAIN_METRICS,
    "importances": IMPORTANCES,
    "forecasts": FORECASTS,
    "ledger_entries": LEDGER_ENTRIES,
    "run_steps": RUN_STEPS,
    "training_plan": TRAINING_PLAN,
    "quote_files": QUOTE_FILES,
}

CLEAN_BARS = _struct(
    ("ticker", _S), ("interval", _S), ("ts", _NTZ), ("open", _D), ("high", _D), ("low", _D),
    ("close", _D), ("adj_close", _D), ("volume", _D), ("feed", _S),
)
