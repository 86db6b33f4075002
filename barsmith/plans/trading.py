"""Trading and portfolio jobs: signals, picks, recommendations, trades, ledger analytics
and portfolio weights.  Each job takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import backtest
from barsmith.operators import ledger as lg
from barsmith.operators import portfolio as pf
from barsmith.operators import signals as sg
from barsmith.plans.common import CLEAN_BARS_SQL_CTE, interval_bars, predictions
from barsmith.plans.forecasting import ranked_models, test_metrics
from barsmith.sources.forecasts import model_forecasts
from barsmith.sources.tables import read_table


def _daily(spark, data_dir):
    return interval_bars(spark, data_dir, "1d").select("ticker", "ts", "close")


def strategy_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.strategy_signals(model_forecasts(predictions(spark, data_dir)),
                               ranked_models(test_metrics(spark, data_dir)), _daily(spark, data_dir))


def daily_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.daily_picks(strategy_signals(spark, data_dir))


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.recommendations(strategy_signals(spark, data_dir), _daily(spark, data_dir))


def trade_costs(spark: SparkSession, data_dir: str, notional: float = 1200.0) -> DataFrame:
    return sg.trade_costs(_daily(spark, data_dir), notional)


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    out = sg.signal_outcomes(strategy_signals(spark, data_dir), _daily(spark, data_dir))
    return out.select("strategy", "ticker", "entry_date", "exit_date", "shares", "close_reason",
                      "gross_pnl", "net_pnl", "round_trip_pnl")


def signal_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The simulated standalone trades written as BUY/SELL ledger rows."""
    return sg.trades_to_ledger(sg.signal_outcomes(strategy_signals(spark, data_dir), _daily(spark, data_dir)))


def _ledger(spark, data_dir):
    return read_table(spark, data_dir, "ledger_entries")


def ledger_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.ledger_equity(_ledger(spark, data_dir), _daily(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.max_drawdown(ledger_equity(spark, data_dir))


def strategy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.strategy_summary(_ledger(spark, data_dir), ledger_equity(spark, data_dir))


def strategy_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.strategy_leaderboard(strategy_summary(spark, data_dir), spark)


def action_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.action_history(recommendations(spark, data_dir))


def return_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.return_covariance(read_table(spark, data_dir, "watchlist"), _daily(spark, data_dir))


def portfolio_weights(spark: SparkSession, data_dir: str, rf: float = 0.0) -> DataFrame:
    return pf.portfolio_weights(return_covariance(spark, data_dir), rf)


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Would refitting portfolio weights every month have beaten equal weights?"""
    return backtest.portfolio_backtest(read_table(spark, data_dir, "watchlist"), _daily(spark, data_dir))


# DuckDB reference SQL (views named after the landed tables).
TRADE_COSTS_SQL = CLEAN_BARS_SQL_CTE + """, p AS (
  SELECT ticker, ts, close * 1.0018 AS buy_price, close * 0.9982 AS sell_price,
         CAST(floor(1200.0 / (close * 1.0018)) AS BIGINT) AS shares
  FROM daily WHERE close > 0)
SELECT ticker, ts, buy_price, sell_price, shares,
       round(0.35 + 0.0004 * shares * buy_price, 4) AS buy_fee,
       round(0.35 + 0.000425 * shares * sell_price, 4) AS sell_fee
FROM p
"""
