"""Indicators that stay current while bars arrive.

A stateful stream keeps two things per series: the indicators after its last settled bar, and the bars
that may still be restated. Rows that land in time change their bar and those after it, which are given out
anew with a higher ``revision``; ``current_indicators`` reads the newest of each. The state holds a few
days of bars however long the series is, and lives in the stream's checkpoint with the positions read, so
a stopped or lost run goes on without loss or repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from barsmith import schemas
from barsmith.functions.numeric import finite

HOUR = 3_600_000_000  # microseconds, as all times here
ON_TIME_HOURS = 48
SERIES = ["feed", "ticker", "interval"]
VALUES = ["close", "ema_20", "rsi_14", "atr"]
CHANGES = ("feed string, ticker string, interval string, ts timestamp_ntz, late boolean, close double, ema_20 double, rsi_14 double, "
           "atr double, revision long")
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Running(NamedTuple):
    """A series after one of its bars; until the 14th bar, ``spread`` is the sum of true ranges, then their average."""

    ts: int | None = None
    bars: int = 0
    close: float = 0.0
    ema: float = 0.0
    up: float = 0.0
    down: float = 0.0
    spread: float = 0.0

    def after(self, ts: int, high: float, low: float, close: float) -> Running:
        if not self.bars:
            return Running(ts, 1, close, close, 0.0, 0.0, high - low)
        change = close - self.close
        true_range = max(high - low, abs(high - self.close), abs(low - self.close))
        if self.bars >= 14:
            spread = (13 * self.spread + true_range) / 14
        else:
            spread = self.spread + true_range
            if self.bars == 13:
                spread /= 14
        return Running(ts, self.bars + 1, close, self.ema + (close - self.ema) * 2 / 21,
                       (13 * self.up + max(change, 0.0)) / 14, (13 * self.down + max(-change, 0.0)) / 14, spread)

    def values(self) -> tuple[float, float, float | None, float | None]:
        if self.bars < 14:
            return self.close, self.ema, None, None
        return self.close, self.ema, 100 - 100 / (1 + self.up / self.down) if self.down else 100.0, self.spread


class IndicatorState(StatefulProcessor):
    """Takes in the new rows of one series and gives out each bar whose values they change."""

    def __init__(self, open_hours: int):
        self.open_for = open_hours * HOUR

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.settled = handle.getValueState(
            "settled", "ts long, bars long, close double, ema double, up double, down double, spread double, revision long")
        self.unsettled = handle.getListState("open", "ts long, landed long, high double, low double, close double")

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        *known, revision = self.settled.get() if self.settled.exists() else (*Running(), 0)
        running = Running(*known)
        bars = {bar[0]: tuple(bar) for bar in self.unsettled.get()} if self.unsettled.exists() else {}
        changed, late, clock = set(), set(), 0
        for part in rows:
            clock = max(clock, int(part["landed"].max()))
            too_late = part["late"] | (part["ts"] <= running.ts if running.ts is not None else False)
            late.update(part.loc[too_late, "ts"].tolist())
            newest = part[~too_late].sort_values("landed").drop_duplicates("ts", keep="last")
            for bar in newest[["ts", "landed", "high", "low", "close"]].itertuples(index=False, name=None):
                if bar[0] not in bars or bar[1] > bars[bar[0]][1]:
                    bars[bar[0]] = bar
                    changed.add(bar[0])
        revision += 1
        out = [(ts, True, None, None, None, None) for ts in late]
        first, last_settled, still_open = min(changed, default=None), running, []
        for ts in sorted(bars):
            _, _, *prices = bars[ts]
            running = running.after(ts, *prices)
            if first is not None and ts >= first:
                out.append((ts, False, *running.values()))
            if ts < clock - self.open_for:
                last_settled = running
            else:
                still_open.append(bars[ts])
        self.settled.update((*last_settled, revision))
        if still_open:
            self.unsettled.put(still_open)
        else:
            self.unsettled.clear()
        frame = pd.DataFrame(out, columns=["ts", "late", *VALUES]).astype(dict.fromkeys(VALUES, "float64"))
        yield frame.assign(**dict(zip(SERIES, key)), revision=revision)

    def close(self) -> None:
        pass


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def live_changes(landed: DataFrame, disorder_hours: int = 24) -> DataFrame:
    """The stream of indicator values of the landed bar rows ``landed``, a stream itself.

    A row is on time if it landed at most 48 hours after its bar's ``ts``, and of these the one landed last
    counts. Bars with late rows only are marked ``late`` and touch no other bar. Rows without a finite close are
    ignored; a high or low that is not finite becomes the close. Rows may be read up to ``disorder_hours``
    out of landing order; an on-time row read later than that counts as late.
    """
    close = finite("close")
    rows = landed.where(close.isNotNull()).select(
        *SERIES, _micros(F.col("ts")).alias("ts"), F.unix_micros("landed_at").alias("landed"),
        F.coalesce(finite("high"), close).alias("high"), F.coalesce(finite("low"), close).alias("low"), close.alias("close"))
    rows = rows.withColumn("late", F.col("landed") > F.col("ts") + ON_TIME_HOURS * HOUR)
    changes = rows.groupBy(*SERIES).transformWithStateInPandas(
        IndicatorState(ON_TIME_HOURS + disorder_hours), CHANGES.replace("timestamp_ntz", "long"), "Append", "None")
    return changes.withColumn("ts", F.timestamp_micros("ts").cast("timestamp_ntz"))


def start_live_indicators(spark: SparkSession, landed_dir: str, out_dir: str, query_checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Follow the landed Parquet files of ``landed_dir`` and append every change of an indicator to ``out_dir``.

    With ``available_now`` the stream takes in every file present and stops. A restart with the same
    ``query_checkpoint`` goes on where the last run stopped. Stateful streams with changing
    state need the RocksDB store, which is set for the session here.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(schemas.PRICE_BARS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (live_changes(reader.parquet(landed_dir)).writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", query_checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_indicators(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per bar: its newest values, or ``late`` if it only came too late."""
    changes = spark.read.schema(CHANGES).parquet(out_dir)
    newest = F.max_by(F.struct("late", *VALUES), F.struct(~F.col("late"), "revision"))
    return changes.groupBy(*SERIES, "ts").agg(newest.alias("newest")).select(*SERIES, "ts", "newest.*")
