"""Daily bars from delivered multi-ticker quote files, whose columns and headers differ from file to file.

Files are taken apart where they are stored, each once; only bars with a value reach the one shuffle,
which chooses among the files that hold the same day.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = {"Open": "open", "High": "high", "Low": "low", "Close": "close", "Adj Close": "adj_close", "Volume": "volume"}
DAY = re.compile(r"\d{4}-\d{2}-\d{2}", re.ASCII)
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
ENTRIES = ("file_id long, landed_at timestamp, ticker string, day date, open double, high double, low double, close double, "
           "adj_close double, volume double, line int, reason string")


def parse_day(cell: str) -> dt.date | None:
    try:
        return dt.date.fromisoformat(cell) if DAY.fullmatch(cell) else None
    except ValueError:
        return None


def parse_number(cell: str) -> float | None:
    value = float(cell) if NUMBER.fullmatch(cell) else None
    return None if value is None or abs(value) == float("inf") else value


def parse_file(body: str | None) -> tuple[list[tuple], list[tuple]]:
    """Bars (ticker, day, six values) with any value, and rejected lines (line number, reason), of one file.

    The first two lines that are not blank head the columns: one names fields alone, the other tickers. A
    file without them is rejected whole, without a line number. Of repeated days or columns the last
    counts; a cell that is no finite number has no value.
    """
    lines = [(i, [cell.strip() for cell in line.split(",")]) for i, line in enumerate((body or "").split("\n"), 1) if line.strip()]
    heads = [cells for _, cells in lines[:2]]
    if len(heads) < 2 or min(map(len, heads)) < 2 or any(parse_day(cells[0]) for cells in heads):
        return [], [(None, "no_header")]
    fields, tickers = heads if FIELDS.keys() >= set(heads[0][1:]) else reversed(heads)
    if not FIELDS.keys() >= set(fields[1:]):
        return [], [(None, "no_header")]
    days, rejected = {}, []
    for i, cells in lines[2:]:
        if not len(cells) == len(fields) == len(tickers):
            rejected.append((i, "cell_count"))
        elif day := parse_day(cells[0]):
            days[day] = cells
        else:
            rejected.append((i, "no_date"))
    columns: dict[str, dict[str, int]] = {}
    for i, (field, ticker) in enumerate(zip(fields, tickers)):
        if i and ticker:
            columns.setdefault(ticker, {})[field] = i
    bars = []
    for day, cells in days.items():
        for ticker, at in columns.items():
            values = [parse_number(cells[at[f]]) if f in at else None for f in FIELDS]
            if any(v is not None for v in values):
                bars.append((ticker, day, *values))
    return bars, rejected


def read_entries(files: DataFrame) -> DataFrame:
    """Every bar and every rejected line (with a ``reason``) of ``files`` (file_id, landed_at, body)."""
    names = [column.split()[0] for column in ENTRIES.split(", ")]

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_id, landed_at, body in batch.itertuples(index=False, name=None):
                bars, rejected = parse_file(body)
                rows = [(file_id, landed_at, *bar, None, None) for bar in bars]
                rows += [(file_id, landed_at, *[None] * 8, *line) for line in rejected]
                yield pd.DataFrame(rows, columns=names, dtype=object)

    return files.select("file_id", "landed_at", "body").mapInPandas(parsed, ENTRIES)


def quote_bars(entries: DataFrame) -> DataFrame:
    """One bar per ticker and day: that of the file landed last among those with a value there, then of the larger file_id."""
    values = [*FIELDS.values(), "file_id"]
    best = F.max_by(F.struct(*values), F.struct("landed_at", "file_id"))
    return entries.where("reason IS NULL").groupBy("ticker", "day").agg(best.alias("best")).select("ticker", "day", "best.*")


def rejected_lines(entries: DataFrame) -> DataFrame:
    """What could not be read: file_id, line (null for a whole file) and reason."""
    return entries.where("reason IS NOT NULL").select("file_id", "line", "reason")
