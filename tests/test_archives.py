"""Delivered files in differing layouts: quote files with several tickers, and folders of CSV files."""

import datetime as dt
import os
import uuid

import pandas as pd
import pytest

from barsmith.plans import archives
from barsmith.plans.common import predictions
from barsmith.schemas import FORECASTS, QUOTE_FILES
from barsmith.session import scratch_path
from barsmith.sources import csv_archive, quote_files

FIRST, LATER = dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2)


# File bodies made up for the test, some damaged on purpose.
@pytest.mark.parametrize("body, reason", [
    (None, "no_header"), ("", "no_header"), ("<html>503</html>", "no_header"), ("Too many requests\n\n", "no_header"),
    ("Date,Open\n2024-01-02,5", "no_header"), ("Date,Open,Cost\nDate,A,A\n2024-01-02,5,6", "no_header"),
    ("Date,Open\nDate,A\n2024-02-30,5", "no_date"), ("Date,Open\nDate,A\n2024-1-02,5", "no_date"), ("Date,Open\nDate,A\n2024-01-02,5,6", "cell_count"),
    ("Date,Open,Close\nDate,A\n2024-01-02,5", "cell_count")])
def test_files_and_lines_that_cannot_be_read(body, reason):
    bars, rejected = quote_files.parse_file(body)
    assert bars == [] and rejected == [(None if reason == "no_header" else 3, reason)]


def test_quote_file_in_either_header_order():
    body = "Date, Close ,Volume,Close,Close\r\nDate,A,A,B,A\r\n\r\n2024-01-02,1,inf,nan,7\r\n2024-01-03,1,2e3,,x\r\n2024-01-02,1,4,-.5,8.\r\n2024-01-04,1"
    a, b = (quote_files.parse_file(text) for text in (body, "\n".join([body.split("\r\n")[i] for i in (1, 0, 2, 3, 4, 5, 6)])))
    day = dt.date(2024, 1, 2)
    assert a == b
    assert sorted(a[0], key=str) == [("A", day, None, None, None, 8.0, None, 4.0), ("A", day + dt.timedelta(1), None, None, None, None, None, 2000.0),
                                     ("B", day, None, None, None, -0.5, None, None)]
    assert a[1] == [(7, "cell_count")]


def test_newest_file_with_a_value_counts_alone(spark, tmp_path):
    head = "Date,Open,Close\nDate,A,A\n"
    rows = [(1, LATER, head + "2024-01-02,null,\n2024-01-03,1,\n"), (2, FIRST, head + "2024-01-02,2,3\n2024-01-03,2,3\n2024-01-04,2,3"),
            (3, FIRST, head + "2024-01-04,4,\n"), (4, LATER, None)]
    spark.createDataFrame(rows, QUOTE_FILES).write.parquet(str(tmp_path / "quote_files.parquet"))
    found = archives.import_quote_files(spark, str(tmp_path), str(tmp_path / "out")).orderBy("day").collect()
    assert [(r["day"].day, r["open"], r["close"], r["file_id"]) for r in found] == [(2, 2.0, 3.0, 2), (3, 1.0, None, 1), (4, 4.0, None, 3)]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "out" / "rejected")).collect()] == [(4, None, "no_header")]


def test_csv_values_come_back_unchanged(spark):
    values = ["", " ", '"', '""', ",", "a\nb", "a\r\nb", "\n", "\\", '\\"', " x ", "#", "é", None]
    rows = [(f"{i % 2}.csv", str(i), v, w) for i, (v, w) in enumerate((v, w) for v in values for w in values)]
    schema = "file_name string, number string, a string, b string"
    layouts = spark.createDataFrame([("0.csv", ["number", "a", "b"]), ("1.csv", ["b", "a", "number"]), ("none.csv", ["a"])], "file_name string, columns array<string>")
    path = scratch_path(spark, f"csv-{uuid.uuid4().hex}")
    csv_archive.write_csv_files(spark.createDataFrame(rows, schema), layouts, path)
    assert sorted(f for f in os.listdir(path) if f[0] not in "._") == ["0.csv", "1.csv", "none.csv"]
    files, records = csv_archive.read_csv_files(spark, path, ["number", "a", "b", "absent"])
    assert sorted(map(tuple, records.collect()), key=lambda r: int(r[1])) == [(*r, None) for r in rows]
    assert {r["file_name"]: r["header"] for r in files.collect()} == {"0.csv": ["number", "a", "b"], "1.csv": ["b", "a", "number"], "none.csv": ["a"]}


def test_archive_reports_every_file_and_gives_the_same_predictions(spark, tmp_path):
    """Files as other programs write them: unquoted, CRLF, unknown columns."""
    archive = tmp_path / "archive"
    archive.mkdir()
    for name, text in {
            "2024-01-01_daily_predictions.csv": "pred,ticker,actual,note\r\n[11.5],A,10,x\r\n[11.5],A,10,y\r\nerr,B,9,\r\n",
            "2024-01-02_daily_predictions.csv": "", "2024-01-03_daily_predictions.csv": "ticker,actual,pred\n",
            "2024-01-04_edge_prediction.csv": "ticker,pred\nA,5\n", "2024-01-05_edge_prediction.csv": "<html>503</html>"}.items():
        (archive / name).write_bytes(text.encode())
    report = archives.load_forecast_archive(spark, str(archive), str(tmp_path / "out")).orderBy("file_name").collect()
    assert [tuple(r)[1:] for r in report] == [("ok", 3, 1), ("empty_file", 0, 0), ("zero_rows", 0, 0), ("missing_columns", 1, 0), ("missing_columns", 0, 0)]
    rows = [("2024-01-01_daily_predictions.csv", "A", None, 10.0, "[11.5]", None, None, None, None)]
    spark.createDataFrame(rows, FORECASTS).write.parquet(str(tmp_path / "forecasts.parquet"))
    want = predictions(spark, str(tmp_path)).toPandas()
    got = spark.read.parquet(str(tmp_path / "out" / "predictions")).select(*want.columns).toPandas()
    pd.testing.assert_frame_equal(got, want)
