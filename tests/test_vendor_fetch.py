"""The parallel fetch lands every symbol's bars and reports the failures."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from fundlens.sources.vendor import REPLY_SCHEMA, fetch_bars, fetch_report, fetched_bars, read_replies


def fake_service(symbol, start, end):
    # Made-up price service for the test: AAA has two bars (one without a
    # volume column at all), NONE has no data and BAD raises.
    if symbol == "BAD":
        raise RuntimeError("timed out after 30 s")
    if symbol == "NONE":
        return pd.DataFrame()
    days = pd.date_range(start, end, inclusive="left")[:2]
    return pd.DataFrame({"date": days.date, "open": [1.0, 2.0], "close": [1.5, 2.5]})


def test_each_symbol_once_and_failures_reported(spark):
    symbols = spark.createDataFrame([("AAA",), ("AAA",), ("NONE",), ("BAD",), (None,)], "ticker string")
    got = fetch_bars(symbols, fake_service, dt.date(2025, 8, 1), dt.date(2025, 8, 31), parallelism=3)
    bars = fetched_bars(got).orderBy("date").collect()
    assert [(b.ticker, str(b.date), b.close, b.volume) for b in bars] == [
        ("AAA", "2025-08-01", 1.5, None), ("AAA", "2025-08-02", 2.5, None)]
    report = {r.ticker: (r.status, r.message) for r in fetch_report(got).collect()}
    assert report == {"NONE": ("no_data", None), "BAD": ("error", "timed out after 30 s")}


def labelled_service(symbol, start, end):
    # Made-up replies for the test: two-level and capitalised labels, dates as
    # index, a field given twice, and a reply without dates.
    days = pd.DatetimeIndex([pd.Timestamp(start)], name="Date")
    if symbol == "TWO":
        return pd.DataFrame([[1.0, 2.0, 7]], days, pd.MultiIndex.from_tuples(
            [("Adj Close", "TWO"), ("Close", "TWO"), ("Volume", "TWO")]))
    if symbol == "TWICE":
        return pd.DataFrame([[start, 3.0, 4.0]], columns=["Date", " Close", "close"])
    return pd.DataFrame({"Close": [1.0]})


def test_labels_of_any_form(spark):
    symbols = spark.createDataFrame([("TWO",), ("TWICE",), ("UNDATED",)], "ticker string")
    got = fetch_bars(symbols, labelled_service, dt.date(2025, 8, 1), dt.date(2025, 8, 31), parallelism=1)
    assert {r.ticker: (str(r.date), r.adj_close, r.close, r.volume, r.status) for r in got.collect()} == {
        "TWO": ("2025-08-01", 1.0, 2.0, 7, "ok"), "TWICE": ("2025-08-01", None, 3.0, None, "ok"),
        "UNDATED": ("None", None, None, None, "error")}


def stray_service(symbol, start, end):
    # Made-up replies for the test: labels in alphabetical order, of symbols that
    # are spelled like fields, with a column that is no field.
    if symbol == "BROKEN":
        return pd.DataFrame({"Date": ["soon"], "Close": [1.0]})
    day = pd.DatetimeIndex([pd.Timestamp(start)], name="Date")
    labels = [("Close", symbol), ("Dividends", symbol), ("High", symbol), (" low", symbol), ("open", symbol), ("", "Volume")]
    return pd.DataFrame([[5.0, 0.0, 7.0, 3.0, 4.0, 900]], day, pd.MultiIndex.from_tuples(labels))


def test_documents_that_are_no_replies_are_reported(spark):
    replies = spark.createDataFrame([("A", "<html>", None), ("B", None, None), ("C", '{"columns": [["Date"]]}', None),
                                     ("D", '{"columns": [["Date"], ["Close"]], "data": [["2025-08-01", 2.5]]}', None)], REPLY_SCHEMA)
    got = {r.ticker: (r.status, r.close) for r in read_replies(replies).collect()}
    assert got == {"A": ("error", None), "B": ("error", None), "C": ("error", None), "D": ("ok", 2.5)}
