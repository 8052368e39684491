"""Holdings and prints that arrive in parts, late, corrected or out of order.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from fundlens.functions import parse_money
from fundlens.operators.holdings import TEXT_FIELDS, clean_holdings
from fundlens.streaming.prices import TRADE_LANDING_SCHEMA, daily_bars_batch, read_daily_bars

FILE = "zzz_holdings_20250801.csv"
COLUMNS = ["file_name", "line_no", "landed_at", *TEXT_FIELDS]


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="fundlens-arrivals-")


@pytest.fixture(params=["dynamic", "static"])
def overwrite_mode(spark, request):
    name = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def landed(spark, *rows):
    """Holdings lines from (line, day of landing, date text, ticker)."""
    full = [(FILE, line, dt.datetime(2025, 8, day), date, ticker, *[None] * (len(TEXT_FIELDS) - 2))
            for line, day, date, ticker in rows]
    types = ["string", "int", "timestamp", *["string"] * len(TEXT_FIELDS)]
    return spark.createDataFrame(full, ", ".join(f"{c} {t}" for c, t in zip(COLUMNS, types)))


def test_print_a_month_late_still_counts(spark, folder):
    def trade(number, month, day, price, hour=15):
        at = dt.datetime(2025, month, day, hour)
        return (number, "AAA", at, price, 10, "X", None, at)

    batches = [[trade(1, 8, 1, 5.0)], [trade(2, 9, 2, 6.0)], [trade(3, 8, 1, 9.0, hour=2), trade(1, 8, 1, 5.0)]]
    zone = spark.conf.get("spark.sql.session.timeZone")
    frames = [spark.createDataFrame(rows, TRADE_LANDING_SCHEMA).cache() for rows in batches]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for batch_id, frame in enumerate(frames):
            daily_bars_batch(spark, frame, batch_id, folder)
        got = {str(r.date): (r.open, r.close, r.prints) for r in read_daily_bars(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {"2025-08-01": (9.0, 5.0, 2), "2025-09-02": (6.0, 6.0, 1)}


def test_number_followed_by_a_line_break_is_unreadable(spark):
    rows = spark.createDataFrame([("5\n",), ("5",)], "t string").select(parse_money("t").alias("v")).collect()
    assert [r.v if r.v is None else int(r.v) for r in rows] == [None, 5]
