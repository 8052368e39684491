"""Watchlists with hand-worked results. All symbols are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fundlens.plans.watchlist_activity import fund_activity

SCHEMA = "watchlist_id long, name string, format string, body string, updated_at timestamp"


def test_fund_activity_joins_spellings(spark):
    day = dt.datetime(2025, 8, 1)
    lists = spark.createDataFrame([(1, "w", "text", "OLD", day), (2, "w", "text", "brk.b\nBRK-B\nloop\nNONE\nC", day)],
                                  "watchlist_id long, name string, format string, body string, updated_at timestamp")
    aliases = spark.createDataFrame([("BRK.B", "BRK/B"), ("BRK/B", "BRK-B"), ("LOOP", "POOL"), ("POOL", "LOOP")], "alias string, ticker string").selectExpr(
        "alias", "ticker", "'made up' as source", "date'2025-01-01' as added_on")
    first, second = dt.date(2025, 8, 1), dt.date(2025, 9, 2)
    held = [("F", "BRK/B", first, 10), ("F", "brk-b", second, 12), ("G", "BRK.B ", second, 5), ("G", "C", first, 7), ("F", "LOOP", second, None),
            ("ONCE", "C", second, 99), ("F", "C", dt.date(2025, 8, 5), 50)]
    rows = spark.createDataFrame(held, "fund string, ticker string, date date, quantity int").withColumn("quantity", F.col("quantity").cast("decimal(24,6)"))
    got = {(r.name, r.ticker): (r.holders, int(r.change)) for r in fund_activity(lists, aliases, rows, first, second).collect()}
    assert got == {("w", "BRK-B"): (2, 7), ("w", "C"): (0, -7), ("w", "LOOP"): (1, 0), ("w", "NONE"): (0, 0)}
