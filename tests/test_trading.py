"""Hand-worked cases of what funds did between snapshots, and of the price jobs.

All holdings and prices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fundlens.operators.splits import split_adjusted_changes
from fundlens.plans import trading

DAYS = {n: dt.date(2025, 8, n) for n in range(1, 12)}


def held(spark, *rows):
    return spark.createDataFrame([(f, t, DAYS[d], q) for f, t, d, q in rows], "fund string, ticker string, date date, q long").select(
        "fund", "ticker", "date", F.col("q").cast("decimal(38,6)").alias("quantity"))


def bars(spark, **prices):
    """A bar per ticker and day, from day 1 on; None leaves a day out."""
    rows = [(t, DAYS[d], float(c)) for t, closes in prices.items() for d, c in enumerate(closes, 1) if c is not None]
    return spark.createDataFrame(rows, "ticker string, date date, close double")


def test_return_contribution(spark):
    pos = held(spark, ("F", "A", 1, 10), ("F", "B", 1, 5), ("F", "NONE", 1, 9), ("F", "ZERO", 1, 1), ("F", "A", 4, 99), ("F", "C", 4, 1))
    got = trading.return_contribution(pos, bars(spark, A=[10, 11, 12, None], B=[None, 20, 30, 10], ZERO=[0, 1, 1, 1], C=[1, 1, 1, 1]))
    # B has no price on day 1. A gains a fifth; its last price before day 4 counts.
    assert [(r.ticker, r.start_value, round(r.ret, 9), round(r.contribution, 9)) for r in got.collect()] == [("A", 100.0, 0.2, 0.2)]
    got = trading.return_contribution(pos, bars(spark, A=[10, 11, 12, None], B=[60, 20, 30, 30]))
    assert {r.ticker: round(r.contribution, 9) for r in got.collect()} == {"A": 0.05, "B": -0.375}


def test_inflows_are_not_trading(spark):
    before = {"A": 10, "B": 20, "C": 30, "SOLD": 8}
    now = {"A": 15, "B": 30, "C": 60, "NEW": 4}  # half as much again of everything, and C bought
    pos = held(spark, *[("F", t, 1, q) for t, q in before.items()], *[("F", t, 5, q) for t, q in now.items()], ("G", "A", 5, 1))
    got = {r.ticker: (float(r.delta), r.scale, r.active) for r in trading.active_position_changes(pos).collect()}
    assert got == {"A": (5, 1.5, 0), "B": (10, 1.5, 0), "C": (30, 1.5, 15), "SOLD": (-8, 1.5, -12), "NEW": (4, 1.5, 4)}


def test_splits_are_not_trades(spark):
    pos = held(spark, ("F", "A", 1, 10), ("F", "A", 3, 40), ("F", "A", 6, 5), ("F", "B", 1, 7), ("F", "B", 3, 9), ("G", "A", 3, 8), ("G", "A", 4, None))
    splits = spark.createDataFrame([("A", DAYS[3], 4.0), ("A", DAYS[5], 0.1), ("A", DAYS[1], 3.0)], "ticker string, date date, ratio double")
    got = {(r.fund, r.ticker, r.date.day): r.delta and float(r.delta) for r in split_adjusted_changes(pos, splits).collect()}
    assert got == {("F", "A", 1): None, ("F", "A", 3): 0, ("F", "A", 6): 1, ("F", "B", 1): None, ("F", "B", 3): 2,
                   ("G", "A", 3): None, ("G", "A", 4): None}


def test_returns_count_bars_not_days(spark):
    pos = held(spark, ("F", "A", 1, 10), ("F", "A", 2, 15), ("G", "A", 1, 10), ("G", "A", 2, 8), ("F", "A", 4, 1), ("G", "A", 4, 15))
    prices = bars(spark, A=[1, 10, None, 20, 1, 1, None, 1, 30, 2, 10])
    # Bought on day 2 (net 3), with its fifth later bar on day 9; sold on day 4 (net -7), until day 10.
    got = {r.side: (r.events, round(r.avg_return, 9), r.up) for r in trading.returns_after_flows(pos, prices).collect()}
    assert got == {"buy": (1, 2.0, 1), "sell": (1, -0.9, 0)}
