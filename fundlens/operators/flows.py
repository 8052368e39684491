"""Daily position flows: quantity change, the price used and their product.

A flow is a position on one snapshot date: delta is the change in quantity
since the position's previous snapshot, close is the latest clean close on
or before the date, and product = delta * close is the amount spent (or
received, when negative) on that change. Entries and exits produce no flow:
a position's first snapshot has no previous quantity and a closed position
has no row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.holdings import with_quantity_delta
from fundlens.operators.pricing import with_asof_close


def flows(pos: DataFrame, bars: DataFrame, until: dt.date | None = None) -> DataFrame:
    """(fund, ticker, date, quantity, delta, close, product) per position.

    ``until`` limits the flows to dates on or before it; the filter is applied
    before the delta window, which only looks back, so it prunes input
    without changing any delta.
    """
    if until is not None:
        pos = pos.where(F.col("date") <= F.lit(until))
    d = with_quantity_delta(pos.select("fund", "ticker", "date", "quantity"))
    priced = with_asof_close(d, bars)
    return priced.select(
        "fund", "ticker", "date", "quantity", "delta", "close",
        (F.col("delta").cast("double") * F.col("close")).alias("product"),
    )


def in_range(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows dated within [start, end], both inclusive."""
    return df.where(F.col("date").between(F.lit(start), F.lit(end)))
