"""Changes in share counts with stock splits taken out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.operators.holdings import position_window

SHARES = "decimal(26,8)"
RATIO = "decimal(10,4)"


def with_splits(rows: DataFrame, splits: DataFrame) -> DataFrame:
    """``rows`` with the splits of their ticker as the column ``_splits``. ``splits``
    has one row per split: ticker, date and ratio (shares after it for one before)."""
    listed = splits.groupBy("ticker").agg(F.collect_list(F.struct("date", F.col("ratio").cast(RATIO).alias("ratio"))).alias("_splits"))
    return rows.join(listed, "ticker", "left")


def split_factor(until: Column, after: Column | None = None) -> Column:
    """Shares on ``until`` for each one held on ``after`` (or ever before)."""
    counted = F.filter("_splits", lambda s: (s["date"] <= until) & (F.lit(True) if after is None else s["date"] > after))
    product = F.aggregate(counted, F.lit(1).cast(RATIO), lambda total, s: (total * s["ratio"]).cast(RATIO))
    return F.coalesce(product, F.lit(1).cast(RATIO))


def split_adjusted_changes(pos: DataFrame, splits: DataFrame) -> DataFrame:
    """(fund, ticker, date, prev_date, quantity, delta): each position's change since its
    previous date, counted in the shares of ``date``. Without trading it is 0 across any
    split. NULL where either quantity is missing."""
    order = position_window()
    shares = F.col("quantity").try_cast(SHARES)
    both = pos.select("fund", "ticker", "date", shares.alias("quantity"), F.lag("date").over(order).alias("prev_date"),
                      F.lag(shares).over(order).alias("_before"))
    delta = F.col("quantity") - F.col("_before") * split_factor(F.col("date"), F.col("prev_date"))
    return with_splits(both, splits).select("fund", "ticker", "date", "prev_date", F.round("quantity", 4).cast("decimal(38,4)").alias("quantity"),
                                            F.round(delta, 4).cast("decimal(38,4)").alias("delta"))
