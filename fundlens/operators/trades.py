"""Trade prints: de-duplication and bar building."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions import utc_date


def unique_prints(trades: DataFrame, columns=("trade_id", "ticker", "ts", "price", "size")) -> DataFrame:
    """``columns`` (trade_id among them) of each trade, once. Repeats are exact
    copies, so a hash-based distinct removes them without a sort; it is combined
    map-side and spread by trade id (never by a hot ticker alone)."""
    return trades.select(*columns).distinct()


def ohlcv_aggs() -> list[Column]:
    """Open/high/low/close/volume/prints of a group of prints; open and close
    are the first and last print by (ts, trade_id). All partial aggregates,
    so a hot ticker is combined map-side before the shuffle."""
    order = F.struct("ts", "trade_id")
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").cast("bigint").alias("volume"),
        F.count("*").alias("prints"),
    ]


def daily_bars(prints: DataFrame) -> DataFrame:
    """One OHLCV bar per ticker and UTC trading day from unique prints."""
    return prints.groupBy("ticker", utc_date("ts").alias("date")).agg(*ohlcv_aggs())


def window_bars(prints: DataFrame, width: str = "5 minutes") -> DataFrame:
    """OHLCV bars in fixed windows aligned to the epoch."""
    return (prints.groupBy("ticker", F.window("ts", width).start.alias("window_start"))
            .agg(*ohlcv_aggs()))


def daily_vwap(prints: DataFrame) -> DataFrame:
    """Volume-weighted average price per ticker and UTC day."""
    agg = prints.groupBy("ticker", utc_date("ts").alias("date")).agg(
        F.sum(F.col("price") * F.col("size")).alias("_pv"),
        F.sum("size").cast("bigint").alias("volume"))
    return agg.select("ticker", "date",
                      F.when(F.col("volume") != 0, F.col("_pv") / F.col("volume")).alias("vwap"),
                      "volume")


def late_prints(prints: DataFrame, seconds: float = 300.0) -> DataFrame:
    """Per ticker and UTC day with a late print (received more than
    ``seconds`` after execution): how many, and the worst delay."""
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / 1e6
    return (prints.where(delay > seconds)
            .groupBy("ticker", utc_date("ts").alias("date"))
            .agg(F.count("*").alias("late"), F.max(delay).alias("max_delay_s")))
