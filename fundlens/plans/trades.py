"""Bars and reports built from trade prints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators.trades import daily_bars, daily_vwap, late_prints, unique_prints, window_bars
from fundlens.sources.tables import trades
from fundlens.plans.common_sql import COMMON_CTES


def daily_bars_query(spark: SparkSession, base: str) -> DataFrame:
    return daily_bars(unique_prints(trades(spark, base)))


def daily_vwap_query(spark: SparkSession, base: str) -> DataFrame:
    return daily_vwap(unique_prints(trades(spark, base)))


def trade_minute_bars_query(spark: SparkSession, base: str) -> DataFrame:
    return window_bars(unique_prints(trades(spark, base)), "5 minutes")


def late_trade_report_query(spark: SparkSession, base: str) -> DataFrame:
    return late_prints(unique_prints(trades(spark, base), ("trade_id", "ticker", "ts", "received_at")), 300.0)


# Reference SQL (DuckDB) of the registered queries, for tests.
DAILY_BARS_SQL = COMMON_CTES + """
SELECT ticker, CAST(timezone('UTC', ts) AS DATE) AS date, arg_min(price, (ts, trade_id)) AS open,
       max(price) AS high, min(price) AS low, arg_max(price, (ts, trade_id)) AS close,
       CAST(sum(size) AS BIGINT) AS volume, count(*) AS prints
FROM prints GROUP BY ALL
"""

DAILY_VWAP_SQL = COMMON_CTES + """
SELECT ticker, CAST(timezone('UTC', ts) AS DATE) AS date,
       sum(price * size) / nullif(sum(size), 0) AS vwap, CAST(sum(size) AS BIGINT) AS volume
FROM prints GROUP BY ALL
"""

TRADE_MINUTE_BARS_SQL = COMMON_CTES + """
SELECT ticker, to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start,
       arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close, CAST(sum(size) AS BIGINT) AS volume, count(*) AS prints
FROM prints GROUP BY ALL
"""

LATE_TRADE_REPORT_SQL = COMMON_CTES + """
SELECT ticker, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS late,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM prints WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 300 GROUP BY ALL
"""
