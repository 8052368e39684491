"""Landed tables, read by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.session import read_table

HOLDINGS_TEXT_COLUMNS = (
    "file_name", "line_no", "landed_at", "date_text", "ticker", "name", "sector",
    "asset_class", "market_value", "weight", "notional_value", "quantity",
    "cusip", "isin", "sedol",
)


def landed_holdings(spark: SparkSession, base: str) -> DataFrame:
    """Every landed holdings row, all file versions and repeats included."""
    return read_table(spark, base, "holdings_text")


def holding_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw CSV lines of landed holdings files: (file_name, line_no, line)."""
    return read_table(spark, base, "holding_lines")


def price_bars(spark: SparkSession, base: str) -> DataFrame:
    """Landed vendor bars, all fetches included."""
    return read_table(spark, base, "price_bars")


def trades(spark: SparkSession, base: str) -> DataFrame:
    """Trade prints as received."""
    return read_table(spark, base, "trades")


def instruments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "instruments")


def funds(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "funds")


def watchlists(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "watchlists")


def ticker_aliases(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ticker_aliases")


def fetch_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fetch_log")
