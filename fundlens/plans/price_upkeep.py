"""Keeping the price history complete: what to fetch from the vendor, and bars built
from trade prints where the vendor has none."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fundlens.functions import clean_symbol
from fundlens.operators.prices import keyed_bars, latest_bars
from fundlens.operators.trades import daily_bars, unique_prints
from fundlens.plans.common_sql import COMMON_CTES
from fundlens.plans.watchlists import WINDOW_END, WINDOW_START, fetch_set
from fundlens.schemas import PRICES_SCHEMA
from fundlens.session import run_folder
from fundlens.sinks.tables import overwrite_partitions, staged, table_exists
from fundlens.sources.tables import price_bars, trades, watchlists

log = logging.getLogger(__name__)

COMPLETED_PRICES_SCHEMA = StructType([*PRICES_SCHEMA.fields, StructField("origin", StringType())])
COMPLETED_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume", "origin")


def fetch_plan(symbols: DataFrame, bars: DataFrame, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """(ticker, start_date, end_date, days): the date ranges in [start, end) that are
    still to be fetched for each of the distinct ``symbols`` (ticker).

    A trading day is one on which any ticker has a bar, so weekends and holidays
    neither count as missing nor break a range. ``end_date`` is excluded. A ticker's
    days in the window are few, so they are compared as arrays.
    """
    priced = (keyed_bars(bars).where(F.col("close").isNotNull() & F.col("ticker").isNotNull())
              .where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))).select("ticker", "date"))
    trading_days = priced.agg(F.sort_array(F.collect_set("date"))).scalar()
    present = priced.join(symbols, "ticker", "left_semi").groupBy("ticker").agg(F.collect_set("date").alias("present"))
    numbered = F.transform("_days", lambda day, i: F.struct(i.alias("number"), day.alias("day")))
    missing = F.filter(numbered, lambda d: ~F.array_contains(F.coalesce("present", F.array().cast("array<date>")), d["day"]))
    # Days that follow each other have numbers that grow as fast as their place in the list.
    return (symbols.withColumn("_days", trading_days).join(present, "ticker", "left").select("ticker", F.posexplode(missing).alias("place", "d"))
            .groupBy("ticker", (F.col("d.number") - F.col("place")).alias("run"))
            .agg(F.min("d.day").alias("start_date"), F.date_add(F.max("d.day"), 1).alias("end_date"), F.count("*").alias("days"))
            .drop("run"))


def price_fetch_plan_query(spark: SparkSession, base: str) -> DataFrame:
    return fetch_plan(fetch_set(watchlists(spark, base)).select("ticker"), price_bars(spark, base))


def completed_bars(bars: DataFrame, prints: DataFrame) -> DataFrame:
    """One bar per ticker and date: the vendor's as it is, or else one built from the
    day's trade prints. ``origin`` says which (vendor, trades)."""
    vendor = latest_bars(bars).withColumn("origin", F.lit("vendor"))
    symbol = clean_symbol("ticker")
    traded = daily_bars(unique_prints(prints.withColumn("ticker", symbol).where("ticker is not null"))).withColumn("origin", F.lit("trades"))
    return _preferred(vendor.select(*COMPLETED_COLUMNS).unionByName(traded.select(*COMPLETED_COLUMNS)), F.lit(0))


def _preferred(rows: DataFrame, age) -> DataFrame:
    """Per ticker and date the vendor's bar before one from trades, then the least ``age``."""
    values = [c for c in COMPLETED_COLUMNS if c not in ("ticker", "date")]
    best = F.min_by(F.struct(*values), F.struct(F.col("origin") != "vendor", age))
    return rows.groupBy("ticker", "date").agg(best.alias("_bar")).select("ticker", "date", *[f"_bar.{c}" for c in values])


def repair_prices(bars: DataFrame, prints: DataFrame, path: str) -> int:
    """Bring the completed prices table at ``path`` up to date with newly landed bars
    and whole days of trade prints.

    A vendor bar replaces the bar from trades that stood in for it, and never the other
    way round. Only the dates of the new rows are rewritten, so a repeat changes nothing.
    Returns the rows in the partitions written.
    """
    spark = bars.sparkSession
    fresh = staged(completed_bars(bars, prints), spark, "completed-bars")
    if table_exists(spark, path):
        kept = read_completed_prices(spark, path).join(fresh.select("date").distinct(), "date", "left_semi")
        both = fresh.withColumn("_age", F.lit(0)).unionByName(kept.withColumn("_age", F.lit(1)))
        fresh = staged(_preferred(both, F.col("_age")), spark, "completed-merged")
    return overwrite_partitions(fresh, path, ("date",))


def read_completed_prices(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMPLETED_PRICES_SCHEMA).parquet(path).select(*COMPLETED_COLUMNS)


def price_gap_repair_query(spark: SparkSession, base: str) -> DataFrame:
    path = run_folder(spark, "prices-completed")
    n = repair_prices(price_bars(spark, base), trades(spark, base), path)
    log.info("price repair wrote %d rows", n)
    return read_completed_prices(spark, path) if n else spark.createDataFrame([], COMPLETED_PRICES_SCHEMA).select(*COMPLETED_COLUMNS)


# Reference SQL (DuckDB) of what the completed table holds, for tests.
PRICE_GAP_REPAIR_SQL = COMMON_CTES + """
, traded AS (
  SELECT upper(trim(ticker)) AS ticker, CAST(timezone('UTC', ts) AS DATE) AS date, arg_min(price, (ts, trade_id)) AS open,
         max(price) AS high, min(price) AS low, arg_max(price, (ts, trade_id)) AS close, CAST(sum(size) AS BIGINT) AS volume
  FROM (SELECT DISTINCT trade_id, ticker, ts, price, size FROM trades) WHERE trim(ticker) <> '' GROUP BY ALL
)
SELECT ticker, date, open, high, low, close, volume, 'vendor' AS origin FROM bars
UNION ALL
SELECT *, 'trades' FROM traded t WHERE NOT EXISTS (FROM bars b WHERE b.ticker = t.ticker AND b.date = t.date)
"""
