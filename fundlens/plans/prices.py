"""Questions about landed vendor bars and fetch attempts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions import clean_symbol, local_date
from fundlens.operators.prices import adjusted, latest_bars, to_prices_table
from fundlens.schemas import BAR_QUARANTINE_SCHEMA
from fundlens.session import run_folder
from fundlens.sinks.prices import append_prices
from fundlens.sinks.quarantine import quarantine_bars, sound_bars
from fundlens.sources.tables import fetch_log, price_bars
from fundlens.plans.common_sql import COMMON_CTES

BACKFILL_START = dt.date(2025, 8, 1)
BACKFILL_END = dt.date(2025, 8, 31)  # excluded


def price_bars_latest_query(spark: SparkSession, base: str) -> DataFrame:
    """The one current bar per ticker and local date, with how many distinct
    fetches the key has seen."""
    b = latest_bars(price_bars(spark, base), with_versions=True)
    return b.select("ticker", "date", "open", "high", "low", "close", "adj_close",
                    "volume", "source", "fetched_at", "versions")


def adjust_prices_query(spark: SparkSession, base: str) -> DataFrame:
    """Dividend- and split-adjusted daily bars from the current bars."""
    return adjusted(latest_bars(price_bars(spark, base))).select(
        "ticker", "date", "open", "high", "low", "close", "volume")


def bar_trade_date_query(spark: SparkSession, base: str) -> DataFrame:
    """Local trading date of every distinct (bar_time, exchange_tz)."""
    return (price_bars(spark, base).select("bar_time", "exchange_tz").distinct()
            .withColumn("date", local_date("bar_time", "exchange_tz")))


def normalize_tickers_query(spark: SparkSession, base: str) -> DataFrame:
    """Raw symbols of bars and fetch attempts with their normalised form;
    symbols that normalise to nothing are left out."""
    raw = (price_bars(spark, base).select(F.col("ticker").alias("raw"))
           .unionByName(fetch_log(spark, base).select(F.col("ticker").alias("raw"))))
    return (raw.where(F.col("raw").isNotNull()).distinct()
            .withColumn("ticker", clean_symbol("raw"))
            .where(F.col("ticker").isNotNull()))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close return per ticker over its bars in date order. The
    window is partitioned by ticker: one row per trading day of one ticker."""
    prev = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    return bars.select("ticker", "date", "close", prev.alias("prev_close")).withColumn(
        "ret", F.try_divide(F.col("close"), F.col("prev_close")) - 1)


def daily_returns_query(spark: SparkSession, base: str) -> DataFrame:
    return daily_returns(latest_bars(price_bars(spark, base)))


def moving_average_close(bars: DataFrame, n: int = 20) -> DataFrame:
    """Mean close of each bar and the up to n-1 bars before it."""
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(-(n - 1), Window.currentRow)
    return bars.select("ticker", "date", "close",
                       F.avg("close").over(w).alias(f"ma{n}"),
                       F.count("close").over(w).cast("int").alias("bars"))


def moving_average_close_query(spark: SparkSession, base: str) -> DataFrame:
    return moving_average_close(latest_bars(price_bars(spark, base)), 20)


def price_gaps(bars: DataFrame) -> DataFrame:
    """Trading days (days on which any ticker has a bar) strictly between a
    ticker's first and last bar on which it has none.

    Each bar knows the next bar date of its ticker; of the dates strictly between
    the two, those in the calendar of trading days are gaps. The calendar holds
    one row per day and is small by construction.
    """
    days = bars.select("date").distinct()
    nxt = F.lead("date").over(Window.partitionBy("ticker").orderBy("date"))
    between = (bars.select("ticker", F.col("date").alias("d0"), nxt.alias("d1"))
               .where(F.datediff("d1", "d0") > 1)
               .select("ticker", F.explode(F.sequence(F.date_add("d0", 1), F.date_sub("d1", 1))).alias("date")))
    return between.join(F.broadcast(days), "date", "left_semi").select("ticker", "date")


def price_gaps_query(spark: SparkSession, base: str) -> DataFrame:
    return price_gaps(latest_bars(price_bars(spark, base)).select("ticker", "date"))


def late_bar_report(bars: DataFrame, hours: float = 48.0) -> DataFrame:
    """Daily bars fetched more than ``hours`` after their bar time."""
    late = (F.unix_micros("fetched_at") - F.unix_micros("bar_time")) / 3.6e9
    return (bars.where((F.col("source") == "daily") & (late > hours))
            .select("ticker", local_date("bar_time", "exchange_tz").alias("date"),
                    "fetched_at", late.alias("hours_late")))


def late_bar_report_query(spark: SparkSession, base: str) -> DataFrame:
    return late_bar_report(price_bars(spark, base))


def price_bar_validation_query(spark: SparkSession, base: str) -> DataFrame:
    """Load the bars that keep all rules into a prices table and every other bar,
    with the rules it breaks, into a quarantine table; returns the latter."""
    folder, bars = run_folder(spark, "bar-validation"), price_bars(spark, base)
    append_prices(to_prices_table(adjusted(latest_bars(sound_bars(bars)))), f"{folder}/prices")
    path = f"{folder}/quarantine"
    if quarantine_bars(bars, path) == 0:
        return spark.createDataFrame([], BAR_QUARANTINE_SCHEMA)
    return spark.read.schema(BAR_QUARANTINE_SCHEMA).parquet(path)


def fetch_failure_summary(log: DataFrame) -> DataFrame:
    """Per requested symbol: attempts by status, the last error message and
    rows returned. Empty symbols are grouped under ''."""
    sym = F.coalesce(clean_symbol("ticker"), F.lit(""))
    is_err = F.col("status") == "error"
    order = F.struct("attempted_at", "attempt_id")
    return log.groupBy(sym.alias("symbol")).agg(
        F.count("*").alias("attempts"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("ok"),
        F.count(F.when(F.col("status") == "empty", 1)).alias("empty"),
        F.count(F.when(is_err, 1)).alias("error"),
        F.max_by(F.when(is_err, F.struct("message")), F.when(is_err, order)).alias("_last"),
        F.sum("rows_returned").cast("bigint").alias("rows_returned"),
    ).select("symbol", "attempts", "ok", "empty", "error",
             F.col("_last.message").alias("last_error"), "rows_returned")


def fetch_failure_summary_query(spark: SparkSession, base: str) -> DataFrame:
    return fetch_failure_summary(fetch_log(spark, base))


def missing_ticker_report(log: DataFrame, bars: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Backfill symbols that failed ('error', from their latest attempt) or
    returned no bar in [start, end) ('no_data'). The other symbols loaded."""
    attempts = (log.where(F.col("requested_start") == F.lit(start))
                .select(clean_symbol("ticker").alias("ticker"), "status", "message",
                        "attempted_at", "attempt_id")
                .where(F.col("ticker").isNotNull()))
    last = attempts.groupBy("ticker").agg(
        F.max_by(F.struct("status", "message"), F.struct("attempted_at", "attempt_id")).alias("_l"))
    loaded = (bars.where((F.col("source") == "history")
                         & (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
              .select("ticker").distinct())
    flagged = last.join(loaded.withColumn("_has", F.lit(True)), "ticker", "left")
    status = (F.when(F.col("_l.status") == "error", F.lit("error"))
              .when(F.col("_has").isNull(), F.lit("no_data")))
    return (flagged.select("ticker", status.alias("status"),
                           F.when(F.col("_l.status") == "error", F.col("_l.message")).alias("message"))
            .where(F.col("status").isNotNull()))


def missing_ticker_report_query(spark: SparkSession, base: str) -> DataFrame:
    return missing_ticker_report(fetch_log(spark, base), latest_bars(price_bars(spark, base)),
                                 BACKFILL_START, BACKFILL_END)


# Reference SQL (DuckDB) of the registered queries, for tests.
PRICE_BARS_LATEST_SQL = COMMON_CTES + """
SELECT ticker, date, open, high, low, close, adj_close, volume, source, fetched_at, versions FROM bars
"""

ADJUST_PRICES_SQL = COMMON_CTES + """
SELECT ticker, date, open * (adj_close / nullif(close, 0)) AS open, high * (adj_close / nullif(close, 0)) AS high,
       low * (adj_close / nullif(close, 0)) AS low,
       CASE WHEN adj_close / nullif(close, 0) IS NOT NULL THEN adj_close END AS close, volume
FROM bars
"""

BAR_TRADE_DATE_SQL = """
SELECT DISTINCT bar_time, exchange_tz, CAST(timezone(exchange_tz, bar_time) AS DATE) AS date FROM price_bars
"""

NORMALIZE_TICKERS_SQL = """
SELECT raw, upper(trim(raw)) AS ticker FROM (
  SELECT ticker AS raw FROM price_bars UNION SELECT ticker FROM fetch_log)
WHERE raw IS NOT NULL AND trim(raw) <> ''
"""

DAILY_RETURNS_SQL = COMMON_CTES + """
SELECT ticker, date, close, lag(close) OVER w AS prev_close, close / nullif(lag(close) OVER w, 0) - 1 AS ret
FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""

MOVING_AVERAGE_CLOSE_SQL = COMMON_CTES + """
SELECT ticker, date, close, avg(close) OVER w AS ma20, CAST(count(close) OVER w AS INTEGER) AS bars
FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

PRICE_GAPS_SQL = COMMON_CTES + """
, days AS (SELECT DISTINCT date FROM bars),
  span AS (SELECT ticker, min(date) AS d0, max(date) AS d1 FROM bars GROUP BY ticker)
SELECT s.ticker, d.date FROM span s JOIN days d ON d.date > s.d0 AND d.date < s.d1
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.ticker = s.ticker AND b.date = d.date)
"""

LATE_BAR_REPORT_SQL = """
SELECT ticker, CAST(timezone(exchange_tz, bar_time) AS DATE) AS date, fetched_at,
       (epoch_us(fetched_at) - epoch_us(bar_time)) / 3.6e9 AS hours_late
FROM price_bars WHERE source = 'daily' AND (epoch_us(fetched_at) - epoch_us(bar_time)) / 3.6e9 > 48
"""

PRICE_BAR_VALIDATION_SQL = """
SELECT ticker, CAST(timezone(exchange_tz, bar_time) AS DATE) AS date, fetched_at, rule FROM (
  SELECT *, 'null_close' AS rule FROM price_bars WHERE close IS NULL
  UNION ALL SELECT *, 'high_below_low' FROM price_bars WHERE high < low
  UNION ALL SELECT *, 'close_outside_range' FROM price_bars WHERE close > high OR close < low
  UNION ALL SELECT *, 'negative_volume' FROM price_bars WHERE volume < 0
  UNION ALL SELECT *, 'blank_ticker' FROM price_bars WHERE ticker IS NULL OR trim(ticker) = '')
"""

FETCH_FAILURE_SUMMARY_SQL = """
SELECT coalesce(nullif(upper(trim(ticker)), ''), '') AS symbol, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'ok') AS ok, count(*) FILTER (WHERE status = 'empty') AS empty,
       count(*) FILTER (WHERE status = 'error') AS error,
       arg_max_null(message, (attempted_at, attempt_id)) FILTER (WHERE status = 'error') AS last_error,
       CAST(sum(rows_returned) AS BIGINT) AS rows_returned
FROM fetch_log GROUP BY 1
"""

MISSING_TICKER_REPORT_SQL = COMMON_CTES + """
, att AS (
  SELECT upper(trim(ticker)) AS ticker, status, message, attempted_at, attempt_id FROM fetch_log
  WHERE requested_start = DATE '2025-08-01' AND trim(ticker) <> ''
), last AS (
  SELECT ticker, arg_max_null(status, (attempted_at, attempt_id)) AS status,
         arg_max_null(message, (attempted_at, attempt_id)) AS message FROM att GROUP BY ticker
), loaded AS (
  SELECT DISTINCT ticker FROM bars WHERE source = 'history' AND date >= DATE '2025-08-01' AND date < DATE '2025-08-31'
)
SELECT l.ticker, CASE WHEN l.status = 'error' THEN 'error' ELSE 'no_data' END AS status,
       CASE WHEN l.status = 'error' THEN l.message END AS message
FROM last l WHERE l.status = 'error' OR l.ticker NOT IN (SELECT ticker FROM loaded)
"""
