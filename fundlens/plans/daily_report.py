"""The daily run for all funds: load what has landed, then report position changes.

Everything follows from the run's time. Rows that landed later don't exist for it, so
a run repeated at any later time gives the same report and adds nothing to the tables.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, StringType, TimestampType

from fundlens.functions import clean_symbol, utc_date
from fundlens.operators.holdings import SUM_DECIMAL, VERSION_KEY, clean_holdings, current_versions, positions
from fundlens.operators.prices import latest_bars
from fundlens.operators.pricing import price_intervals, with_close_on
from fundlens.plans.common_sql import COMMON_CTES
from fundlens.plans.trading import snapshot_calendar
from fundlens.schemas import HOLDINGS_SCHEMA, struct
from fundlens.session import run_folder
from fundlens.sinks.tables import append, overwrite_partitions, staged, table_exists
from fundlens.sources.tables import landed_holdings, price_bars
from fundlens.streaming.prices import upsert_bars_batch

log = logging.getLogger(__name__)

RUN_AT = dt.datetime(2025, 9, 16, 6, tzinfo=dt.timezone.utc)
REPORT_SCHEMA = struct(
    ("fund", StringType()), ("ticker", StringType()), ("date", DateType()), ("prev_date", DateType()),
    ("quantity", DecimalType(38, 6)), ("delta", DecimalType(38, 6)), ("close", DoubleType()), ("product", DoubleType()),
    ("run_at", TimestampType()))
REPORT_COLUMNS = REPORT_SCHEMA.fieldNames()[:-1]


def load_versions(landed: DataFrame, path: str) -> int:
    """Add the file versions that the holdings table at ``path`` doesn't hold yet,
    cleaned, each line once. Older versions stay, so past runs can be repeated.
    Returns the rows written."""
    spark = landed.sparkSession
    if table_exists(spark, path):
        landed = landed.join(read_versions(spark, path).select("file_name", "landed_at").distinct(), ["file_name", "landed_at"], "left_anti")
    rows = clean_holdings(landed).select(*HOLDINGS_SCHEMA.fieldNames()).distinct()
    return append(staged(rows.withColumn("landed_on", utc_date("landed_at")), spark, "versions"), path, ("landed_on",))


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HOLDINGS_SCHEMA).parquet(path).select(*HOLDINGS_SCHEMA.fieldNames())


def newest_changes(pos: DataFrame, bars: DataFrame) -> DataFrame:
    """Each fund's position changes between its two newest snapshots, valued at the
    latest close on or before the newest. A ticker held on either date has a row; where
    it isn't held, or has no readable quantity, it counts 0. A fund's only snapshot has
    quantities but no changes."""
    newest = snapshot_calendar(pos).where("next_date is null").select("fund", F.col("date").alias("_date"), "prev_date")

    def held_on(day: str):
        return F.coalesce(F.sum(F.when(F.col("date") == F.col(day), F.col("quantity"))), F.lit(0)).cast(SUM_DECIMAL)

    changes = (pos.join(newest, "fund").where("date = _date or date = prev_date")
               .groupBy("fund", "ticker", "_date", "prev_date").agg(held_on("_date").alias("quantity"), held_on("prev_date").alias("_before"))
               .withColumnRenamed("_date", "date")
               .withColumn("delta", F.when(F.col("prev_date").isNotNull(), F.col("quantity") - F.col("_before")).cast(SUM_DECIMAL)))
    return (with_close_on(changes, price_intervals(bars), "ticker", "date")
            .withColumn("product", F.col("delta").cast("double") * F.col("close")).select(*REPORT_COLUMNS))


def run_daily(landed: DataFrame, bars: DataFrame, run_at: dt.datetime, folder: str) -> DataFrame:
    """Load what had landed by ``run_at`` into ``folder``/holdings and ``folder``/prices,
    write the run's report to ``folder``/report and return it.

    A repeated run loads no version twice, leaves newer prices alone and replaces its
    own report, so it can follow a failed or a finished one.
    """
    spark, by_then = landed.sparkSession, F.lit(run_at)
    n = load_versions(landed.where(F.col("landed_at") <= by_then), f"{folder}/holdings")
    current = staged(latest_bars(bars.where(F.col("fetched_at") <= by_then)), spark, "current-bars")
    upsert_bars_batch(spark, current, f"{folder}/prices")
    log.info("daily run of %s loaded %d holdings rows", run_at, n)
    known = read_versions(spark, f"{folder}/holdings").where(F.col("landed_at") <= by_then)
    lines = known.select(*VERSION_KEY, "fund", "date", clean_symbol("ticker").alias("ticker"), "quantity", "market_value")
    pos = positions(current_versions(known, lines, by=("fund", "ticker")))
    overwrite_partitions(newest_changes(pos, current).withColumn("run_at", by_then), f"{folder}/report", ("run_at",))
    return read_report(spark, f"{folder}/report", run_at)


def read_report(spark: SparkSession, path: str, run_at: dt.datetime) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(path).where(F.col("run_at") == F.lit(run_at)).select(*REPORT_COLUMNS)


def daily_fund_report_query(spark: SparkSession, base: str) -> DataFrame:
    return run_daily(landed_holdings(spark, base), price_bars(spark, base), RUN_AT, run_folder(spark, "daily-report"))


# Reference SQL (DuckDB) of the run's report, for tests.
_KNOWN = COMMON_CTES.replace("FROM holdings_text GROUP BY", "FROM holdings_text WHERE landed_at <= TIMESTAMPTZ '2025-09-16 06:00:00+00' GROUP BY").replace(
    "FROM price_bars WHERE", "FROM price_bars WHERE fetched_at <= TIMESTAMPTZ '2025-09-16 06:00:00+00' AND")
DAILY_FUND_REPORT_SQL = _KNOWN + """
, held AS (
  SELECT fund, upper(trim(ticker)) AS ticker, date, coalesce(sum(quantity), 0) AS quantity
  FROM clean WHERE trim(ticker) <> '' AND date IS NOT NULL GROUP BY ALL
), newest AS (
  SELECT fund, max(date) AS date, max(date) FILTER (WHERE date < last) AS prev_date
  FROM (SELECT *, max(date) OVER (PARTITION BY fund) AS last FROM held) GROUP BY fund
), keys AS (
  SELECT DISTINCT n.*, h.ticker FROM newest n JOIN held h ON h.fund = n.fund AND (h.date = n.date OR h.date = n.prev_date)
), changes AS (
  SELECT k.fund, k.ticker, k.date, k.prev_date, coalesce(a.quantity, 0) AS quantity,
         CASE WHEN k.prev_date IS NOT NULL THEN coalesce(a.quantity, 0) - coalesce(b.quantity, 0) END AS delta
  FROM keys k LEFT JOIN held a ON a.fund = k.fund AND a.ticker = k.ticker AND a.date = k.date
  LEFT JOIN held b ON b.fund = k.fund AND b.ticker = k.ticker AND b.date = k.prev_date
)
SELECT c.*, b.close, CAST(delta AS DOUBLE) * b.close AS product
FROM changes c ASOF LEFT JOIN bars b ON b.ticker = c.ticker AND c.date >= b.date
"""
