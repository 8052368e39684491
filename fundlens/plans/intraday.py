"""Fund values through the trading day, from published holdings and the prints so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions import clean_symbol, utc_date
from fundlens.operators.holdings import current_holdings, positions
from fundlens.operators.prices import latest_bars
from fundlens.operators.pricing import price_intervals, with_close_on
from fundlens.operators.trades import unique_prints, window_bars
from fundlens.plans.common_sql import COMMON_CTES
from fundlens.plans.trading import snapshot_calendar
from fundlens.sources.tables import landed_holdings, price_bars, trades


def snapshots_in_force(pos: DataFrame, days: DataFrame) -> DataFrame:
    """(fund, day, date): for each of ``days`` (day), the newest snapshot dated before it."""
    last_day = days.agg(F.max("day")).scalar()
    until = F.coalesce(F.col("next_date"), F.col("_last_day"))
    return (snapshot_calendar(pos).withColumn("_last_day", last_day).where(until > F.col("date"))
            .select("fund", "date", F.explode(F.sequence(F.date_add("date", 1), until)).alias("day"))
            .join(days, "day", "left_semi"))


def intraday_value(pos: DataFrame, bars: DataFrame, prints: DataFrame, width: str = "5 minutes") -> DataFrame:
    """(fund, window_start, snapshot_date, value, live) for each window with a print.

    A day starts from the closes before it. From there on only what changed is added
    up: a ticker's new last price moves each fund that holds it by the difference. So a
    quiet window costs nothing, and positions are never valued anew window by window.
    Positions without a price or quantity count at their reported market value;
    ``live`` counts positions priced by a print of the day.
    """
    moves = (window_bars(prints, width).withColumn("day", utc_date("window_start"))
             .select("ticker", "day", "window_start", F.col("close").alias("price"),
                     F.lag("close").over(Window.partitionBy("ticker", "day").orderBy("window_start")).alias("_before")))
    windows = moves.select("day", "window_start").distinct()
    held = (pos.join(snapshots_in_force(pos, windows.select("day").distinct()), ["fund", "date"])
            .withColumn("eve", F.date_sub("day", 1)).withColumn("quantity", F.col("quantity").cast("double")))
    opening = F.coalesce(F.col("quantity") * F.col("close"), F.col("market_value").cast("double"))
    held = (with_close_on(held, price_intervals(bars), "ticker", "eve")
            .select("fund", "day", "ticker", F.col("date").alias("snapshot_date"), "quantity", opening.alias("opening")))
    start = held.groupBy("fund", "day", "snapshot_date").agg(
        F.coalesce(F.sum("opening"), F.lit(0.0)).alias("_opening"), F.count("opening").alias("_valued"))
    first = F.col("_before").isNull()
    before = F.when(first, F.coalesce("opening", F.lit(0.0))).otherwise(F.col("quantity") * F.col("_before"))
    changes = (held.join(moves, ["ticker", "day"]).groupBy("fund", "day", "window_start").agg(
        F.sum(F.col("quantity") * F.col("price") - before).alias("_change"), F.count(F.when(first, 1)).alias("_live"),
        F.count(F.when(first & F.col("opening").isNull() & F.col("quantity").isNotNull(), 1)).alias("_more")))
    so_far = Window.partitionBy("fund", "day").orderBy("window_start")
    change, live, more = (F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("_change", "_live", "_more"))
    return (start.join(windows, "day").join(changes, ["fund", "day", "window_start"], "left")
            .select("fund", "window_start", "snapshot_date",
                    F.when(F.col("_valued") + more > 0, F.col("_opening") + change).alias("value"), live.alias("live")))


def intraday_fund_value_query(spark: SparkSession, base: str) -> DataFrame:
    rows = current_holdings(landed_holdings(spark, base), ("fund", "ticker", "date", "quantity", "market_value"))
    prints = unique_prints(trades(spark, base).withColumn("ticker", clean_symbol("ticker")).where("ticker is not null"))
    return intraday_value(positions(rows.withColumn("ticker", clean_symbol("ticker"))),
                          latest_bars(price_bars(spark, base)).select("ticker", "date", "close"), prints)


# Reference SQL (DuckDB) of the registered query, for tests: values every position anew
# in every window.
INTRADAY_FUND_VALUE_SQL = COMMON_CTES + """
, held AS (
  SELECT fund, upper(trim(ticker)) AS ticker, date, CAST(sum(quantity) AS DOUBLE) AS quantity, CAST(sum(market_value) AS DOUBLE) AS market_value
  FROM clean WHERE trim(ticker) <> '' AND date IS NOT NULL GROUP BY ALL
), ticks AS (
  SELECT upper(trim(ticker)) AS ticker, time_bucket(INTERVAL 5 minutes, ts) AS w, arg_max(price, (ts, trade_id)) AS price
  FROM prints WHERE trim(ticker) <> '' GROUP BY ALL
), windows AS (
  SELECT DISTINCT w, CAST(timezone('UTC', w) AS DATE) AS day FROM ticks
), snaps AS (
  SELECT w, day, fund, max(date) AS date FROM windows JOIN (SELECT DISTINCT fund, date FROM held) d ON d.date < day GROUP BY ALL
), valued AS (
  SELECT s.w, s.day, h.*, b.close FROM snaps s JOIN held h USING (fund, date)
  ASOF LEFT JOIN bars b ON b.ticker = h.ticker AND s.day > b.date
), priced AS (
  SELECT v.*, CASE WHEN CAST(timezone('UTC', t.w) AS DATE) = v.day THEN t.price END AS print
  FROM valued v ASOF LEFT JOIN ticks t ON t.ticker = v.ticker AND v.w >= t.w
)
SELECT fund, w, date, sum(coalesce(quantity * coalesce(print, close), market_value)) AS value, count(print) AS live
FROM priced GROUP BY fund, w, date
"""
