"""What was known when: every position's quantity at any past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions import clean_symbol
from fundlens.operators.holdings import SUM_DECIMAL, VERSION_KEY, clean_holdings
from fundlens.plans.common_sql import COMMON_CTES
from fundlens.sources.tables import landed_holdings

POSITION = ("fund", "date", "ticker")


def known_history(landed: DataFrame) -> DataFrame:
    """(fund, date, ticker, known_from, known_to, quantity): the periods in which the
    landed files stated one quantity for a position. ``known_to`` is excluded, and NULL
    while the period lasts.

    A file version counts from its landing until the file's next version. It enters
    the position's running sums when it lands and leaves them when it is replaced, so
    versions are never compared with each other. A window holds the corrections of one
    position only.
    """
    following = F.lead("landed_at").over(Window.partitionBy("file_name").orderBy("landed_at"))
    versions = landed.select("file_name", "landed_at").distinct().withColumn("replaced_at", following)
    stated = (clean_holdings(landed).withColumn("ticker", clean_symbol("ticker"))
              .where("fund is not null and ticker is not null and date is not null")
              .select(*VERSION_KEY, *POSITION, "quantity").distinct()
              .groupBy("file_name", "landed_at", *POSITION)
              .agg(F.count("*").alias("lines"), F.count("quantity").alias("numbers"),
                   F.coalesce(F.sum("quantity"), F.lit(0)).cast(SUM_DECIMAL).alias("total")))
    totals = ("lines", "numbers", "total")
    steps = F.explode(F.array(F.struct(F.col("landed_at").alias("at"), *totals),
                              F.struct(F.col("replaced_at").alias("at"), *[(-F.col(c)).alias(c) for c in totals])))
    events = (stated.join(versions, ["file_name", "landed_at"]).select(*POSITION, steps.alias("s")).select(*POSITION, "s.*")
              .where("at is not null").groupBy(*POSITION, "at").agg(*[F.sum(c).alias(c) for c in totals]))
    order = Window.partitionBy(*POSITION).orderBy("at")
    lines, numbers, total = (F.sum(c).over(order) for c in totals)
    states = events.select(*POSITION, "at", F.struct((lines > 0).alias("known"), F.when(numbers > 0, total.cast(SUM_DECIMAL)).alias("quantity")).alias("state"))
    changed = states.withColumn("_before", F.lag("state").over(order)).where(~F.col("state").eqNullSafe(F.col("_before")))
    return (changed.withColumn("known_to", F.lead("at").over(order)).where("state.known")
            .select(*POSITION, F.col("at").alias("known_from"), "known_to", "state.quantity"))


def holdings_known_history_query(spark: SparkSession, base: str) -> DataFrame:
    return known_history(landed_holdings(spark, base))


# Reference SQL (DuckDB) of the registered query, for tests: every position is summed
# anew at each instant at which one of its files landed or was replaced.
HOLDINGS_KNOWN_HISTORY_SQL = COMMON_CTES.replace(
    "SELECT file_name, max(landed_at) AS landed_at FROM holdings_text GROUP BY file_name",
    "SELECT DISTINCT file_name, landed_at FROM holdings_text") + """
, versions AS (
  SELECT *, lead(landed_at) OVER (PARTITION BY file_name ORDER BY landed_at) AS replaced_at FROM latest
), lines AS (
  SELECT fund, date, upper(trim(ticker)) AS ticker, quantity, landed_at AS since, coalesce(replaced_at, 'infinity') AS until
  FROM clean JOIN versions USING (file_name, landed_at) WHERE trim(ticker) <> '' AND date IS NOT NULL
), instants AS (
  SELECT fund, date, ticker, since AS moment FROM lines UNION SELECT fund, date, ticker, until FROM lines
), states AS (
  SELECT i.*, count(l.since) AS n, CAST(sum(quantity) AS DECIMAL(38,6)) AS quantity
  FROM instants i LEFT JOIN lines l ON l.fund = i.fund AND l.date = i.date AND l.ticker = i.ticker AND since <= moment AND moment < until
  GROUP BY i.fund, i.date, i.ticker, moment
), flagged AS (
  SELECT *, row(n > 0, quantity) IS DISTINCT FROM lag(row(n > 0, quantity)) OVER (PARTITION BY fund, date, ticker ORDER BY moment) AS starts
  FROM states
), periods AS (
  SELECT *, lead(moment) OVER (PARTITION BY fund, date, ticker ORDER BY moment) AS known_to FROM flagged WHERE starts
)
SELECT fund, date, ticker, moment AS known_from, CASE WHEN known_to < 'infinity' THEN known_to END AS known_to, quantity FROM periods WHERE n > 0
"""
