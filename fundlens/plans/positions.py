"""Questions about fund positions and snapshots, answered from current rows.

Every function takes cleaned current holdings rows (or positions derived
from them) so it runs equally on freshly landed files and on the holdings
table, where filters on fund and date prune partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions import strip_ws
from fundlens.operators.holdings import (
    SUM_DECIMAL,
    clean_holdings,
    current_holdings,
    newest_rows,
    positions,
    with_quantity_delta,
)
from fundlens.sources.tables import landed_holdings
from fundlens.plans.common_sql import COMMON_CTES

POSITION_INPUT = ("fund", "date", "ticker", "quantity", "market_value")


def current_positions(spark: SparkSession, base: str, by=("fund", "ticker")) -> DataFrame:
    """Positions (fund, ticker, date, quantity, market_value) of current rows. One
    shuffle by the columns ``by`` serves repeated loads, lots and later questions
    about groups of them, such as each position's dates."""
    return positions(current_holdings(landed_holdings(spark, base), POSITION_INPUT, by))


def _double(c):
    return F.col(c).cast("double") if isinstance(c, str) else c.cast("double")


# ---------------------------------------------------------------- snapshots

def snapshot_calendar(holdings: DataFrame) -> DataFrame:
    """Per (fund, date): current rows, distinct tickers, market value, files
    and the last landing instant, so users can pick valid comparison dates.

    Tickers and files are grouped apart and added up, as counting both distinct in
    one aggregation would copy every row for each."""
    dated = holdings.where(F.col("date").isNotNull())
    tickers = dated.groupBy("fund", "date", "ticker").agg(
        F.count("*").alias("rows"), F.sum("market_value").cast(SUM_DECIMAL).alias("market_value"),
        F.max("landed_at").alias("last_landed"))
    files = dated.select("fund", "date", "file_name").distinct()
    return (
        tickers.unionByName(files, allowMissingColumns=True)
        .groupBy("fund", "date")
        .agg(
            F.sum("rows").alias("rows"),
            F.count("ticker").alias("tickers"),
            F.sum("market_value").cast(SUM_DECIMAL).alias("market_value"),
            F.count("file_name").alias("files"),
            F.max("last_landed").alias("last_landed"),
        )
    )


def fund_snapshot_calendar_query(spark: SparkSession, base: str) -> DataFrame:
    cur = current_holdings(landed_holdings(spark, base),
                           ("fund", "date", "ticker", "market_value", "file_name", "landed_at"),
                           by=("fund", "date", "ticker"))
    return snapshot_calendar(cur)


def top_positions(pos: DataFrame, k: int = 10) -> DataFrame:
    """The k largest positions of every fund snapshot by market value (NULLs
    last, ties by ticker). The rank filter is planned as a group limit, so only k rows
    per snapshot are ranked. Positions dealt out by fund and date stay where they are."""
    w = Window.partitionBy("fund", "date").orderBy(F.desc_nulls_last("market_value"), F.asc("ticker"))
    return (
        pos.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("fund", "date", F.col("rank").cast("int"), "ticker", "market_value", "quantity")
    )


def top_positions_query(spark: SparkSession, base: str) -> DataFrame:
    return top_positions(current_positions(spark, base, by=("fund", "date")), 10)


def position_history(pos: DataFrame) -> DataFrame:
    """Life of every position: first and last snapshot, number of snapshots,
    peak quantity and the quantity on the last snapshot."""
    return pos.groupBy("fund", "ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("snapshots"),
        F.max("quantity").alias("max_quantity"),
        F.max_by("quantity", "date").alias("last_quantity"),
    )


def position_history_query(spark: SparkSession, base: str) -> DataFrame:
    return position_history(current_positions(spark, base))


def daily_quantity_delta_query(spark: SparkSession, base: str) -> DataFrame:
    """Change in each position's quantity since its previous snapshot."""
    return with_quantity_delta(current_positions(spark, base)).select(
        "fund", "ticker", "date", "quantity", "delta")


# ------------------------------------------------------- across funds

def holder_count(pos: DataFrame) -> DataFrame:
    """Funds holding each ticker on each date, and the total shares held. A fund has
    one position per ticker and date."""
    return pos.groupBy("ticker", "date").agg(
        F.count("fund").alias("holders"),
        F.sum("quantity").cast(SUM_DECIMAL).alias("quantity"),
    )


def holder_count_query(spark: SparkSession, base: str) -> DataFrame:
    return holder_count(current_positions(spark, base, by=("ticker", "date")))


def approx_holder_count(holdings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct funds that ever held each ticker (HyperLogLog++,
    relative standard deviation ``rsd``); mergeable partial sketches keep the
    shuffle at one sketch per ticker and task."""
    return (
        holdings.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.approx_count_distinct("fund", rsd).cast("bigint").alias("holders"))
    )


def approx_holder_count_query(spark: SparkSession, base: str) -> DataFrame:
    # Repeated loads add no funds, so they need not be removed first.
    landed = landed_holdings(spark, base)
    return approx_holder_count(newest_rows(
        landed, clean_holdings(landed).select("file_name", "landed_at", "fund", "ticker")))


def cross_fund_net_flow(pos: DataFrame) -> DataFrame:
    """Per ticker and day: net change in shares over the funds whose position
    has a previous snapshot, with how many funds bought and sold."""
    d = with_quantity_delta(pos).where(F.col("delta").isNotNull())
    return d.groupBy("ticker", "date").agg(
        F.sum("delta").cast(SUM_DECIMAL).alias("net_delta"),
        F.count("*").alias("funds"),
        F.count(F.when(F.col("delta") > 0, 1)).alias("buyers"),
        F.count(F.when(F.col("delta") < 0, 1)).alias("sellers"),
    )


def cross_fund_net_flow_query(spark: SparkSession, base: str) -> DataFrame:
    return cross_fund_net_flow(current_positions(spark, base))


# ------------------------------------------------------- composition

def normalized_sector(c="sector"):
    """Trimmed sector; NULL, empty or '-' become 'Unknown'. Case is kept."""
    s = strip_ws(c)
    return F.when(s.isNull() | s.isin("", "-"), F.lit("Unknown")).otherwise(s)


def sector_weights(holdings: DataFrame) -> DataFrame:
    """Share of each fund snapshot's market value by sector."""
    by_sector = (
        holdings.where(F.col("fund").isNotNull() & F.col("date").isNotNull())
        .groupBy("fund", "date", normalized_sector().alias("sector"))
        .agg(F.sum("market_value").cast(SUM_DECIMAL).alias("market_value"))
    )
    total = F.sum("market_value").over(Window.partitionBy("fund", "date"))
    return by_sector.withColumn(
        "share", F.try_divide(_double("market_value"), _double(total)))


def sector_weights_query(spark: SparkSession, base: str) -> DataFrame:
    cur = current_holdings(landed_holdings(spark, base), ("fund", "date", "sector", "market_value"))
    return sector_weights(cur)


def fund_concentration(pos: DataFrame) -> DataFrame:
    """Per fund snapshot, over positions with positive market value: their
    count, the weight share of the ten largest and the Herfindahl index.

    Positions are ranked and added up in one pass over each snapshot. Dealt out by
    fund and date, they stay where they are."""
    w = Window.partitionBy("fund", "date").orderBy(F.desc("mv"), F.asc("ticker"))
    ranked = pos.where(F.col("market_value") > 0).select(
        "fund", "date", "ticker", _double("market_value").alias("mv"),
    ).withColumn("_rn", F.row_number().over(w))
    sums = ranked.groupBy("fund", "date").agg(
        F.count("*").alias("positions"),
        F.sum("mv").alias("_total"),
        F.sum(F.col("mv") * F.col("mv")).alias("_sq"),
        F.sum(F.when(F.col("_rn") <= 10, F.col("mv"))).alias("_top"),
    )
    return sums.select(
        "fund", "date", "positions",
        (F.col("_top") / F.col("_total")).alias("top10"),
        (F.col("_sq") / (F.col("_total") * F.col("_total"))).alias("hhi"),
    )


def fund_concentration_query(spark: SparkSession, base: str) -> DataFrame:
    return fund_concentration(current_positions(spark, base, by=("fund", "date")))


def non_equity_exposure(holdings: DataFrame) -> DataFrame:
    """Cash, money-market and derivative lines of each snapshot and their share
    of reported value."""
    other = F.upper(strip_ws("asset_class")) != "EQUITY"
    agg = (
        holdings.where(F.col("fund").isNotNull() & F.col("date").isNotNull())
        .groupBy("fund", "date")
        .agg(
            F.coalesce(F.sum(F.when(other, F.col("market_value"))),
                       F.lit(0)).cast(SUM_DECIMAL).alias("other"),
            F.sum("market_value").cast(SUM_DECIMAL).alias("total"),
            F.count(F.when(other, 1)).alias("lines"),
        )
    )
    return agg.select("fund", "date", "other", "total",
                      F.try_divide(_double("other"), _double("total")).alias("share"),
                      "lines")


def non_equity_exposure_query(spark: SparkSession, base: str) -> DataFrame:
    cur = current_holdings(landed_holdings(spark, base), ("fund", "date", "asset_class", "market_value"))
    return non_equity_exposure(cur)


def weight_validation(holdings: DataFrame) -> DataFrame:
    """Per snapshot: the sum of weights (should be about 100), how many weight
    texts did not read, and whether the sum lies within [99, 101]."""
    agg = (
        holdings.where(F.col("date").isNotNull())
        .groupBy("fund", "date")
        .agg(
            F.sum("weight").cast(SUM_DECIMAL).alias("weight_sum"),
            F.count(F.when(F.col("weight_text").isNotNull() & F.col("weight").isNull(), 1))
            .alias("unreadable"),
        )
    )
    return agg.withColumn("ok", F.col("weight_sum").between(99, 101))


def weight_validation_query(spark: SparkSession, base: str) -> DataFrame:
    landed = landed_holdings(spark, base).withColumn("weight_text", F.col("weight"))
    cur = current_holdings(landed, ("fund", "date", "weight", "weight_text"))
    return weight_validation(cur)


def approx_position_quantiles(holdings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of position market value per
    sector and date (rank error about 1/accuracy of the group), with the
    exact row count. Sketches merge map-side."""
    return (
        holdings.where(F.col("date").isNotNull() & F.col("market_value").isNotNull())
        .groupBy(normalized_sector().alias("sector"), "date")
        .agg(
            F.percentile_approx("market_value", [0.5, 0.9], accuracy).alias("_q"),
            F.count("*").alias("n"),
        )
        .select("sector", "date",
                F.col("_q")[0].cast(SUM_DECIMAL).alias("p50"),
                F.col("_q")[1].cast(SUM_DECIMAL).alias("p90"), "n")
    )


def approx_position_quantiles_query(spark: SparkSession, base: str) -> DataFrame:
    cur = current_holdings(landed_holdings(spark, base), ("date", "sector", "market_value"))
    return approx_position_quantiles(cur)


# ------------------------------------------------------- turnover

def fund_turnover(pos: DataFrame) -> DataFrame:
    """Value bought and sold by each fund between consecutive snapshots, at the
    unit price the fund reported (later side if usable, else earlier).

    Each position row is emitted twice, once as the 'now' side of its own date
    and once as the 'before' side of the fund's next snapshot date, and the
    two sides meet in one grouped aggregation instead of a full outer join.
    The fund calendar (one row per fund and date) is broadcast, so positions stay
    where they are. Every
    snapshot holds a position, so every pair of dates comes out of the
    aggregation even if nothing moved or had a price.
    """
    cal = pos.select("fund", "date").distinct()
    w = Window.partitionBy("fund").orderBy("date")
    cal = cal.select("fund", "date",
                     F.lag("date").over(w).alias("prev_date"),
                     F.lead("date").over(w).alias("next_date"))
    now = F.struct("date", "prev_date", F.lit(True).alias("_now"))
    before = F.struct(F.col("next_date").alias("date"), F.col("date").alias("prev_date"), F.lit(False).alias("_now"))
    sides = (pos.join(F.broadcast(cal), ["fund", "date"])
             .select("fund", "ticker", "quantity", "market_value", F.explode(F.array(now, before)).alias("_side"))
             .select("fund", "ticker", "quantity", "market_value", "_side.*")
             .where(F.col("date").isNotNull() & F.col("prev_date").isNotNull()))
    per_ticker = sides.groupBy("fund", "date", "prev_date", "ticker").agg(
        F.max(F.when(F.col("_now"), F.struct("quantity", "market_value"))).alias("n"),
        F.max(F.when(~F.col("_now"), F.struct("quantity", "market_value"))).alias("b"),
    )
    qn = F.coalesce(_double("n.quantity"), F.lit(0.0))
    qb = F.coalesce(_double("b.quantity"), F.lit(0.0))
    usable_now = F.col("n").isNotNull() & (F.col("n.quantity") != 0)
    usable_before = F.col("b").isNotNull() & (F.col("b.quantity") != 0)
    price = (F.when(usable_now, _double("n.market_value") / _double("n.quantity"))
             .when(usable_before, _double("b.market_value") / _double("b.quantity")))
    change = qn - qb
    valued = per_ticker.select("fund", "date", "prev_date", change.alias("change"), (change * price).alias("value"))

    def total(moved, value):
        return F.coalesce(F.sum(F.when(moved, value)), F.lit(0.0))

    return valued.groupBy("fund", "date", "prev_date").agg(
        total(F.col("change") > 0, F.col("value")).alias("bought"),
        total(F.col("change") < 0, -F.col("value")).alias("sold"))


def fund_turnover_query(spark: SparkSession, base: str) -> DataFrame:
    return fund_turnover(current_positions(spark, base))


# Reference SQL (DuckDB) of the registered queries, for tests.

FUND_SNAPSHOT_CALENDAR_SQL = COMMON_CTES + """
SELECT fund, date, count(*) AS rows, count(DISTINCT ticker) AS tickers,
       CAST(sum(market_value) AS DECIMAL(38,6)) AS market_value,
       count(DISTINCT file_name) AS files, max(landed_at) AS last_landed
FROM clean WHERE date IS NOT NULL GROUP BY fund, date
"""

TOP_POSITIONS_SQL = COMMON_CTES + """
SELECT fund, date, CAST(rn AS INTEGER) AS rank, ticker, market_value, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY fund, date ORDER BY market_value DESC NULLS LAST, ticker) AS rn
  FROM positions) WHERE rn <= 10
"""

POSITION_HISTORY_SQL = COMMON_CTES + """
SELECT fund, ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS snapshots,
       max(quantity) AS max_quantity, arg_max_null(quantity, date) AS last_quantity
FROM positions GROUP BY fund, ticker
"""

DAILY_QUANTITY_DELTA_SQL = COMMON_CTES + """
SELECT fund, ticker, date, quantity, delta FROM deltas
"""

HOLDER_COUNT_SQL = COMMON_CTES + """
SELECT ticker, date, count(DISTINCT fund) AS holders, CAST(sum(quantity) AS DECIMAL(38,6)) AS quantity
FROM positions GROUP BY ticker, date
"""

CROSS_FUND_NET_FLOW_SQL = COMMON_CTES + """
SELECT ticker, date, CAST(sum(delta) AS DECIMAL(38,6)) AS net_delta, count(*) AS funds,
       count(*) FILTER (WHERE delta > 0) AS buyers, count(*) FILTER (WHERE delta < 0) AS sellers
FROM deltas WHERE delta IS NOT NULL GROUP BY ticker, date
"""

SECTOR_WEIGHTS_SQL = COMMON_CTES + """
, s AS (
  SELECT fund, date,
         CASE WHEN trim(sector) IS NULL OR trim(sector) IN ('', '-') THEN 'Unknown' ELSE trim(sector) END AS sector,
         CAST(sum(market_value) AS DECIMAL(38,6)) AS market_value
  FROM clean WHERE fund IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT fund, date, sector, market_value,
       CAST(market_value AS DOUBLE) / nullif(CAST(sum(market_value) OVER (PARTITION BY fund, date) AS DOUBLE), 0) AS share
FROM s
"""

FUND_CONCENTRATION_SQL = COMMON_CTES + """
, p AS (
  SELECT fund, date, CAST(market_value AS DOUBLE) AS mv,
         row_number() OVER (PARTITION BY fund, date ORDER BY market_value DESC, ticker) AS rn
  FROM positions WHERE market_value > 0
)
SELECT fund, date, count(*) AS positions,
       sum(mv) FILTER (WHERE rn <= 10) / sum(mv) AS top10,
       sum(mv * mv) / (sum(mv) * sum(mv)) AS hhi
FROM p GROUP BY fund, date
"""

NON_EQUITY_EXPOSURE_SQL = COMMON_CTES + """
SELECT fund, date,
       CAST(coalesce(sum(market_value) FILTER (WHERE upper(trim(asset_class)) <> 'EQUITY'), 0) AS DECIMAL(38,6)) AS other,
       CAST(sum(market_value) AS DECIMAL(38,6)) AS total,
       CAST(coalesce(sum(market_value) FILTER (WHERE upper(trim(asset_class)) <> 'EQUITY'), 0) AS DOUBLE)
         / nullif(CAST(sum(market_value) AS DOUBLE), 0) AS share,
       count(*) FILTER (WHERE upper(trim(asset_class)) <> 'EQUITY') AS lines
FROM clean WHERE fund IS NOT NULL AND date IS NOT NULL GROUP BY fund, date
"""

WEIGHT_VALIDATION_SQL = COMMON_CTES + """
SELECT fund, date, CAST(sum(weight) AS DECIMAL(38,6)) AS weight_sum,
       count(*) FILTER (WHERE weight_text IS NOT NULL AND weight IS NULL) AS unreadable,
       sum(weight) BETWEEN 99 AND 101 AS ok
FROM clean WHERE date IS NOT NULL GROUP BY fund, date
"""

FUND_TURNOVER_SQL = COMMON_CTES + """
, cal AS (
  SELECT fund, date, lag(date) OVER (PARTITION BY fund ORDER BY date) AS prev_date
  FROM (SELECT DISTINCT fund, date FROM positions)
), pairs AS (
  SELECT c.fund, c.date, c.prev_date, coalesce(n.ticker, b.ticker) AS ticker,
         n.quantity AS qn, n.market_value AS mn, b.quantity AS qb, b.market_value AS mb,
         n.ticker IS NOT NULL AS has_n, b.ticker IS NOT NULL AS has_b
  FROM cal c
  JOIN (SELECT fund, date, ticker FROM positions) k ON k.fund = c.fund AND (k.date = c.date OR k.date = c.prev_date)
  LEFT JOIN positions n ON n.fund = c.fund AND n.date = c.date AND n.ticker = k.ticker
  LEFT JOIN positions b ON b.fund = c.fund AND b.date = c.prev_date AND b.ticker = k.ticker
  WHERE c.prev_date IS NOT NULL
), valued AS (
  SELECT DISTINCT fund, date, prev_date, ticker,
         coalesce(CAST(qn AS DOUBLE), 0) - coalesce(CAST(qb AS DOUBLE), 0) AS change,
         CASE WHEN has_n AND qn <> 0 THEN CAST(mn AS DOUBLE) / CAST(qn AS DOUBLE)
              WHEN has_b AND qb <> 0 THEN CAST(mb AS DOUBLE) / CAST(qb AS DOUBLE) END AS price
  FROM pairs
)
SELECT c.fund, c.date, c.prev_date,
       coalesce(sum(CASE WHEN change > 0 THEN change * price ELSE 0 END), 0) AS bought,
       coalesce(sum(CASE WHEN change < 0 THEN -change * price ELSE 0 END), 0) AS sold
FROM cal c LEFT JOIN (SELECT * FROM valued WHERE price IS NOT NULL) v
  ON v.fund = c.fund AND v.date = c.date
WHERE c.prev_date IS NOT NULL
GROUP BY c.fund, c.date, c.prev_date
"""
