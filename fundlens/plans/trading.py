"""What funds did between snapshots, and what it was worth: returns by position,
trading apart from inflows, prices after flows, and corrections of files.

Here a ticker is taken in its clean form (trimmed, upper-cased), so differently
spelled lots of one position are added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions import clean_symbol
from fundlens.operators.holdings import SUM_DECIMAL, clean_holdings, current_holdings, positions, with_quantity_delta
from fundlens.operators.prices import latest_bars
from fundlens.operators.pricing import price_intervals, with_close_on
from fundlens.plans.common_sql import COMMON_CTES
from fundlens.sources.tables import landed_holdings, price_bars


def held_quantities(spark: SparkSession, base: str, by_position: bool = False) -> DataFrame:
    """(fund, ticker, date, quantity) of current rows, by clean ticker."""
    rows = current_holdings(landed_holdings(spark, base), ("fund", "ticker", "date", "quantity", "market_value"))
    return (positions(rows.withColumn("ticker", clean_symbol("ticker")), by_position=by_position)
            .select("fund", "ticker", "date", "quantity"))


def closes(spark: SparkSession, base: str) -> DataFrame:
    return latest_bars(price_bars(spark, base)).select("ticker", "date", "close")


def snapshot_calendar(pos: DataFrame) -> DataFrame:
    """(fund, date, prev_date, next_date) of each fund's snapshots. The window covers
    one fund's dates, which the calendar bounds."""
    order = Window.partitionBy("fund").orderBy("date")
    return pos.select("fund", "date").distinct().select(
        "fund", "date", F.lag("date").over(order).alias("prev_date"), F.lead("date").over(order).alias("next_date"))


def snapshot_pairs(pos: DataFrame) -> DataFrame:
    """(fund, date, prev_date, ticker, before, now) for each snapshot after a fund's
    first and each ticker held on it or on the one before. Each position counts once
    as ``now`` and once as ``before``, so no join pairs them up."""
    dated = pos.join(snapshot_calendar(pos), ["fund", "date"])
    side = F.explode(F.array(
        F.struct("date", "prev_date", F.lit(None).cast(SUM_DECIMAL).alias("before"), F.col("quantity").alias("now")),
        F.struct(F.col("next_date").alias("date"), F.col("date").alias("prev_date"), F.col("quantity").alias("before"),
                 F.lit(None).cast(SUM_DECIMAL).alias("now"))))
    return (dated.select("fund", "ticker", side.alias("side")).select("fund", "ticker", "side.*")
            .where("date is not null and prev_date is not null")
            .groupBy("fund", "date", "prev_date", "ticker").agg(F.max("before").alias("before"), F.max("now").alias("now")))


def return_contribution(pos: DataFrame, bars: DataFrame) -> DataFrame:
    """How much each position held on one snapshot added to its fund's return until
    the next: its own return, weighted by its share of the priced start value."""
    intervals = price_intervals(bars)
    held = (pos.where("quantity is not null").join(snapshot_calendar(pos), ["fund", "date"]).where("next_date is not null")
            .select("fund", "ticker", "quantity", F.col("date").alias("prev_date"), F.col("next_date").alias("date")))
    priced = with_close_on(held, intervals, "ticker", "prev_date", "start_close", "_start_day").where("start_close != 0")
    priced = with_close_on(priced, intervals, "ticker", "date", "end_close", "_end_day")
    valued = priced.select("fund", "date", "ticker", "prev_date",
                           (F.col("quantity").cast("double") * F.col("start_close")).alias("start_value"),
                           (F.col("end_close") / F.col("start_close") - 1).alias("ret"))
    total = valued.groupBy("fund", "date").agg(F.sum("start_value").alias("_total"))
    return (valued.join(total, ["fund", "date"])
            .withColumn("contribution", F.try_divide(F.col("ret") * F.col("start_value"), F.col("_total"))).drop("_total"))


def return_contribution_query(spark: SparkSession, base: str) -> DataFrame:
    return return_contribution(held_quantities(spark, base), closes(spark, base))


def active_position_changes(pos: DataFrame) -> DataFrame:
    """Each position's change since the fund's previous snapshot, and the part of it
    that is the fund's own trading.

    Money that flows in or out scales all positions alike. The median growth of the
    tickers held on both dates estimates that scale, whatever the fund traded in the
    others. ``active`` is what remains beyond it, NULL where nothing was held on both.
    """
    pairs = snapshot_pairs(pos)
    both = (F.col("now") > 0) & (F.col("before") > 0)
    scale = pairs.where(both).groupBy("fund", "date").agg(
        F.median(F.col("now").cast("double") / F.col("before").cast("double")).alias("scale"))
    now, before = (F.coalesce(F.col(c), F.lit(0).cast(SUM_DECIMAL)) for c in ("now", "before"))
    return pairs.join(scale, ["fund", "date"], "left").select(
        "fund", "date", "ticker", "prev_date", (now - before).cast(SUM_DECIMAL).alias("delta"), "scale",
        F.round(now.cast("double") - F.col("scale") * before.cast("double"), 4).alias("active"))


def active_position_changes_query(spark: SparkSession, base: str) -> DataFrame:
    return active_position_changes(held_quantities(spark, base))


def turnover_at_market(pos: DataFrame, bars: DataFrame) -> DataFrame:
    """Value bought and sold between a fund's snapshots, at the latest close on or
    before the later one. Changed tickers without a price are counted, not valued."""
    now, before = (F.coalesce(F.col(c), F.lit(0).cast(SUM_DECIMAL)) for c in ("now", "before"))
    changes = snapshot_pairs(pos).withColumn("change", (now - before).cast("double")).withColumn("symbol", clean_symbol("ticker"))
    value = F.col("change") * F.col("close")
    zero = F.lit(0.0)
    return (with_close_on(changes, price_intervals(bars), "symbol", "date").groupBy("fund", "date", "prev_date").agg(
        F.coalesce(F.sum(F.when(F.col("change") > 0, value)), zero).alias("bought"),
        F.coalesce(F.sum(F.when(F.col("change") < 0, -value)), zero).alias("sold"),
        F.count(F.when((F.col("change") != 0) & F.col("close").isNull(), 1)).alias("unpriced")))


def fund_turnover_by_market_price_query(spark: SparkSession, base: str) -> DataFrame:
    rows = current_holdings(landed_holdings(spark, base), ("fund", "ticker", "date", "quantity", "market_value"))
    return turnover_at_market(positions(rows.where(clean_symbol("ticker").isNotNull())), closes(spark, base))


def returns_after_flows(pos: DataFrame, bars: DataFrame, bars_ahead: int = 5) -> DataFrame:
    """Per ticker and side, how prices moved over the next ``bars_ahead`` bars after
    days on which funds together bought or sold it.

    An event is a day with a net flow and a bar; its return runs to the bar that many
    further on, however many days that takes."""
    flow = (with_quantity_delta(pos).where("delta is not null").groupBy("ticker", "date")
            .agg(F.sum("delta").alias("flow")).where("flow != 0"))
    later = F.lead("close", bars_ahead).over(Window.partitionBy("ticker").orderBy("date"))
    moves = bars.select("ticker", "date", (later / F.when(F.col("close") != 0, F.col("close")) - 1).alias("move")).where("move is not null")
    return (flow.join(moves, ["ticker", "date"])
            .groupBy("ticker", F.when(F.col("flow") > 0, "buy").otherwise("sell").alias("side"))
            .agg(F.count("*").alias("events"), F.avg("move").alias("avg_return"), F.count(F.when(F.col("move") > 0, 1)).alias("up")))


def returns_after_fund_flows_query(spark: SparkSession, base: str) -> DataFrame:
    return returns_after_flows(held_quantities(spark, base, by_position=True), closes(spark, base))


def correction_diff(landed: DataFrame) -> DataFrame:
    """What each rewritten holdings file changed against the version before it.

    Every version counts as the newer side of its own comparison and as the older side
    of the next one, so a single aggregation compares them all."""
    order = Window.partitionBy("file_name").orderBy("landed_at")
    versions = (landed.select("file_name", "landed_at").distinct()
                .withColumn("prev_landed_at", F.lag("landed_at").over(order)).withColumn("next_landed_at", F.lead("landed_at").over(order))
                .where("prev_landed_at is not null or next_landed_at is not null"))
    rows = (clean_holdings(landed).withColumn("ticker", clean_symbol("ticker")).where("ticker is not null")
            .join(versions, ["file_name", "landed_at"])
            .select("file_name", "landed_at", "line_no", "prev_landed_at", "next_landed_at", "date", "ticker", "quantity").distinct())
    sides = F.explode(F.array(
        F.struct(F.lit(True).alias("newer"), "landed_at", "prev_landed_at"),
        F.struct(F.lit(False).alias("newer"), F.col("next_landed_at").alias("landed_at"), F.col("landed_at").alias("prev_landed_at"))))
    compared = rows.select("file_name", "date", "ticker", "quantity", sides.alias("v")).select("*", "v.*").drop("v")
    newer = F.col("newer")
    found = (compared.where("landed_at is not null and prev_landed_at is not null")
             .groupBy("file_name", "landed_at", "date", "ticker", "prev_landed_at").agg(
                 F.max(newer).alias("_in_new"), F.max(~newer).alias("_in_old"),
                 F.sum(F.when(~newer, F.col("quantity"))).cast(SUM_DECIMAL).alias("old_quantity"),
                 F.sum(F.when(newer, F.col("quantity"))).cast(SUM_DECIMAL).alias("new_quantity")))
    kind = (F.when(~F.col("_in_old"), "added").when(~F.col("_in_new"), "removed")
            .when(~F.col("old_quantity").eqNullSafe(F.col("new_quantity")), "changed"))
    return found.withColumn("kind", kind).where("kind is not null").select(
        "file_name", "landed_at", "date", "ticker", "prev_landed_at", "kind", "old_quantity", "new_quantity")


def holdings_correction_diff_query(spark: SparkSession, base: str) -> DataFrame:
    return correction_diff(landed_holdings(spark, base))


# Reference SQL (DuckDB) of the registered queries, for tests.
_HELD = COMMON_CTES + """
, held AS (
  SELECT fund, upper(trim(ticker)) AS ticker, date, CAST(sum(quantity) AS DECIMAL(38,6)) AS quantity
  FROM clean WHERE trim(ticker) <> '' AND date IS NOT NULL GROUP BY ALL
), cal AS (
  SELECT fund, date, lag(date) OVER (PARTITION BY fund ORDER BY date) AS prev_date
  FROM (SELECT DISTINCT fund, date FROM held)
)
"""

_PAIRS = """
, keys AS (
  SELECT DISTINCT c.fund, c.date, c.prev_date, k.ticker
  FROM cal c JOIN held k ON k.fund = c.fund AND k.date IN (c.date, c.prev_date) WHERE c.prev_date IS NOT NULL
), pairs AS (
  SELECT keys.*, n.quantity AS now, b.quantity AS before
  FROM keys LEFT JOIN held n USING (fund, date, ticker)
  LEFT JOIN held b ON b.fund = keys.fund AND b.date = keys.prev_date AND b.ticker = keys.ticker
)
"""

RETURN_CONTRIBUTION_SQL = _HELD + """
, starts AS (
  SELECT c.fund, c.date, h.ticker, c.prev_date, CAST(h.quantity AS DOUBLE) * b.close AS start_value, b.close AS start_close
  FROM cal c JOIN held h ON h.fund = c.fund AND h.date = c.prev_date
  ASOF JOIN bars b ON b.ticker = h.ticker AND c.prev_date >= b.date
  WHERE h.quantity IS NOT NULL AND b.close <> 0
), moves AS (
  SELECT s.*, e.close / start_close - 1 AS ret FROM starts s ASOF LEFT JOIN bars e ON e.ticker = s.ticker AND s.date >= e.date
)
SELECT fund, date, ticker, prev_date, start_value, ret,
       ret * start_value / nullif(sum(start_value) OVER (PARTITION BY fund, date), 0) AS contribution
FROM moves
"""

ACTIVE_POSITION_CHANGES_SQL = _HELD + _PAIRS + """
, scales AS (
  SELECT fund, date, median(CAST(now AS DOUBLE) / CAST(before AS DOUBLE)) AS scale
  FROM pairs WHERE now > 0 AND before > 0 GROUP BY fund, date
)
SELECT fund, date, ticker, prev_date, CAST(coalesce(now, 0) - coalesce(before, 0) AS DECIMAL(38,6)) AS delta, scale,
       round(CAST(coalesce(now, 0) AS DOUBLE) - scale * CAST(coalesce(before, 0) AS DOUBLE), 4) AS active
FROM pairs LEFT JOIN scales USING (fund, date)
"""

FUND_TURNOVER_BY_MARKET_PRICE_SQL = _HELD.replace("upper(trim(ticker)) AS ticker", "ticker") + _PAIRS + """
, changes AS (
  SELECT fund, date, prev_date, ticker, CAST(coalesce(now, 0) - coalesce(before, 0) AS DOUBLE) AS change FROM pairs
), priced AS (
  SELECT c.*, b.close FROM changes c ASOF LEFT JOIN bars b ON upper(trim(c.ticker)) = b.ticker AND c.date >= b.date
)
SELECT fund, date, prev_date, coalesce(sum(change * close) FILTER (WHERE change > 0), 0) AS bought,
       coalesce(sum(-change * close) FILTER (WHERE change < 0), 0) AS sold,
       count(*) FILTER (WHERE change <> 0 AND close IS NULL) AS unpriced
FROM priced GROUP BY fund, date, prev_date
"""

RETURNS_AFTER_FUND_FLOWS_SQL = _HELD + """
, changes AS (
  SELECT ticker, date, quantity - lag(quantity) OVER (PARTITION BY fund, ticker ORDER BY date) AS delta FROM held
), net AS (
  SELECT ticker, date, sum(delta) AS flow FROM changes GROUP BY ticker, date HAVING sum(delta) <> 0
), ahead AS (
  SELECT ticker, date, close, lead(close, 5) OVER (PARTITION BY ticker ORDER BY date) AS later FROM bars
), events AS (
  SELECT ticker, CASE WHEN flow > 0 THEN 'buy' ELSE 'sell' END AS side, later / close - 1 AS move
  FROM net JOIN ahead USING (ticker, date) WHERE close <> 0 AND later IS NOT NULL
)
SELECT ticker, side, count(*) AS events, avg(move) AS avg_return, count(*) FILTER (WHERE move > 0) AS up
FROM events GROUP BY ticker, side
"""

HOLDINGS_CORRECTION_DIFF_SQL = COMMON_CTES.replace(
    "SELECT file_name, max(landed_at) AS landed_at FROM holdings_text GROUP BY file_name",
    "SELECT DISTINCT file_name, landed_at FROM holdings_text") + """
, versions AS (
  SELECT file_name, landed_at, lag(landed_at) OVER (PARTITION BY file_name ORDER BY landed_at) AS prev_landed_at FROM latest
), sums AS (
  SELECT file_name, landed_at, date, upper(trim(ticker)) AS ticker, CAST(sum(quantity) AS DECIMAL(38,6)) AS quantity, 1 AS held
  FROM clean WHERE trim(ticker) <> '' GROUP BY ALL
), newer AS (SELECT s.*, prev_landed_at FROM sums s JOIN versions USING (file_name, landed_at) WHERE prev_landed_at IS NOT NULL),
   older AS (SELECT s.file_name, v.landed_at, s.date, s.ticker, s.quantity, s.held, v.prev_landed_at
             FROM sums s JOIN versions v ON v.file_name = s.file_name AND v.prev_landed_at = s.landed_at)
SELECT coalesce(n.file_name, o.file_name), coalesce(n.landed_at, o.landed_at), coalesce(n.date, o.date), coalesce(n.ticker, o.ticker),
       coalesce(n.prev_landed_at, o.prev_landed_at),
       CASE WHEN o.held IS NULL THEN 'added' WHEN n.held IS NULL THEN 'removed' ELSE 'changed' END, o.quantity, n.quantity
FROM newer n FULL JOIN older o ON n.file_name = o.file_name AND n.landed_at = o.landed_at
  AND n.date IS NOT DISTINCT FROM o.date AND n.ticker = o.ticker
WHERE o.held IS NULL OR n.held IS NULL OR n.quantity IS DISTINCT FROM o.quantity
"""
