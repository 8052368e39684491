"""What funds did with the symbols on watchlists, whichever spelling either side uses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions import clean_symbol
from fundlens.operators.holdings import SUM_DECIMAL, current_holdings
from fundlens.operators.watchlists import all_items, current_versions
from fundlens.plans.reference_data import resolve_aliases
from fundlens.sources.tables import landed_holdings, ticker_aliases, watchlists

EARLIER, LATER = dt.date(2025, 8, 1), dt.date(2025, 9, 2)


def fund_activity(lists: DataFrame, aliases: DataFrame, holdings: DataFrame, earlier: dt.date, later: dt.date) -> DataFrame:
    """(name, ticker, holders, change) of each symbol on each current watchlist.

    ``holders`` counts the funds with the symbol on the later date, and ``change`` is the
    growth of all funds' shares since the earlier one. Only funds that report on both
    dates count, so a missing file doesn't look like a sale. Aliases are followed to
    their end; a symbol on a cycle of aliases stays as it is.
    """
    ends = resolve_aliases(aliases).where("canonical is not null").select(F.col("alias").alias("ticker"), "canonical")

    def resolved(rows: DataFrame) -> DataFrame:
        return rows.join(ends, "ticker", "left").withColumn("ticker", F.coalesce("canonical", "ticker")).drop("canonical")

    on_later = F.col("date") == F.lit(later)
    rows = holdings.where(on_later | (F.col("date") == F.lit(earlier)))
    funds = rows.groupBy("fund").agg(F.count_distinct("date").alias("_dates")).where("_dates = 2").select("fund")
    shares = F.coalesce("quantity", F.lit(0))
    moved = (resolved(rows.join(funds, "fund", "left_semi").withColumn("ticker", clean_symbol("ticker")).where("ticker is not null"))
             .groupBy("ticker").agg(F.count_distinct(F.when(on_later, F.col("fund"))).alias("holders"),
                                    F.sum(F.when(on_later, shares).otherwise(-shares)).alias("change")))
    current = current_versions(lists)
    listed = resolved(all_items(current).join(current.select("watchlist_id", "name"), "watchlist_id").select("name", "ticker")).distinct()
    return listed.join(moved, "ticker", "left").select(
        "name", "ticker", F.coalesce("holders", F.lit(0)).cast("long").alias("holders"),
        F.coalesce("change", F.lit(0)).cast(SUM_DECIMAL).alias("change"))


def watchlist_fund_activity_query(spark: SparkSession, base: str) -> DataFrame:
    rows = current_holdings(landed_holdings(spark, base), ("fund", "ticker", "date", "quantity"))
    return fund_activity(watchlists(spark, base), ticker_aliases(spark, base), rows, EARLIER, LATER)
