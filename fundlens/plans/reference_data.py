"""Reference data: ticker aliases and the instrument master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions import clean_symbol
from fundlens.operators.graph import resolve_chains
from fundlens.operators.holdings import current_versions
from fundlens.sources.tables import instruments, landed_holdings, ticker_aliases
from fundlens.plans.common_sql import COMMON_CTES


def alias_links(aliases: DataFrame) -> DataFrame:
    """One link per alias: the target added last, then the smallest ticker."""
    return aliases.groupBy("alias").agg(
        F.min_by("ticker", F.struct(-F.unix_date("added_on"), F.col("ticker"))).alias("ticker"))


def resolve_aliases(aliases: DataFrame) -> DataFrame:
    """Every alias with its final canonical ticker and the number of hops;
    aliases on a cycle resolve to NULL."""
    links = alias_links(aliases).select(F.col("alias").alias("src"), F.col("ticker").alias("dst"))
    return resolve_chains(links).select(
        F.col("src").alias("alias"), "canonical", "hops")


def ticker_alias_resolution_query(spark: SparkSession, base: str) -> DataFrame:
    return resolve_aliases(ticker_aliases(spark, base))


def master_match(held: DataFrame, master: DataFrame) -> DataFrame:
    """Match held securities to the instrument master by CUSIP, else ISIN,
    else SEDOL, else cleaned ticker; '-' and NULL never match, and ties go to
    the smallest instrument_id. Each lookup has one row per identifier value
    and is joined by key (adaptive execution broadcasts it when measured
    small)."""
    def lookup(col: str, name: str):
        key = F.col(col)
        return (master.where(key.isNotNull() & (key != "-"))
                .groupBy(key.alias(f"_k_{name}"))
                .agg(F.min("instrument_id").alias(f"_id_{name}")))

    def usable(c: str):
        return F.when(F.col(c) != "-", F.col(c))

    probe = held.select("ticker", "cusip", "isin", "sedol",
                        usable("cusip").alias("_k_cusip"), usable("isin").alias("_k_isin"),
                        usable("sedol").alias("_k_sedol"),
                        clean_symbol("ticker").alias("_k_ticker"))
    for name in ("cusip", "isin", "sedol", "ticker"):
        probe = probe.join(lookup(name, name), f"_k_{name}", "left")
    chosen = F.coalesce(*[F.col(f"_id_{n}") for n in ("cusip", "isin", "sedol", "ticker")])
    how = F.coalesce(*[F.when(F.col(f"_id_{n}").isNotNull(), F.lit(n))
                       for n in ("cusip", "isin", "sedol", "ticker")])
    return probe.select("ticker", "cusip", "isin", "sedol",
                        chosen.alias("instrument_id"), how.alias("matched_on"))


def security_master_match_query(spark: SparkSession, base: str) -> DataFrame:
    landed = landed_holdings(spark, base)
    rows = landed.select("file_name", "landed_at", "line_no", "ticker", "cusip", "isin", "sedol")
    held = (current_versions(landed, rows).where(F.col("ticker").isNotNull())
            .select("ticker", "cusip", "isin", "sedol").distinct())
    return master_match(held, instruments(spark, base))


# Reference SQL (DuckDB) of the registered queries, for tests.
SECURITY_MASTER_MATCH_SQL = COMMON_CTES + """
, held AS (SELECT DISTINCT ticker, cusip, isin, sedol FROM cur WHERE ticker IS NOT NULL)
SELECT h.ticker, h.cusip, h.isin, h.sedol,
       coalesce(
         (SELECT min(instrument_id) FROM instruments i WHERE i.cusip = h.cusip AND h.cusip <> '-'),
         (SELECT min(instrument_id) FROM instruments i WHERE i.isin = h.isin AND h.isin <> '-'),
         (SELECT min(instrument_id) FROM instruments i WHERE i.sedol = h.sedol AND h.sedol <> '-'),
         (SELECT min(instrument_id) FROM instruments i WHERE i.ticker = upper(trim(h.ticker)))) AS instrument_id,
       CASE WHEN (SELECT min(instrument_id) FROM instruments i WHERE i.cusip = h.cusip AND h.cusip <> '-') IS NOT NULL THEN 'cusip'
            WHEN (SELECT min(instrument_id) FROM instruments i WHERE i.isin = h.isin AND h.isin <> '-') IS NOT NULL THEN 'isin'
            WHEN (SELECT min(instrument_id) FROM instruments i WHERE i.sedol = h.sedol AND h.sedol <> '-') IS NOT NULL THEN 'sedol'
            WHEN (SELECT min(instrument_id) FROM instruments i WHERE i.ticker = upper(trim(h.ticker))) IS NOT NULL THEN 'ticker'
       END AS matched_on
FROM held h
"""
