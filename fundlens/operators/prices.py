"""Vendor price bars: the current bar per ticker and local date, adjustment,
and the rules a landed bar must meet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions import clean_symbol, local_date

BAR_FIELDS = ("open", "high", "low", "close", "adj_close", "volume", "source",
              "fetched_at", "bar_time", "exchange_tz")

# Declared schema of the prices table (column order as stored).
PRICES_SCHEMA = ("date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
                 "volume BIGINT, ticker STRING")


def keyed_bars(bars: DataFrame) -> DataFrame:
    """Bars with the clean symbol and the local trading date; the stored
    ticker is kept as raw_ticker."""
    return bars.select(
        clean_symbol("ticker").alias("ticker"),
        local_date("bar_time", "exchange_tz").alias("date"),
        F.col("ticker").alias("raw_ticker"),
        *[F.col(c) for c in BAR_FIELDS],
    )


def _pick_order() -> Column:
    # Latest fetched_at first, then the smallest stored ticker, then bar_time.
    return F.struct(-F.unix_micros("fetched_at"), F.col("raw_ticker"), F.col("bar_time"))


def latest_bars(bars: DataFrame, with_versions: bool = False) -> DataFrame:
    """One current bar per (clean ticker, local date).

    Among a key's rows with a non-NULL close, the one fetched last wins (ties:
    smallest stored ticker). A grouped min_by is combined map-side, so a
    ticker with many restatements costs one row per map task in the shuffle.
    """
    k = keyed_bars(bars).where(F.col("ticker").isNotNull())
    has_close = F.col("close").isNotNull()
    row = F.struct(*[F.col(c) for c in BAR_FIELDS])
    aggs = [F.min_by(F.when(has_close, row), F.when(has_close, _pick_order())).alias("bar")]
    if with_versions:
        aggs.append(F.count_distinct("fetched_at").alias("versions"))
    else:
        k = k.where(has_close)
    out = k.groupBy("ticker", "date").agg(*aggs).where(F.col("bar").isNotNull())
    cols = [F.col("ticker"), F.col("date")] + [F.col(f"bar.{c}").alias(c) for c in BAR_FIELDS]
    if with_versions:
        cols.append(F.col("versions"))
    return out.select(*cols)


def adjusted(clean: DataFrame) -> DataFrame:
    """Dividend- and split-adjusted bars: open, high and low scaled by
    adj_close / close, close replaced by adj_close, volume unchanged. A NULL
    adj_close or a zero close leaves the prices NULL."""
    factor = F.try_divide(F.col("adj_close"), F.col("close"))
    return clean.select(
        "ticker", "date",
        (F.col("open") * factor).alias("open"),
        (F.col("high") * factor).alias("high"),
        (F.col("low") * factor).alias("low"),
        F.when(factor.isNotNull(), F.col("adj_close")).alias("close"),
        F.col("volume"),
        *[c for c in clean.columns if c not in
          ("ticker", "date", "open", "high", "low", "close", "volume", "adj_close")],
    )


def to_prices_table(df: DataFrame) -> DataFrame:
    """The 7 columns of the prices table in their stored order and types."""
    return df.select(
        F.col("date").cast("date"), F.col("open").cast("double"),
        F.col("high").cast("double"), F.col("low").cast("double"),
        F.col("close").cast("double"), F.col("volume").cast("bigint"),
        F.col("ticker").cast("string"),
    )


def bar_rules() -> list[tuple[str, Column]]:
    """Rules a landed bar must meet, as (name, condition that breaks it).
    A comparison with NULL breaks nothing."""
    return [
        ("null_close", F.col("close").isNull()),
        ("high_below_low", F.col("high") < F.col("low")),
        ("close_outside_range", (F.col("close") > F.col("high")) | (F.col("close") < F.col("low"))),
        ("negative_volume", F.col("volume") < 0),
        ("blank_ticker", F.col("ticker").isNull() | (F.regexp_replace("ticker", r"\s", "") == "")),
    ]


def broken_rules(bars: DataFrame) -> Column:
    """Array of the names of the rules a bar breaks (empty when it is sound)."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in bar_rules()]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def bar_violations(bars: DataFrame) -> DataFrame:
    """One row per landed bar and rule it breaks (repeated rows repeat)."""
    return (
        bars.select("*", broken_rules(bars).alias("_rules"))
        .select(
            F.col("ticker"),
            local_date("bar_time", "exchange_tz").alias("date"),
            F.col("fetched_at"),
            F.explode("_rules").alias("rule"),
        )
    )

