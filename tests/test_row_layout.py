"""How steps over many holdings rows lay them out, so that a task's share stays small.

All rows are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fundlens.operators.holdings import PARTS_PER_SPLIT, TEXT_FIELDS, current_holdings
from fundlens.plans import positions
from fundlens.sources.tables import landed_holdings


@pytest.fixture()
def base(spark, tmp_path):
    """Three funds with 40 tickers on each of five days, one file a day."""
    day = F.date_add(F.lit("2025-08-04").cast("date"), (F.col("id") % 5).cast("int"))
    fund, line = (F.col("id") / 5 % 3).cast("int"), (F.col("id") / 15).cast("int")
    values = {"date_text": F.date_format(day, "dd-MM-yyyy"), "ticker": F.concat(F.lit("T"), line), "quantity": F.lit("5"), "market_value": F.lit("$10")}
    rows = spark.range(600).select(
        F.concat(F.lit("f"), fund, F.lit("_holdings_"), F.date_format(day, "yyyyMMdd"), F.lit(".csv")).alias("file_name"),
        (line + 1).alias("line_no"), F.timestamp_seconds(F.lit(1754500000)).alias("landed_at"),
        *[values.get(c, F.lit(None).cast("string")).alias(c) for c in TEXT_FIELDS])
    rows.write.parquet(f"{tmp_path}/holdings_text.parquet")
    return str(tmp_path)


def parts_of(rows, *keys):
    """The most partitions that rows with the same ``keys`` lie in."""
    return (rows.withColumn("_part", F.spark_partition_id()).groupBy(*keys).agg(F.count_distinct("_part").alias("n"))
            .agg(F.max("n")).first()[0])


def test_current_rows_are_dealt_out_by_the_size_of_their_table(spark, base):
    landed = landed_holdings(spark, base)
    assert current_holdings(landed).rdd.getNumPartitions() == PARTS_PER_SPLIT * landed.rdd.getNumPartitions()


def test_calendar_counts_tickers_and_files_once(spark, base):
    rows = positions.fund_snapshot_calendar_query(spark, base).collect()
    assert {(r.rows, r.tickers, r.files, int(r.market_value)) for r in rows} == {(40, 40, 1, 400)} and len(rows) == 15


def test_all_dates_of_a_position_lie_in_one_partition(spark, base):
    assert parts_of(positions.current_positions(spark, base), "fund", "ticker") == 1


@pytest.mark.parametrize("query", [positions.top_positions_query, positions.fund_concentration_query])
def test_snapshots_are_ranked_in_partitions_that_grow_with_the_table(spark, base, query):
    landed = landed_holdings(spark, base)
    assert query(spark, base).rdd.getNumPartitions() == PARTS_PER_SPLIT * landed.rdd.getNumPartitions()


def test_all_holders_of_a_ticker_on_a_date_are_counted_in_one_shuffle(spark, base):
    assert "count(distinct" not in positions.holder_count_query(spark, base)._jdf.queryExecution().toString()
    assert {r.holders for r in positions.holder_count_query(spark, base).collect()} == {3}


def test_rows_stay_where_they_are_when_old_versions_are_dropped(spark, base):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        plan = current_holdings(landed_holdings(spark, base))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
