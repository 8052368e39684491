"""Vendor bars and trade prints as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from fundlens.functions import clean_symbol, local_date, utc_date
from fundlens.operators.trades import daily_bars, unique_prints
from fundlens.schemas import struct
from fundlens.sinks.tables import overwrite_partitions, staged, table_exists

BAR_LANDING_SCHEMA = struct(
    ("ticker", StringType()), ("bar_time", TimestampType()), ("exchange_tz", StringType()),
    ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()), ("close", DoubleType()),
    ("adj_close", DoubleType()), ("volume", LongType()), ("source", StringType()),
    ("fetched_at", TimestampType()))

UPSERT_SCHEMA = struct(
    ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()), ("close", DoubleType()),
    ("volume", LongType()), ("ticker", StringType()), ("fetched_at", TimestampType()),
    ("date", DateType()))

UPSERT_COLUMNS = ("date", "open", "high", "low", "close", "volume", "ticker", "fetched_at")

TRADE_LANDING_SCHEMA = struct(
    ("trade_id", LongType()), ("ticker", StringType()), ("ts", TimestampType()), ("price", DoubleType()),
    ("size", LongType()), ("venue", StringType()), ("condition", StringType()),
    ("received_at", TimestampType()))


def _latest(df: DataFrame) -> DataFrame:
    """One row per (ticker, date): the one fetched last."""
    row = F.struct(*[F.col(c) for c in UPSERT_COLUMNS if c not in ("ticker", "date")])
    return (df.groupBy("ticker", "date").agg(F.max_by(row, F.col("fetched_at")).alias("_r"))
            .select("date", "_r.open", "_r.high", "_r.low", "_r.close", "_r.volume", "ticker", "_r.fetched_at"))


def upsert_bars_batch(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Upsert a micro-batch of landed bars by (ticker, local date): the row
    fetched last wins, across batches too. Only the date partitions the batch
    touches are merged (in a staging folder) and overwritten, so replaying a
    batch gives the same table."""
    bars = (batch.where(F.col("close").isNotNull())
            .select(clean_symbol("ticker").alias("ticker"),
                    local_date("bar_time", "exchange_tz").alias("date"),
                    "open", "high", "low", "close", "volume", "fetched_at")
            .where(F.col("ticker").isNotNull()))
    fresh = _latest(bars)
    if table_exists(spark, table):
        days = fresh.select("date").distinct()
        old = (spark.read.schema(UPSERT_SCHEMA).parquet(table)
               .join(days, "date", "left_semi").select(*UPSERT_COLUMNS))
        fresh = _latest(old.unionByName(fresh.select(*UPSERT_COLUMNS)))
    overwrite_partitions(staged(fresh, spark, "price-upsert"), table, ("date",))


def start_price_upsert(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Merge bars into the prices table as vendor files land."""
    reader = spark.readStream.schema(BAR_LANDING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(landing).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: upsert_bars_batch(df.sparkSession, df, table)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(UPSERT_SCHEMA).parquet(table).select(*UPSERT_COLUMNS)


# ------------------------------------------------------------ daily bars from prints

BAR_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume", "prints")


def _bars_schema() -> StructType:
    return struct(("ticker", StringType()), ("open", DoubleType()), ("high", DoubleType()),
                  ("low", DoubleType()), ("close", DoubleType()), ("volume", LongType()),
                  ("prints", LongType()), ("date", DateType()))


def daily_bars_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str) -> None:
    """Add a micro-batch of prints and rebuild the bars of the days it touches.

    Prints are kept by batch and UTC day in ``table/prints``, so one that arrives
    any time later still counts, and a print that lands twice counts once. A
    replayed batch replaces its own prints and gives the same bars.
    """
    prints = f"{table}/prints"
    (batch.withColumn("date", utc_date("ts")).write.mode("overwrite")
     .partitionBy("date").parquet(f"{prints}/batch_id={batch_id}"))
    schema = StructType(TRADE_LANDING_SCHEMA.fields
                        + [StructField("batch_id", LongType()), StructField("date", DateType())])
    kept = spark.read.schema(schema).option("basePath", prints).parquet(prints).where(F.col("batch_id") <= batch_id)
    days = kept.where(F.col("batch_id") == batch_id).select("date").distinct()
    touched = kept.join(days, "date", "left_semi").select(*TRADE_LANDING_SCHEMA.fieldNames())
    overwrite_partitions(daily_bars(unique_prints(touched)).select(*BAR_COLUMNS), f"{table}/bars", ("date",))


def start_daily_bars(spark: SparkSession, landing: str, table: str, checkpoint: str,
                     available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Build daily bars continuously from landed trade prints."""
    reader = spark.readStream.schema(TRADE_LANDING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(landing).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: daily_bars_batch(df.sparkSession, df, bid, table)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_bars(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(_bars_schema()).parquet(f"{table}/bars").select(*BAR_COLUMNS)
