"""Declared schemas of the tables this package writes."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(24, 6)


def struct(*fields: tuple[str, DataType]) -> StructType:
    """A StructType of nullable fields, in the given order."""
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


HOLDINGS_SCHEMA = struct(
    ("file_name", StringType()), ("line_no", IntegerType()), ("landed_at", TimestampType()),
    ("fund", StringType()), ("date", DateType()), ("date_text", StringType()),
    ("ticker", StringType()), ("name", StringType()), ("sector", StringType()),
    ("asset_class", StringType()), ("market_value", MONEY), ("weight", MONEY),
    ("notional_value", MONEY), ("quantity", MONEY), ("cusip", StringType()),
    ("isin", StringType()), ("sedol", StringType()),
)

HOLDINGS_CSV_TABLE_SCHEMA = struct(
    *[(f.name, f.dataType) for f in HOLDINGS_SCHEMA.fields if f.name != "landed_at"],
    ("ragged", BooleanType()),
)

PRICES_SCHEMA = struct(
    ("date", DateType()), ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()),
    ("close", DoubleType()), ("volume", LongType()), ("ticker", StringType()),
)

FILE_VERSIONS_SCHEMA = struct(("file_name", StringType()), ("landed_at", TimestampType()))

QUARANTINE_SCHEMA = struct(
    ("file_name", StringType()), ("landed_at", TimestampType()), ("line_no", IntegerType()),
    ("reason", StringType()), ("date_text", StringType()), ("ticker", StringType()),
)

BAR_QUARANTINE_SCHEMA = struct(
    ("ticker", StringType()), ("date", DateType()), ("fetched_at", TimestampType()), ("rule", StringType()),
)

CHECKED_PRICES_SCHEMA = struct(
    ("target", StringType()), ("ticker", StringType()), ("date", DateType()), ("bar_time", TimestampType()),
    ("fetched_at", TimestampType()), ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()),
    ("close", DoubleType()), ("volume", LongType()), ("rules", StringType()),
)

CHECKED_HOLDINGS_SCHEMA = struct(
    ("target", StringType()), *[(f.name, f.dataType) for f in HOLDINGS_SCHEMA.fields[:3]],
    ("no_ticker", BooleanType()), ("bad_date", BooleanType()), *[(f.name, f.dataType) for f in HOLDINGS_SCHEMA.fields[3:]],
)
