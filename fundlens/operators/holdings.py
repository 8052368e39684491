"""Holdings: current file versions, cleaning, positions and quantity changes.

A landed holdings row carries its file name, line number and the instant its
file version landed. A file rewritten under the same name supersedes the older
version; a version landed twice repeats rows exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import fund_from_file_name, parse_dmy_date, parse_money

MEASURES = ("market_value", "weight", "notional_value", "quantity")
TEXT_FIELDS = (
    "date_text", "ticker", "name", "sector", "asset_class",
    "market_value", "weight", "notional_value", "quantity",
    "cusip", "isin", "sedol",
)
VERSION_KEY = ("file_name", "landed_at", "line_no")
LINE_KEY = ("file_name", "line_no")
PARTS_PER_SPLIT = 16
# Sums of decimal(24,6) are reported at full width.
SUM_DECIMAL = "decimal(38,6)"

CLEAN_COLUMNS = (
    "file_name", "line_no", "landed_at", "fund", "date", "date_text", "ticker",
    "name", "sector", "asset_class", "market_value", "weight", "notional_value",
    "quantity", "cusip", "isin", "sedol",
)


def latest_versions(landed: DataFrame) -> DataFrame:
    """(file_name, landed_at) of each file's newest version. The grouped max
    is combined map-side, so the shuffle carries one row per file and task."""
    return landed.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))


def newest_rows(landed: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of each file's newest version, repeated loads included. The versions are
    broadcast, one row per file, so that the rows stay where they are."""
    return rows.join(F.broadcast(latest_versions(landed)), ["file_name", "landed_at"], "left_semi")


def dealt(rows: DataFrame, landed: DataFrame, by) -> DataFrame:
    """``rows`` dealt out by the columns ``by`` to PARTS_PER_SPLIT partitions for each
    input split of ``landed``, the table they come from. Nearly every row is a group of
    its own when lines or positions are grouped, so a task holds its whole partition in
    memory: the number of partitions grows with the table, their size hardly does."""
    return rows.repartition(PARTS_PER_SPLIT * landed.rdd.getNumPartitions(), *by)


def current_versions(landed: DataFrame, rows: DataFrame | None = None, by=LINE_KEY) -> DataFrame:
    """Rows of each file's latest landed version, one per (file, landed_at, line).

    ``rows`` is a row-wise projection of ``landed`` that keeps file_name,
    landed_at and line_no (default: ``landed`` itself). The newest version
    per file is kept with a semi join (see newest_rows);
    repeated loads are removed with a distinct. Repeats are equal in every
    column, so the distinct needs no first() aggregates, runs as a hash
    aggregate, and lets filters on any projected column reach the scan.
    No file ever has to fit in one task.

    The rows are dealt out by the columns ``by`` of ``rows``. A later grouping or
    window whose keys include all of these needs no further shuffle.
    """
    return dealt(newest_rows(landed, landed if rows is None else rows), landed, by).distinct()


def clean_holdings(landed: DataFrame) -> DataFrame:
    """Typed holdings rows: fund from the file name, day-month-year date, and
    the four measures as decimals; unreadable values become NULL and the
    original date text is kept. Columns beyond the landed ones are carried."""
    cols = [
        F.col("file_name"),
        F.col("line_no").cast("int").alias("line_no"),
        F.col("landed_at"),
        fund_from_file_name("file_name").alias("fund"),
        parse_dmy_date("date_text").alias("date"),
        F.col("date_text"),
        F.col("ticker"), F.col("name"), F.col("sector"), F.col("asset_class"),
    ]
    cols += [parse_money(m).alias(m) for m in MEASURES]
    cols += [F.col("cusip"), F.col("isin"), F.col("sedol")]
    known = {"file_name", "line_no", "landed_at", *TEXT_FIELDS}
    cols += [F.col(c) for c in landed.columns if c not in known]
    return landed.select(*cols)


def current_holdings(landed: DataFrame, columns=CLEAN_COLUMNS, by=LINE_KEY) -> DataFrame:
    """Cleaned current rows (see current_versions), limited to ``columns``.

    Cleaning is row-wise, so it runs before the distinct; only the needed
    columns are read and shuffled.
    """
    keep = list(dict.fromkeys(list(VERSION_KEY) + list(columns)))
    cur = current_versions(landed, clean_holdings(landed).select(*keep), by)
    return cur.select(*columns)


def _sum_or_null(c: str):
    return F.sum(c).cast(SUM_DECIMAL)


def positions(holdings: DataFrame, extra=(), by_position: bool = False) -> DataFrame:
    """One row per (fund, ticker as stored, date): lots summed, NULLs skipped.

    Rows without fund, ticker or date are not positions. The aggregation is
    partial on the map side, so a large fund only sends one row per position
    and map task through the shuffle.

    With ``by_position`` the rows are hash partitioned on (fund, ticker)
    instead, which satisfies both this aggregation and a following window over
    each position's dates (see position_window), so the two share one shuffle.
    A position holds about one lot per date, so little map-side combining is
    lost.
    """
    aggs = [_sum_or_null("quantity").alias("quantity"),
            _sum_or_null("market_value").alias("market_value")]
    aggs += list(extra)
    rows = holdings.where(F.col("fund").isNotNull() & F.col("ticker").isNotNull()
                          & F.col("date").isNotNull())
    if by_position:
        rows = rows.repartition("fund", "ticker")
    return rows.groupBy("fund", "ticker", "date").agg(*aggs)


def position_window() -> Window:
    """Each position's snapshots in date order."""
    return Window.partitionBy("fund", "ticker").orderBy("date")


def with_quantity_delta(pos: DataFrame) -> DataFrame:
    """delta = quantity minus the quantity on the position's previous present
    date; NULL on its first date or when either side is NULL.

    The window is partitioned by (fund, ticker), so a partition holds one row
    per snapshot date of one position: its size is bounded by the calendar,
    not by the amount of data.
    """
    prev = F.lag("quantity").over(position_window())
    return pos.withColumn("delta", (F.col("quantity") - prev).cast(SUM_DECIMAL))
