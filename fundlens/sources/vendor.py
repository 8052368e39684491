"""Daily bars from an external price service: fetching them, one call per symbol,
and reading the replies.

The symbols to fetch are a DataFrame (for example the fetch set of the current
watchlists). They are spread over ``parallelism`` tasks and each task calls the
caller's ``fetch`` function for its symbols, so the number of concurrent calls to
the service is bounded by the task count. A reply is kept as it arrives, as a JSON
document with its column labels and rows, so that it can be read again without
calling the service. A symbol whose reply is empty, malformed or missing becomes a
status row; the other symbols still load.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.session import ship_package

FETCH_SCHEMA = ("ticker string, date date, open double, high double, low double, close double, "
                "adj_close double, volume bigint, status string, message string")
REPLY_SCHEMA = "ticker string, body string, message string"
REPLY_DOCUMENT = "columns array<array<string>>, data array<array<string>>"
EMPTY_REPLY = '{"columns": [], "data": []}'

# fetch(symbol, start, end) -> pandas DataFrame of daily bars (end excluded).
Fetch = Callable[[str, dt.date, dt.date], pd.DataFrame]


def reply_document(reply: pd.DataFrame) -> str:
    """A reply as JSON: ``columns`` holds the levels of each label, ``data`` the rows.
    The index comes first, as a column of its own."""
    if isinstance(reply.index, pd.DatetimeIndex) and reply.index.name is None:
        reply = reply.rename_axis(index="Date")
    table = reply.reset_index(allow_duplicates=True).astype(object)
    labels = [[str(part) for part in label] if isinstance(label, tuple) else [str(label)] for label in table.columns]
    return json.dumps({"columns": labels, "data": table.where(table.notna(), None).to_numpy().tolist()}, default=str)


def fetch_replies(symbols: DataFrame, fetch: Fetch, start: dt.date, end: dt.date, parallelism: int = 10) -> DataFrame:
    """(ticker, body, message): the service's reply to every distinct symbol in
    ``symbols`` (column ticker) over [start, end), or why there is none."""
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for symbol in pdf["ticker"]:
                body = message = None
                try:
                    reply = fetch(symbol, start, end)
                    body = EMPTY_REPLY if reply is None else reply_document(reply)
                except Exception as problem:  # this symbol failed; the others go on
                    message = str(problem)
                yield pd.DataFrame({"ticker": [symbol], "body": [body], "message": [message]}, dtype="object")

    ship_package(symbols.sparkSession)
    distinct = symbols.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    return distinct.repartition(parallelism).mapInPandas(call, REPLY_SCHEMA)


def read_replies(replies: DataFrame) -> DataFrame:
    """Rows of FETCH_SCHEMA from reply documents (ticker, body, message).

    A label counts by its first level, or by its second if the first is empty, so a
    symbol that is spelled like a field (LOW, OPEN) is never taken for one. Capitals
    and outer blanks don't matter. Of columns for the same field the first counts;
    missing ones are NULL and others are left out. Each reply that has no readable
    rows gives one row with its status: no_data, or error with a message.
    """
    def name(label: Column) -> Column:
        first, second = (F.lower(F.trim(F.get(label, F.lit(level)))) for level in (0, 1))
        return F.replace(F.when(first != "", first).otherwise(second), F.lit(" "), F.lit("_"))

    parsed = (replies.select("ticker", "message", F.from_json("body", REPLY_DOCUMENT).alias("reply"))
              .withColumn("names", F.transform("reply.columns", name)))

    def value(row: Column, field: str) -> Column:
        return F.get(row, F.array_position("names", field).cast("int") - 1)

    def date(row: Column) -> Column:
        return F.try_to_date(F.left(value(row, "date"), F.lit(10)), "yyyy-MM-dd")

    problem = (F.when(F.col("message").isNotNull(), F.col("message"))
               .when(F.col("names").isNull() | F.col("reply.data").isNull(), "reply is not readable")
               .when(F.size("reply.data") == 0, "")
               .when(F.array_position("names", "date") == 0, "reply has no dates")
               .when(F.exists("reply.data", lambda row: date(row).isNull()), "reply has unreadable dates"))
    rows = (parsed.withColumn("problem", problem)
            .select("ticker", "names", "problem", F.explode_outer(F.when(F.col("problem").isNull(), F.col("reply.data"))).alias("row")))
    row = F.col("row")
    return rows.select(
        "ticker", date(row).alias("date"),
        *[value(row, c).try_cast("double").alias(c) for c in ("open", "high", "low", "close", "adj_close")],
        F.coalesce(value(row, "volume").try_cast("bigint"), value(row, "volume").try_cast("double").try_cast("bigint")).alias("volume"),
        F.when(F.col("problem").isNull(), "ok").when(F.col("problem") == "", "no_data").otherwise("error").alias("status"),
        F.nullif("problem", F.lit("")).alias("message"))


def fetch_bars(symbols: DataFrame, fetch: Fetch, start: dt.date, end: dt.date,
               parallelism: int = 10) -> DataFrame:
    """Bars of every distinct symbol in ``symbols`` over [start, end), plus a status
    row for each symbol that failed or returned nothing."""
    return read_replies(fetch_replies(symbols, fetch, start, end, parallelism))


def fetched_bars(fetched: DataFrame) -> DataFrame:
    """The bars of a fetch result."""
    return fetched.where(F.col("status") == "ok").drop("status", "message")


def fetch_report(fetched: DataFrame) -> DataFrame:
    """(ticker, status, message) of the symbols that failed or returned nothing."""
    return fetched.where(F.col("status") != "ok").select("ticker", "status", "message")
