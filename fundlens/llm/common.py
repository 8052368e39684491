"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.session import checkpoint_dir

BLANKS = r"[\x20\x09-\x0D]+"


def cut(df: DataFrame) -> DataFrame:
    """Store a result in the shared checkpoint folder and cut its lineage, so
    that a lost executor costs one stage rather than the whole job."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def raw_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column; NULL counts as an empty text."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def small_parts(batch: pa.RecordBatch, column: str = "text", max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text at most; a
    longer text is alone with few others. This bounds what a task holds at once
    where a result is many times larger than its text."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size, dtype=np.int64) // max_bytes
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def broadcast_if_small(df: DataFrame, key: str, max_bytes: int = 16 << 20) -> DataFrame:
    """Mark ``df`` for broadcast if its measured size is within ``max_bytes``;
    otherwise leave the join to Spark. ``key`` is its only string column."""
    size = df.agg(F.sum(F.coalesce(F.octet_length(key), F.lit(0)) + 8 * len(df.columns))).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else df


def sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def crc_part(doc_id: str, parts: int) -> Column:
    """Fold number of a document: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts
