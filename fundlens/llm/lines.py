"""Removal of lines that repeat across documents.

Lines are compared by key: white space is stripped at both ends and A-Z is
lower-cased. Each key becomes a 128-bit hash. The hashes held by two or more
documents are indexed in shards (see ``line_index``), and documents look their
lines up in the shards' arrays.

Line hashes go to the shards, and only lines to drop come back, so no text is
compared with another. A few lines may be in a large part of all documents. They
would flood one shard, so they get an index of their own, which is small and
goes to the documents instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import broadcast_if_small, cut, raw_texts, sha256
from fundlens.llm.line_index import LineIndex
from fundlens.session import read_table, ship_package

SHARD_LINES = 1 << 16
LEAST_SHARDS = 64
MOST_FREQUENT = 50_000
BLANK = b" \t\n\x0b\x0c\r"
HASHES = "doc_id long, high long, low long"


def line_hashes(text: bytes, min_chars: int) -> list[bytes | None]:
    """A 16-byte hash of each line's key, None for keys under ``min_chars``."""
    keys = (line.strip(BLANK).lower() for line in text.split(b"\n"))
    # A code point takes at most four bytes, so most lines need no decoding.
    return [xxhash.xxh3_128_digest(k) if len(k) >= 4 * min_chars or len(k.decode("utf-8", "replace")) >= min_chars
            else None for k in keys]


def _hash_rows(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, high, low) of every distinct line key of a document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({h for h in line_hashes(t, min_chars) if h}) for t in raw_texts(batch)]
            pairs = np.frombuffer(b"".join(h for hashes in found for h in hashes), np.int64).reshape(-1, 2)
            owner = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), [len(h) for h in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(owner, pa.int64()), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["doc_id", "high", "low"])

    return (docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, HASHES))


def _columns(table: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [table.column(c).to_numpy().view(np.uint64) for c in ("high", "low")]


def _build_shard(key: tuple, table: pa.Table) -> pa.Table:
    index = LineIndex(*_columns(table), table.column("holders").to_numpy(), table.column("first").to_numpy())
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()), "index": pa.array([index.to_bytes()], pa.binary())})


def _probe_shard(key: tuple, lines: pa.Table, shard: pa.Table) -> pa.Table:
    """Lines to drop among those of one shard. Lines under a negative number were
    looked up before and are all to go. A shard without an index has no repeated
    lines."""
    if key[0].as_py() >= 0:
        lines = lines.slice(0, 0) if shard.num_rows == 0 else lines.filter(pa.array(
            LineIndex.from_bytes(shard.column("index")[0].as_py()).drops(
                *_columns(lines), lines.column("doc_id").to_numpy())))
    return lines.select(["doc_id", "high"])


def repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """(doc_id, highs): for each document that must lose lines, the first halves
    of their hashes."""
    ship_package(docs.sparkSession)
    hashes = cut(_hash_rows(docs, min_chars))
    total = hashes.count()
    shards = max(LEAST_SHARDS, total // SHARD_LINES)
    shard = F.pmod(F.col("high"), F.lit(shards))
    # Distinct documents are told by their smallest and largest id.
    repeated = cut(hashes.groupBy("high", "low")
                   .agg(F.count("*").alias("holders"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .where("first < last").drop("last"))
    # No more than total / limit lines can be in over limit documents.
    limit = max(SHARD_LINES // 16, total // MOST_FREQUENT)
    frequent = repeated.where(F.col("holders") > limit).toPandas()
    known = LineIndex(frequent["high"].to_numpy(np.int64).view(np.uint64), frequent["low"].to_numpy(np.int64)
                      .view(np.uint64), frequent["holders"].to_numpy(), frequent["first"].to_numpy()).to_bytes()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LineIndex.from_bytes(known)
        for batch in batches:
            high, low = _columns(batch)
            doc_id = batch.column("doc_id").to_numpy()
            away = (high.view(np.int64) % shards)
            # Frequent lines are settled here: those to drop skip the shards,
            # spread by document, and those to keep go no further.
            common = index.find(high, low) >= 0
            gone = index.drops(high, low, doc_id)
            away = np.where(gone, -1 - doc_id % shards, away)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(away)], ["doc_id", "high", "low", "shard"]).filter(pa.array(gone | ~common))

    kept = repeated.where(F.col("holders") <= limit).withColumn("shard", shard)
    # A shard with more lookups of repeated lines than shards have lines on average is
    # looked up by several tasks, each with a copy of its index and some documents.
    crowded = cut(kept.groupBy("shard").agg((1 + F.floor(F.sum("holders") / max(1, total // shards))).alias("parts")).where("parts > 1"))
    crowded = broadcast_if_small(crowded, "shard")
    index = (kept.groupBy("shard").applyInArrow(_build_shard, "shard long, index binary").join(crowded, "shard", "left")
             .select("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("part"), "index"))
    probes = (hashes.mapInArrow(spread, HASHES + ", shard long").join(crowded, "shard", "left")
              .withColumn("part", F.coalesce(F.pmod("doc_id", "parts"), F.lit(0))).drop("parts"))
    dropped = (probes.groupBy("shard", "part").cogroup(index.groupBy("shard", "part"))
               .applyInArrow(_probe_shard, "doc_id long, high long"))
    return dropped.groupBy("doc_id").agg(F.collect_set("high").alias("highs"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and the columns
    ``_llm_lines`` (lines before) and ``_llm_dropped`` (lines removed).

    A line whose key has at least ``min_chars`` characters and occurs in two or
    more documents stays only in the document with the smallest doc_id; there,
    all its repeats stay. NULL and empty texts have one empty line and come back
    as an empty text. Rows that repeat a doc_id count as one document. Rows
    without an id keep all lines and do not count as holders.
    """
    dropped = repeated_lines(docs, min_chars).select(F.col("doc_id").alias("_llm_doc_id"),
                                                     F.col("highs").alias("_llm_highs"))
    names = docs.columns

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, highs in zip(raw_texts(batch), batch.column("_llm_highs").to_pylist()):
                lines = kept = text.split(b"\n")
                if highs:
                    gone = {h.to_bytes(8, "little", signed=True) for h in highs}
                    kept = [line for line, key in zip(lines, line_hashes(text, min_chars))
                            if key is None or key[:8] not in gone]
                texts.append(b"\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            columns = [pa.array(texts, pa.binary()).cast(pa.string()) if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                [*names, "_llm_lines", "_llm_dropped"])

    schema = docs.select("*", F.lit(0).cast("long").alias("_llm_lines"), F.lit(0).cast("long").alias("_llm_dropped")).schema
    return (docs.join(dropped, docs["doc_id"] == F.col("_llm_doc_id"), "left").drop("_llm_doc_id")
            .mapInArrow(rebuild, schema))


def line_dedup_query(spark: SparkSession, base: str) -> DataFrame:
    """Lines before and after line removal over all documents, with a digest of
    what is kept."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", F.col("_llm_lines").alias("n_lines"), F.col("_llm_dropped").alias("n_dropped"),
        sha256(F.col("text")).alias("kept_sha256"))
