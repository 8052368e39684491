"""Nearest neighbours by cosine as a block matrix join.

Vectors are rounded to 8-bit integers, whose product gives every cosine with a known
error bound. Queries and candidates are cut into blocks, and each pair of blocks is one
tile, compared in one task from the small form alone. Pairs that could still be among
the nearest under that bound are computed again from the original vectors in double
precision, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.common import cut
from fundlens.session import read_table, ship_package

BLOCK_ROWS = 1 << 16
LEAST_BLOCKS = 16
STRIP_CELLS = 1 << 23
SMALL = "vec_id long, dims int, same long, small binary, scale double, error double"
POSSIBLE = "query_id long, vec_id long, least double, most double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles, dims) of the vectors that have a direction.

    Left out are NULL ids, NULL, empty and zero vectors, and vectors with NULL or
    non-finite components. An id stands for one vector: of rows that repeat it,
    the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
            .withColumn("dims", F.size("embedding")))


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit numbers times a scale, and the length of the error."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1) + 1e-7


def small_vectors(vectors: DataFrame) -> DataFrame:
    """The 8-bit form of usable vectors, an eighth of their size, with its scale and
    error. ``same`` is a hash that equal vectors share."""
    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            flat = batch.column("embedding").flatten().to_numpy()
            starts = np.cumsum(dims) - dims
            small, scale, error = [None] * len(dims), np.zeros(len(dims)), np.zeros(len(dims))
            for d in np.unique(dims):
                rows = np.flatnonzero(dims == d)
                ints, scale[rows], error[rows] = _rounded(flat[starts[rows][:, None] + np.arange(d)])
                for row, values in zip(rows, ints):
                    small[row] = values.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("dims"), batch.column("same"), pa.array(small, pa.binary()),
                 pa.array(scale), pa.array(error)], ["vec_id", "dims", "same", "small", "scale", "error"])

    return vectors.select("vec_id", "dims", F.xxhash64("embedding").alias("same"), "embedding").mapInArrow(rounded, SMALL)


def _columns(table: pa.Table) -> tuple[np.ndarray, ...]:
    small = np.frombuffer(b"".join(table.column("small").to_pylist()), np.int8).reshape(table.num_rows, -1)
    return (*(table.column(c).to_numpy() for c in ("vec_id", "same", "scale", "error")), small)


def possible_in_tile(asked: pa.Table, offered: pa.Table, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(query ids, candidate ids, least cosines, most cosines) of all pairs of a tile
    that may be among the k nearest of their query, in strips of queries."""
    query_ids, _, q_scale, q_error, queries = _columns(asked)
    ids, same, scale, error, small = _columns(offered)
    # Equal vectors tie, and smaller ids win ties, so k + 1 copies of a vector
    # are enough even if one of them is the query itself.
    order = np.lexsort((ids, same))
    runs = same[order]
    kept = order[np.arange(len(ids)) - np.searchsorted(runs, runs) <= k]
    kept = kept[np.argsort(ids[kept])]
    ids, scale, error = ids[kept], scale[kept], error[kept]
    # Products of 8-bit numbers add up exactly in floats while they stay below 2**24.
    exact = np.float32 if 127 * 127 * small.shape[1] < 1 << 24 else np.float64
    right = small[kept].T.astype(exact)
    strip = max(1, STRIP_CELLS // len(ids))
    for start in range(0, len(query_ids), strip):
        part = slice(start, start + strip)
        near = (queries[part].astype(exact) @ right) * scale * q_scale[part, None]
        own = np.searchsorted(ids, query_ids[part])
        mine = np.flatnonzero((own < len(ids)) & (ids[np.minimum(own, len(ids) - 1)] == query_ids[part]))
        near[mine, own[mine]] = -np.inf
        bound = (1 + q_error[part, None]) * error + q_error[part, None]
        if len(ids) > k:
            floor = np.partition(near - bound, len(ids) - k, axis=1)[:, len(ids) - k]
        else:
            floor = np.full(len(near), -np.inf)
        row, column = np.nonzero((near + bound >= floor[:, None]) & (near > -np.inf))
        value, width = near[row, column], bound[row, column]
        yield query_ids[part][row], ids[column], value - width, value + width


def _exact_cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cosines in double precision. Vectors are first divided by their largest
    component, so that squares of very large or small ones stay finite."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (batch.column(c).flatten().to_numpy() for c in ("asked", "offered"))
        dims = batch.column("dims").to_numpy()
        starts = np.cumsum(dims) - dims
        a, b = (v / np.repeat(np.maximum.reduceat(np.abs(v), starts), dims) for v in (a, b))
        dot, aa, bb = (np.add.reduceat(p, starts) for p in (a * b, a * a, b * b))
        yield pa.RecordBatch.from_arrays([batch.column("query_id"), batch.column("vec_id"), pa.array(dot / (np.sqrt(aa) * np.sqrt(bb)))],
                                         ["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` candidates of ``vectors`` with the
    largest cosine to each of ``queries``, nearest first, ties to the smaller id.

    Both inputs have the columns of ``usable_vectors``. A candidate with the id of
    the query is the query itself and is left out. Vectors are compared with those
    of the same length. With fewer than ``k`` candidates, all are returned.
    """
    ship_package(vectors.sparkSession)
    vectors, queries = cut(vectors), cut(queries)
    sides = max(LEAST_BLOCKS, ceil(vectors.count() / BLOCK_ROWS)), ceil(queries.count() / BLOCK_ROWS) or 1

    def tiles(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (small_vectors(side).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))
                .groupBy("dims", "row_block", "column_block"))

    def compare(asked: pa.Table, offered: pa.Table) -> pa.Table:
        found = list(possible_in_tile(asked, offered, k)) if asked.num_rows and offered.num_rows else []
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0)] * 4
        return pa.table({name: pa.array(c, kind) for name, c, kind in zip(
            ("query_id", "vec_id", "least", "most"), columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))})

    possible = cut(tiles(queries, "row_block", sides[1], "column_block", sides[0])
                   .cogroup(tiles(vectors, "column_block", sides[0], "row_block", sides[1]))
                   .applyInArrow(compare, POSSIBLE))
    # A pair stays if it may reach the k-th best cosine that is certain over all tiles.
    by_least = Window.partitionBy("query_id").orderBy(F.desc("least"))
    floor = (possible.withColumn("place", F.row_number().over(by_least)).where(F.col("place") <= k)
             .groupBy("query_id").agg(F.when(F.count("*") == k, F.min("least")).alias("floor")))
    surviving = possible.join(floor, "query_id").where("floor is null or most >= floor").select("query_id", "vec_id")
    best = (surviving.join(queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("asked"), "dims"), "query_id")
            .join(vectors.select("vec_id", F.col("embedding").alias("offered")), "vec_id")
            .select("query_id", "vec_id", "dims", "asked", "offered")
            .mapInArrow(_exact_cosines, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_query(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth, searched in all embeddings."""
    vectors = usable_vectors(read_table(spark, base, "embeddings"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
