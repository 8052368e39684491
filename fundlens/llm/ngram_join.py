"""Documents that share most of their word shingles, by exact Jaccard similarity.

Each text becomes the set of its distinct shingles, held as sorted 64-bit hashes.
Sets are compared in size-banded tiles: two sets can only be similar enough if
the smaller is not much smaller than the larger, so a set takes part in the tiles
of its own band of sizes and of the next one up. Within a band, MinHash keys tell
which sets to put in one tile. With 24 keys of three minima each, two sets at the
least similarity share no tile with a probability near 1e-10.

In a tile, a hashed bitmap stands for each set: a bit is set if an odd number of
shingles fall on it. The bits in which two bitmaps differ are no more than the
shingles in which the sets differ, which bounds their overlap from above. Pairs
within that bound form candidate groups. Only members of such groups are fetched
once more, with their hashes, and compared by exact intersection.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import broadcast_if_small, cut, raw_texts
from fundlens.operators.graph import connected_groups
from fundlens.session import read_table, ship_package

KEYS, MINIMA = 24, 3
TILE_SETS = 2048  # a tile holds two blocks of about this many sets at most
TILE_SHINGLES = 1 << 21
_MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(7)
_FLIPS = _random.integers(0, 1 << 63, (KEYS * MINIMA, 1), np.uint64)
_FACTORS = _random.integers(0, 1 << 63, (KEYS * MINIMA, 1), np.uint64) | np.uint64(1)


def _scatter(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: bytes, shingle_words: int = 4) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles. A text with fewer words is one
    shingle; one without words has none."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    width = min(shingle_words, len(words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    found = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        found = found * _MIX + hashes[i:len(words) - width + 1 + i]
    return np.unique(_scatter(found))


def tile_keys(shingles: np.ndarray) -> np.ndarray:
    """The MinHash keys of a set, each made of three minima."""
    least = np.full(KEYS * MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        np.minimum(least, ((shingles[start:start + 4096] ^ _FLIPS) * _FACTORS).min(axis=1), out=least)
    keys = np.arange(KEYS, dtype=np.uint64)
    for part in least.reshape(KEYS, MINIMA).T:
        keys = _scatter(keys * _MIX + part)
    return keys


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Parity bitmap of a set, as words of 64 bits: at least a bit for each shingle."""
    width = 1 << max(6, int(len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.uint64)


def _folded(bits: np.ndarray, words: int) -> np.ndarray:
    while len(bits) > words:
        bits = bits[:len(bits) // 2] ^ bits[len(bits) // 2:]
    return bits


def spanning_links(sizes: np.ndarray, bitmaps: list[np.ndarray], percent: int,
                   sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a tile, directly or through others.

    ``sizes`` ascend. Sets in one group already are not compared again. Without
    ``sets``, pairs count as similar if the bitmaps don't rule it out.
    """
    words = min(map(len, bitmaps))
    bits = np.stack([_folded(b, words) for b in bitmaps])
    last = np.searchsorted(sizes, sizes * 100 // percent, "right")
    group, links = np.arange(len(sizes)), []
    for i in range(len(sizes) - 1):
        others = np.arange(i + 1, last[i])
        others = others[group[others] != group[i]]
        apart = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
        for j in others[(100 + percent) * apart <= (100 - percent) * (sizes[i] + sizes[others])].tolist():
            if group[i] == group[j]:
                continue
            if sets is not None:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared < percent * (sizes[i] + sizes[j] - shared):
                    continue
            links.append((i, j))
            group[group == group[j]] = group[i]
    return links


def _text_marks(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(doc_id, node, size, band, bits, keys) of every text. ``node`` names its set,
    and is NULL if that is empty."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, bits, keys = [], [], [], []
            for text in raw_texts(batch):
                shingles = shingle_set(text, shingle_words)
                n = len(shingles)
                # The smallest sets that differ and are similar enough have n and n + 1 shingles.
                compared = (100 - percent) * (2 * n + 1) >= 100 + percent
                nodes.append(_name(shingles) if n else None)
                sizes.append(n)
                bits.append(bitmap(shingles).tobytes() if compared else None)
                keys.append(tile_keys(shingles).view(np.int64) if compared else None)
            bands = [int(math.log(max(n, 1)) / math.log(100 / percent)) for n in sizes]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(bands, pa.int32()), pa.array(bits, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "node", "size", "band", "bits", "keys"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        mark, "doc_id long, node long, size long, band int, bits binary, keys array<long>")


def _name(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh64_intdigest(shingles.tobytes())).view(np.int64))


def _sets_of(texts: DataFrame, shingle_words: int) -> DataFrame:
    """``texts`` with the column ``shingles`` instead of ``text``, where the text's
    set is the one that ``node`` names."""
    names = [c for c in texts.columns if c != "text"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text, shingle_words) for text in raw_texts(batch)]
            right = [len(s) > 0 and _name(s) == node for s, node in zip(found, batch.column("node").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                [*names, "shingles"]).filter(pa.array(right, pa.bool_()))

    return texts.mapInArrow(compute, texts.drop("text").withColumn("shingles", F.lit(None).cast("array<long>")).schema)


def _tile_links(members: DataFrame, tile: list[str], blocks: Column, content: str, percent: int) -> DataFrame:
    """Spanning links (a, b) within each tile of ``members`` (node, size, content).
    A large tile is dealt into ``blocks`` blocks, and each pair of blocks compared
    in a task of its own."""
    exact = content == "shingles"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("members")
            ends = rows.offsets.to_numpy()
            sizes, nodes, content = rows.flatten().flatten()
            sizes, nodes = sizes.to_numpy(), nodes.to_numpy()
            a, b = [], []
            for start, end in zip(ends - ends[0], ends[1:] - ends[0]):
                held = content.slice(start, end - start)
                if exact:
                    sets = [s.values.to_numpy().view(np.uint64) for s in held]
                    bits = list(map(bitmap, sets))
                else:
                    sets, bits = None, [np.frombuffer(s, np.uint64) for s in held.to_pylist()]
                for i, j in spanning_links(sizes[start:end], bits, percent, sets):
                    a.append(nodes[start + i])
                    b.append(nodes[start + j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    mine = F.pmod(F.xxhash64("node"), F.col("_blocks"))
    dealt = (members.withColumn("_blocks", blocks).withColumn("_mine", mine)
             .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_other")))
    return (dealt.groupBy(*tile, F.least("_mine", "_other").alias("_row"), F.greatest("_mine", "_other").alias("_column"))
            .agg(F.sort_array(F.collect_list(F.struct("size", "node", content))).alias("members"))
            .where(F.size("members") > 1).select("members")
            .mapInArrow(compare, "a long, b long").distinct())


def _candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(node, label) of the sets that the bitmaps leave similar to another."""
    keyed = (sets.select("node", "band", F.explode("keys").alias("key"))
             .select("node", "key", "band", F.explode(F.array(F.lit(0), F.lit(1))).alias("up"))
             .select("node", F.xxhash64("key", F.col("band") + F.col("up")).alias("tile"), "up"))
    shared = (keyed.groupBy("tile").agg(F.count("*").alias("held"), F.min("up").alias("up"))
              .where("held > 1 and up = 0").drop("up"))
    members = keyed.drop("up").join(shared, "tile").join(sets.select("node", "size", "bits"), "node")
    links = cut(_tile_links(members, ["tile"], F.ceil(F.col("held") / TILE_SETS), "bits", percent))
    ends = links.select(F.explode(F.array("a", "b")).alias("node"))
    return connected_groups(ends, links)


def similar_sets(docs: DataFrame, marks: DataFrame, shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """Links (a, b) that connect all sets of at least ``percent`` similarity."""
    sets = cut(marks.where("keys is not null and doc_id is not null").dropDuplicates(["node"]))
    groups = cut(_candidate_groups(sets, percent).join(sets.select("node", "doc_id", "size"), "node"))
    loads = groups.groupBy("label").agg(F.count("*").alias("held"), F.sum("size").alias("load"))
    wanted = groups.join(loads, "label").withColumnRenamed("doc_id", "_llm_doc_id")
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .join(broadcast_if_small(wanted, "label"), F.col("doc_id") == F.col("_llm_doc_id")).drop("_llm_doc_id"))
    members = _sets_of(texts, shingle_words).dropDuplicates(["node"])
    blocks = F.greatest(F.ceil(F.col("held") / TILE_SETS), F.ceil(F.col("load") / TILE_SHINGLES))
    return _tile_links(members, ["label"], blocks, "shingles", percent)


def ngram_groups(docs: DataFrame, shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked if their distinct shingles have a Jaccard similarity
    of at least ``percent`` hundredths. ``component_id`` is the smallest doc_id
    reachable over links, the document itself included. Texts are lower-cased (A-Z)
    and split at ASCII white space; shorter texts are one shingle. NULL texts and
    texts without words have no shingles and are linked with nothing. Repeated rows
    each get a row. Rows without an id link nothing but equal sets, and take the
    group's smallest id if there is one.
    """
    ship_package(docs.sparkSession)
    marks = cut(_text_marks(docs, shingle_words, percent))
    firsts = marks.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"))
    labelled = cut(connected_groups(firsts, similar_sets(docs, marks, shingle_words, percent)).join(firsts, "node"))
    ids = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = labelled.join(ids, "label").select("node", "component_id")
    return (marks.select("doc_id", "node", F.col("size").alias("n_shingles")).join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))


def ngram_groups_query(spark: SparkSession, base: str) -> DataFrame:
    """Groups of all documents by four-word shingles, 85% similar or more."""
    return ngram_groups(read_table(spark, base, "documents"))
