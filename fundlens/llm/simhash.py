"""Near-duplicate documents by SimHash.

Each document gets a 64-bit fingerprint of its word shingles. Documents whose
fingerprints differ in at most a few bits are linked, and linked documents form
a group.

Candidate search is exact. A fingerprint is cut into eight blocks of eight bits.
Two fingerprints within distance d differ in at most d blocks, so they agree on
the rest for at least one choice of d blocks to ignore. Each choice yields one
bucket key. With d = 2 a bucket fixes 48 bits, which leaves at most 65,536
distinct fingerprints however many documents there are, so a bucket always fits
in one task. Inside a bucket, distances are computed on vertical bit planes, 64
fingerprints to a machine word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import cut, raw_texts
from fundlens.operators.graph import connected_groups
from fundlens.session import read_table, ship_package

BLOCK_BITS = 8
SEED = 42
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
ONE = np.uint64(1)
ENTRIES = 1 << 18


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Fingerprint of one text: bit i is set if it is set in over half of the
    hashes of the text's shingles. Shorter texts are one shingle; a text
    without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.count_nonzero(np.unpackbits(part, axis=1, bitorder="little"), axis=0)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, name: str, shingle_words: int = 3) -> DataFrame:
    """``docs`` with each text's fingerprint as a signed long in the column ``name``."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t, shingle_words) for t in raw_texts(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.view(np.int64))], [*batch.schema.names, name])

    ship_package(docs.sparkSession)
    return docs.mapInArrow(compute, docs.select("*", F.lit(0).cast("long").alias(name)).schema)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint as a signed long."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return with_fingerprints(texts, "fingerprint", shingle_words).select("doc_id", "fingerprint")


def close_pairs(values: np.ndarray, ends: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs i < j of fingerprints in one bucket within ``radius`` bits.

    ``values`` are the fingerprints, bucket after bucket; ``ends[i]`` is where
    the bucket of fingerprint i ends. Bit b of 64 fingerprints is one word of
    plane b. A query is compared with a word of 64 lanes at a time: the XOR of
    its bit with the plane adds 0 or 1 to 64 counters held as carry-save bits.
    Counters start so that the top carry means "beyond the radius", and a word
    whose lanes are all beyond it is abandoned.
    """
    n = len(values)
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)

    row = np.arange(n)
    first_word = (row + 1) // 64
    n_words = np.where(ends > row + 1, (ends - 1) // 64 - first_word + 1, 0)
    before = np.concatenate([[0], np.cumsum(n_words)])
    left, right, start = [], [], 0
    while start < n:
        stop = max(start + 1, int(np.searchsorted(before, before[start] + ENTRIES, "right")) - 1)
        counts = n_words[start:stop]
        query = np.repeat(row[start:stop], counts)
        word = np.arange(len(query)) - np.repeat(before[start:stop] - before[start], counts) + first_word[query]
        start = stop
        low = np.clip(query + 1 - 64 * word, 0, 63).astype(np.uint64)
        high = np.clip(64 - (ends[query] - 64 * word), 0, 63).astype(np.uint64)
        beyond = ~((ALL << low) & (ALL >> high))
        width = radius.bit_length()
        offset = (1 << width) - 1 - radius
        counter = [np.full(len(query), ALL if offset >> k & 1 else 0, np.uint64) for k in range(width)]
        for b in range(64):
            carry = planes[b][word] ^ (np.uint64(0) - (values[query] >> np.uint64(b) & ONE))
            for k in range(width):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            beyond |= carry
            if b % 8 == 7:
                alive = beyond != ALL
                query, word, beyond = query[alive], word[alive], beyond[alive]
                counter = [c[alive] for c in counter]
        lanes = np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        entry, lane = np.nonzero(lanes)
        left.append(query[entry])
        right.append(64 * word[entry] + lane)
    return np.concatenate(left or [row]), np.concatenate(right or [row])


def spanning_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` nodes over the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance``
    bits of each other, directly or through others. Each bucket yields a
    spanning set of its links, so there are fewer links than bucket members."""
    blocks = range(64 // BLOCK_BITS)
    masks = []
    for ignored in combinations(blocks, max_distance):
        mask = sum(0xFF << BLOCK_BITS * k for k in blocks if k not in ignored)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            sizes = np.diff(members.offsets.to_numpy())
            values = members.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            ends = np.repeat(np.cumsum(sizes), sizes)
            root = spanning_roots(len(values), *close_pairs(values, ends, max_distance))
            linked = np.flatnonzero(root != np.arange(len(values)))
            signed = values.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed[linked]), pa.array(signed[root[linked]])], ["a", "b"])

    ship_package(prints.sparkSession)
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks]))
                          .alias("choice", "mask"))
    buckets = (keyed.groupBy("choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
               .agg(F.collect_list("fingerprint").alias("members"))
               .where(F.size("members") > 1))
    return buckets.select("members").mapInArrow(compare, "a long, b long").distinct()


def labelled_fingerprints(marks: DataFrame, max_distance: int = 2) -> DataFrame:
    """(fingerprint, first_id, label) of the distinct fingerprints in ``marks``: the
    smallest doc_id that has it, and a label shared by its near-duplicate group."""
    prints = cut(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    nodes = prints.select(F.col("fingerprint").alias("node"))
    labels = connected_groups(nodes, fingerprint_links(prints, max_distance))
    return prints.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id among all documents reachable over
    links of at most ``max_distance`` differing bits, the document itself
    included. Texts are lower-cased (A-Z) and split at ASCII white space. NULL
    and empty texts have fingerprint 0 and are linked like any other. Repeated
    rows each get a row. A group whose ids are all NULL has a NULL component_id.
    """
    marks = cut(fingerprints(docs, shingle_words))
    labelled = labelled_fingerprints(marks, max_distance)
    first = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    groups = labelled.join(first, "label").select("fingerprint", "component_id")
    return marks.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group: the one
    with the smallest doc_id, and of several such the one with the smallest
    fingerprint. Different texts under one doc_id are in different groups and all
    stay. Rows without an id cannot be named as anyone's copy and all stay."""
    labelled = labelled_fingerprints(cut(fingerprints(docs, shingle_words)), max_distance)
    kept = (labelled.where(F.col("first_id").isNotNull())
            .groupBy("label").agg(F.min(F.struct("first_id", "fingerprint")).alias("kept"))
            .select(F.col("kept.first_id").alias("doc_id"), F.col("kept.fingerprint").alias("_llm_fingerprint")))
    key = ["doc_id", "_llm_fingerprint"]
    return (with_fingerprints(docs, "_llm_fingerprint", shingle_words).join(kept, key, "left_semi")
            .dropDuplicates(key).select(docs.columns)
            .unionByName(docs.where(F.col("doc_id").isNull())))


def simhash_groups_query(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two bits."""
    return simhash_groups(read_table(spark, base, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
