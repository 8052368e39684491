"""How the wording of sources differs within a language.

The word counts of a language form a matrix with a row for each source and a
column for each word, most of it zero. Columns are dealt into tiles. In a tile,
the matrix is divided into K x K quadrants, those into K x K quadrants of their
own, and so on. To compare sources, the tree is walked jointly for pairs of rows:
where both quadrants hold only zeros, every word costs the same, so their number
is multiplied by one price; other quadrants are opened, down to the smallest,
which are compared word by word.

All arithmetic is on whole numbers. The share of a word in a source is taken per
billion, with one added to each count: 1 + floor(1e9 * (count + 1) / (N + V)) for N
counted words in all and V different ones. The price of share p where q was
expected is floor((p - q)^2 / q).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.common import cut, raw_texts
from fundlens.session import read_table, ship_package

K = 4
TILE_CELLS = 1 << 19
PART = 1 << 14
TOP_TERMS = 200
#: Bytes that belong to a word: ASCII letters, lower-cased, and all beyond ASCII.
_WORD_BYTES = bytes(b | 0x20 if chr(b).isalpha() and b < 128 else b if b >= 128 else 0x20 for b in range(256))


def group_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, held): how often a group of documents uses a word, and
    in how many documents. A group without words has one row with a NULL term.
    Counts are summed over each batch of documents before they are shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses, holders = {}, {}
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), raw_texts(batch)):
                found = Counter(text.translate(_WORD_BYTES).split())
                uses.setdefault((lang, source), Counter()).update(found)
                holders.setdefault((lang, source), Counter()).update(found.keys())
            for (lang, source), counts in uses.items():
                terms, held = [None, *counts], holders[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                     pa.array(terms, pa.binary()).cast(pa.string()), pa.array([0, *counts.values()], pa.int64()),
                     pa.array([0, *map(held.__getitem__, counts)], pa.int64())],
                    ["lang", "source", "term", "n", "held"])

    ship_package(docs.sparkSession)
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return (texts.mapInArrow(count, "lang string, source string, term string, n long, held long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("held").alias("held")))


def _share(count: str, total: str, different: str) -> Column:
    return F.expr(f"1 + (1000000000BD * cast({count} + 1 as decimal(19, 0))) div cast({total} + {different} as decimal(19, 0))")


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / q)"""
    return (p - q) ** 2 // q


def tile_divergence(rows: np.ndarray, columns: np.ndarray, shares: np.ndarray, unseen: np.ndarray) -> np.ndarray:
    """Summed prices of a tile for each pair of sources (row: p, column: q).

    ``shares[i]`` is the share of word ``columns[i]`` in source ``rows[i]``;
    ``unseen`` holds each source's share of a word that it doesn't use. Every word
    is used by some source.
    """
    n, width = len(unseen), int(columns.max()) + 1
    depth = 1
    while K ** depth < max(n, width):
        depth += 1
    # Columns used by the same sources stand together, which leaves larger quadrants empty.
    order = np.lexsort((np.bincount(columns, rows, width), np.bincount(columns, minlength=width)))
    place = np.empty(width, np.int64)
    place[order] = np.arange(width)
    columns = place[columns]
    high, wide = -(-n // K) * K, -(-width // K) * K
    values = np.ones((high, wide), np.int64)  # what is beyond the matrix has no price
    values[:n, :width] = unseen[:, None]
    values[rows, columns] = shares
    leaves = values.reshape(high // K, K, wide // K, K)

    # used[level][i, j]: whether quadrant (i, j) of K^level sources and words holds a count.
    used = [np.zeros((n, width), bool)]
    used[0][rows, columns] = True
    for _ in range(depth):
        below = used[-1]
        grown = np.zeros((-(-below.shape[0] // K) * K, -(-below.shape[1] // K) * K), bool)
        grown[:below.shape[0], :below.shape[1]] = below
        used.append(grown.reshape(grown.shape[0] // K, K, grown.shape[1] // K, K).any(axis=(1, 3)))

    total = np.zeros((high // K, K, high // K, K), np.int64)
    blank_words = [np.zeros((u.shape[0],) * 2, np.int64) for u in used]
    step = np.stack(np.meshgrid(*[np.arange(K)] * 3, indexing="ij")).reshape(3, 1, -1)
    # Quadrant rows of p and of q, and quadrant columns, in parts of bounded size.
    ahead = [(depth, np.zeros((3, 1), np.int64))]
    while ahead:
        level, (left, right, across) = ahead.pop()
        blank = ~(used[level][left, across] | used[level][right, across])
        start = across[blank] * K ** level
        np.add.at(blank_words[level], (left[blank], right[blank]), np.minimum(K ** level, width - start))
        left, right, across = left[~blank], right[~blank], across[~blank]
        if level == 1:
            p, q = leaves[left, :, across], leaves[right, :, across]
            np.add.at(total, (left, slice(None), right), price(p[:, :, None], q[:, None]).sum(axis=3))
            continue
        below = (np.stack([left, right, across])[:, :, None] * K + step).reshape(3, -1)
        n_below, wide_below = used[level - 1].shape
        below = below[:, (below[0] < n_below) & (below[1] < n_below) & (below[2] < wide_below)]
        ahead += [(level - 1, part) for part in np.array_split(below, below.shape[1] // PART + 1, axis=1)]
    blank = sum(w.repeat(K ** level, 0)[:n].repeat(K ** level, 1)[:, :n] for level, w in enumerate(blank_words))
    return total.reshape(high, high)[:n, :n] + blank * price(unseen[:, None], unseen)


def _compare_tile(tile: pa.Table) -> pa.Table:
    unseen = tile.column("unseen")[0].values.to_numpy()
    columns = tile.column("term").combine_chunks().dictionary_encode()
    found = tile_divergence(tile.column("place").to_numpy() - 1, columns.indices.to_numpy().astype(np.int64),
                            tile.column("p").to_numpy(), unseen)
    left, right = np.divmod(np.arange(found.size), len(unseen))
    apart = left != right
    return pa.table({"lang": pa.array([tile.column("lang")[0].as_py()] * int(apart.sum()), pa.string()),
                     "place": left[apart] + 1, "other": right[apart] + 1, "value": found.ravel()[apart]})


def source_divergence(docs: DataFrame, least_documents: int = 3, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every language and source.

    Part ``pair`` prices each source against every other of its language, over all
    words found in at least ``least_documents`` documents of the language. Part
    ``term`` lists up to ``top_terms`` words that a source uses more than its
    language does. Ranks start at 1 for the largest value; ties go by the item's
    bytes. NULL texts, languages and sources count as empty texts, so a source with
    no words still has its pairs; where a language keeps no words, their value is 0.
    Repeated rows count as often as they occur.
    """
    counts = cut(group_terms(docs))
    by_lang = Window.partitionBy("lang")
    kept = (counts.where("term is not null").groupBy("lang", "term").agg(F.sum("held").alias("held"), F.sum("n").alias("lang_n"))
            .where(F.col("held") >= least_documents).drop("held"))
    used = cut(counts.drop("held").join(kept, ["lang", "term"]))
    sums = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    different = used.groupBy("lang").agg(F.count_distinct("term").alias("different"))
    groups = (counts.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(different, "lang", "left")
              .fillna(0, ["total", "different"])
              .withColumn("place", F.row_number().over(by_lang.orderBy("source")).cast("long"))
              .withColumn("lang_total", F.sum("total").over(by_lang)))
    groups = cut(groups.withColumn("unseen", F.when(F.col("different") > 0, _share("0L", "total", "different"))))
    shares = (used.join(groups.drop("unseen"), ["lang", "source"])
              .withColumn("p", _share("n", "total", "different")))

    q = _share("lang_n", "lang_total", "different")
    terms = (shares.withColumn("q", q).where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     F.expr("(p - q) * (p - q) div q").alias("value")))

    lists = groups.groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "unseen"))),
                                                   lambda x: x["unseen"]).alias("unseen"))
    tiles = F.ceil(F.col("different") * F.size("unseen") / TILE_CELLS)
    priced = (shares.select("lang", "term", "place", "p", "different").join(lists, "lang")
              .withColumn("tile", F.pmod(F.xxhash64("term"), tiles)).drop("different")
              .groupBy("lang", "tile").applyInArrow(_compare_tile, "lang string, place long, other long, value long")
              .groupBy("lang", "place", "other").agg(F.sum("value").alias("value")))
    here = groups.select("lang", "place", "source")
    there = groups.select("lang", F.col("place").alias("other"), F.col("source").alias("item"))
    pairs = (here.join(there, "lang").where("place != other").join(priced, ["lang", "place", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    def ranked(part: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return part.withColumn("rank", F.row_number().over(order))

    return ranked(pairs).unionByName(ranked(terms).where(F.col("rank") <= top_terms))


def source_divergence_query(spark: SparkSession, base: str) -> DataFrame:
    """How each source's words differ from those of others in its language."""
    return source_divergence(read_table(spark, base, "documents"))
