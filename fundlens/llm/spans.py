"""Removal of passages that repeat across or within documents.

A text is cut into sentences, and every run of several consecutive sentences is
hashed. Runs that occur more than once anywhere in the corpus are repeated spans.
The first occurrence, by doc_id and position, stays; sentences covered by any
other occurrence go.

Long sentences are cut further at words chosen by their content, so that a passage
is cut at the same words wherever it stands. Any 50 consecutive words hold a whole
run whose cuts depend on these words alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import cut, raw_texts, sha256, small_parts
from fundlens.session import read_table, ship_package

RUN_SENTENCES = 3
RUN_WORDS = 20
#: A sentence ends at closing punctuation or a line break. Where so many words have
#: no such end, it also ends after the one of them that ranks lowest.
SENTENCE_WORDS = 10
BLANK, BREAK, CLOSING = 1, 3, 4
_KINDS = bytes(BREAK if c == 10 else BLANK if bytes([c]).isspace() else CLOSING if c in b".!?" else 0 for c in range(256))
#: Odd, so that its powers can be divided out again modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def sentences(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(byte offset, word number) of each sentence's start, and of the text's end.
    White space belongs to the sentence before it, at the start to the first one."""
    padded = np.frombuffer((b" %b " % text).translate(_KINDS), np.uint8)
    blank = (padded & BLANK).view(bool)
    kind, edges = padded[1:-1], np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.unique([0, len(text)]), np.zeros(1 + bool(text), np.int64)
    final = kind[ends - 1] == CLOSING
    broken = np.searchsorted(ends, np.flatnonzero(kind == BREAK), "right") - 1
    final[broken[broken >= 0]] = True
    final[-1] = True
    first = np.append(0, np.flatnonzero(final | _lowest(np.where(final, 0, _ranks(text, starts, ends)))) + 1)
    return np.concatenate([[0], starts[first[1:-1]], [len(text)]]), first


def _ranks(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number over 0 for each word, mixed from the length and some letters of the
    word and of the one before it. Case does not matter."""
    letters = np.frombuffer(text.lower(), np.uint8)
    mixed = (ends - starts).astype(np.uint64)
    for at in (starts, np.minimum(starts + 1, ends - 1), (starts + ends) // 2, ends - 1):
        mixed = (mixed ^ letters[at]) * np.uint64(BASE)
    mixed[1:] += mixed[:-1] >> np.uint64(7)
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(BASE) >> np.uint64(1) | np.uint64(1)


def _lowest(ranks: np.ndarray) -> np.ndarray:
    """Whether each word ranks lowest in some stretch of SENTENCE_WORDS words."""
    if len(ranks) < SENTENCE_WORDS:
        return np.zeros(len(ranks), bool)
    least = _over_stretches(np.minimum, ranks)
    edge = np.zeros(SENTENCE_WORDS - 1, ranks.dtype)
    return (ranks > 0) & (_over_stretches(np.maximum, np.concatenate([edge, least, edge])) == ranks)


def _over_stretches(choose: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The least or greatest of every SENTENCE_WORDS neighbouring values."""
    width = 1
    while width < SENTENCE_WORDS:
        step = min(width, SENTENCE_WORDS - width)
        values = choose(values[:-step], values[step:])
        width += step
    return values


def runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first sentence, number of sentences) of each run, in order of the text.
    A run has at least RUN_SENTENCES sentences and RUN_WORDS words. The shortest run
    from each sentence on is taken, and the shortest up to each sentence at which none
    of these ends, so that runs cover a repeated passage up to its last sentence.

    A run's hash is the sum of its words' hashes, each times a power of BASE by
    its place in the run. Sums over the text up to each word give all of them.
    """
    first = sentences(text)[1]
    start = np.arange(len(first) - 1)
    end = np.maximum(start + RUN_SENTENCES, np.searchsorted(first, first[:-1] + RUN_WORDS))
    start, end = start[end < len(first)], end[end < len(first)]
    other = np.setdiff1d(np.arange(len(first)), end)
    before = np.minimum(other - RUN_SENTENCES, np.searchsorted(first, first[other] - RUN_WORDS, "right") - 1)
    start, end = np.append(start, before[before >= 0]), np.append(end, other[before >= 0])
    order = np.argsort(start, kind="stable")
    start, end = start[order], end[order]
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    sums = np.append(np.uint64(0), np.cumsum(hashes * _powers(BASE, len(words)), dtype=np.uint64))
    a, b = first[start], first[end]
    found = (sums[b] - sums[a]) * _powers(pow(BASE, -1, 1 << 64), len(words))[a]
    return found.view(np.int64), start, end - start


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, from the zeroth on."""
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): for each document that must lose sentences, the first
    sentence of each repeated span times 2**32, plus twice its number of sentences,
    plus 1 if the text has the span further up.

    A span is repeated if a smaller doc_id holds it too, or if its own text has
    it further up.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in small_parts(batch)):
            found = [runs(t) for t in raw_texts(part)]
            again = [np.ones(len(h), bool) for h, _, _ in found]
            for mark, (h, _, _) in zip(again, found):
                mark[np.unique(h, return_index=True)[1]] = False
            ids = np.repeat(part.column("doc_id").to_numpy(), [len(h) for h, _, _ in found])
            columns = (ids, np.concatenate([start << 32 | n << 1 for _, start, n in found]) | np.concatenate(again),
                       np.concatenate([h for h, _, _ in found]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "place", "span"])

    ship_package(docs.sparkSession)
    spans = (docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .mapInArrow(run, "doc_id long, place long, span long"))
    repeated = cut(spans.groupBy("span")
                   .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("places"))
                   .where("places > 1").select("span", "first_id"))
    return (spans.join(repeated, "span").where("doc_id > first_id or place % 2 = 1")
            .groupBy("doc_id").agg(F.collect_set("place").alias("spans")))


def drop_repeated_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated spans removed from ``text``, and the columns
    ``_llm_sentences`` (sentences before) and ``_llm_dropped`` (those removed).

    Case and the kind of white space do not matter for a repeat. NULL and empty
    texts have no sentences and come back as an empty text. Rows that repeat a
    doc_id count as one document. Rows without an id are left as they are.
    """
    found = repeated_spans(docs).select(F.col("doc_id").alias("_llm_doc_id"), F.col("spans").alias("_llm_spans"))
    names = docs.columns

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, dropped = [], [], []
            for text, spans in zip(raw_texts(batch), batch.column("_llm_spans").to_pylist()):
                starts = sentences(text)[0].tolist()
                covered = np.zeros(len(starts) - 1, bool)
                for place in spans or ():
                    start = place >> 32
                    covered[start:start + (place % (1 << 32) >> 1)] = True
                texts.append(b"".join(text[starts[i]:starts[i + 1]] for i in np.flatnonzero(~covered)) if spans else text)
                totals.append(len(covered))
                dropped.append(int(covered.sum()))
            columns = [pa.array(texts, pa.binary()).cast(pa.string()) if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())],
                                             [*names, "_llm_sentences", "_llm_dropped"])

    none = F.lit(0).cast("long")
    schema = docs.select("*", none.alias("_llm_sentences"), none.alias("_llm_dropped")).schema
    return (docs.join(found, docs["doc_id"] == F.col("_llm_doc_id"), "left").drop("_llm_doc_id")
            .mapInArrow(rebuild, schema))


def span_dedup_query(spark: SparkSession, base: str) -> DataFrame:
    """Sentences before and after span removal over all documents, with a digest
    of what is kept."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return drop_repeated_spans(docs).select(
        "doc_id", F.col("_llm_sentences").alias("n_sentences"), F.col("_llm_dropped").alias("n_dropped"),
        F.char_length("text").cast("long").alias("kept_chars"), sha256(F.col("text")).alias("kept_sha256"))
