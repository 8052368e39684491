"""Language identification with bit-sliced Bloom filters.

Each language has a Bloom filter of the four-letter sequences that are common in
it. The filters share their hash functions and are stored side by side: one
position holds one bit per language. Looking up a sequence thus takes three
reads, whose AND is a bitmask of all languages that contain it. A text's language
is the one whose bit is set most often, after the hits that a filter of its
fullness gives by chance are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import crc_part
from fundlens.session import read_table, ship_package

LETTERS = 4
POSITION_BITS = 21
PROBES = 3
SAMPLE_ROWS = 12_000
#: A sequence belongs to a language if this part of its documents has it.
LEAST_SHARE = 0.1
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, the code point if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint64)


def sequences(text: str) -> np.ndarray:
    """Hashes of all runs of four characters, any run of other characters than
    letters counting as one gap. Empty if the text has no letter."""
    codes = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    if not codes.any():
        return np.zeros(0, np.uint64)
    codes = np.concatenate([[0], codes, [0] * LETTERS]).astype(np.uint64)
    gap = codes == 0
    codes = np.concatenate([codes[:1], codes[1:][~(gap[1:] & gap[:-1])], np.zeros(LETTERS - 2, np.uint64)])
    found = np.zeros(len(codes) - LETTERS + 1, np.uint64)
    for i in range(LETTERS):
        found = (found ^ codes[i:i + len(found)]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found


class LanguageFilters:
    """One Bloom filter per language, sliced by position."""

    def __init__(self, languages: list[str], members: list[np.ndarray]):
        self.languages = languages
        self.slices = np.zeros((1 << POSITION_BITS, max(1, -(-len(languages) // 8))), np.uint8)
        for k, found in enumerate(members):
            for at in self._positions(found):
                self.slices[at, k // 8] |= np.uint8(1 << k % 8)
        fill = np.array([np.count_nonzero(self.slices[:, k // 8] >> k % 8 & 1) for k in range(len(languages))])
        self.chance = (fill / (1 << POSITION_BITS)) ** PROBES

    @staticmethod
    def _positions(found: np.ndarray) -> list[np.ndarray]:
        mask = np.uint64((1 << POSITION_BITS) - 1)
        return [(found >> np.uint64(POSITION_BITS * i) & mask).astype(np.int64) for i in range(PROBES)]

    def containing(self, found: np.ndarray) -> np.ndarray:
        """A bitmask per sequence of the languages that contain it."""
        first, *others = (self.slices[at] for at in self._positions(found))
        for other in others:
            first = first & other
        return first

    def identify(self, text: str) -> tuple[str, float]:
        """The language of a text and its share of all languages' hits."""
        found = sequences(text)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        hits = np.zeros(len(self.languages))
        for start in range(0, len(found), 1 << 18):
            masks = np.unpackbits(self.containing(found[start:start + (1 << 18)]), axis=1, bitorder="little")
            hits += np.count_nonzero(masks, axis=0)[:len(hits)]
        real = np.maximum((hits / len(found) - self.chance) / (1 - self.chance), 0)
        best = int(real.argmax())
        return self.languages[best], float(real[best] / real.sum()) if real.any() else 0.0


def train(docs: DataFrame, usable: Column, sample_rows: int = SAMPLE_ROWS) -> LanguageFilters:
    """Filters of the languages in the column ``lang`` of the documents that
    ``usable`` admits.

    At most about ``sample_rows`` documents are read, picked by a hash of doc_id.
    Documents without text, id or language are ignored.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).where(usable)
    every = max(1.0, labelled.count() / sample_rows)
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 / every)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            rows = [np.unique(sequences(t or "")) for t in batch.column("text").to_pylist()]
            for lang in sorted(set(langs)):
                mine = [r for r, other in zip(rows, langs) if other == lang]
                found, counts = np.unique(np.concatenate(mine), return_counts=True)
                # Sequence 0 does not occur; its row counts the documents.
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * (len(found) + 1)), pa.array(np.append(found.view(np.int64), 0)),
                     pa.array(np.append(counts, len(mine)))], ["lang", "sequence", "docs"])

    ship_package(docs.sparkSession)
    counts = (picked.select("lang", "text").mapInArrow(collect, "lang string, sequence long, docs long")
              .groupBy("lang", "sequence").agg(F.sum("docs").alias("docs")))
    sizes = {r["lang"]: r["docs"] for r in counts.where("sequence = 0").collect()}
    languages = sorted(sizes)
    least = F.create_map(*[F.lit(x) for lang in languages for x in (lang, float(LEAST_SHARE * sizes[lang]))]) \
        if languages else None
    common = (counts.where((F.col("sequence") != 0) & (F.col("docs") >= least[F.col("lang")]))
              .select("lang", "sequence").toPandas() if languages else None)
    return LanguageFilters(languages, [common.loc[common["lang"] == lang, "sequence"].to_numpy(np.int64).view(np.uint64)
                                       for lang in languages])


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """(doc_id, lang_pred, score) for every row. A text that is NULL or has no
    letter gets ``und`` and a score of 0."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.identify(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    ship_package(docs.sparkSession)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))


def language_query(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document. A quarter of them, by a checksum of their
    id, is held out: its languages are never used for training."""
    docs = read_table(spark, base, "documents")
    held_out = crc_part("doc_id", 4) == 2
    return identify_languages(docs, train(docs, ~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
