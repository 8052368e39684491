"""Toxicity scores from a sparse logistic regression over hashed word features.

Features are the single words, word pairs and pairs with one word between them
of a text, hashed to 20 bits. The model is trained online with FTRL-proximal:
every coordinate has its own learning rate, and an L1 penalty keeps the weights
of all features without lasting evidence at exactly zero. What is left is a few
thousand numbers, small enough to send along with every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import crc_part, raw_texts
from fundlens.session import read_table, ship_package

BITS = 20
BIAS = 0
SAMPLE_ROWS = 12_000
THRESHOLD = 0.7
MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())
_WORDS = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def features(text: bytes) -> np.ndarray:
    """Distinct feature numbers of one text; the bias comes first."""
    words = text.lower().translate(_WORDS).split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    single = hashes * MIX[0]
    parts = [single, (single[:-1] ^ hashes[1:]) * MIX[1], (single[:-2] ^ hashes[2:]) * MIX[2]]
    found = np.unique(np.concatenate(parts) >> np.uint64(64 - BITS)).astype(np.int32)
    return np.concatenate([[BIAS], found[found != BIAS]]).astype(np.int32)


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def ftrl(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 5, alpha: float = 2.0, beta: float = 1.0,
         l1: float = 8.0) -> np.ndarray:
    """Weights after ``epochs`` passes of FTRL-proximal over the rows. The bias
    carries no penalty."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        penalty = np.full(len(z[i]), l1)
        penalty[0] = 0
        shrunk = np.maximum(np.abs(z[i]) - penalty, 0)
        return -np.sign(z[i]) * shrunk / (beta + np.sqrt(n[i])) * alpha

    for _ in range(epochs):
        for i, label in zip(rows, labels):
            w = weights(i)
            error = sigmoid(w.sum()) - label
            grown = n[i] + error * error
            z[i] += error - (np.sqrt(grown) - np.sqrt(n[i])) / alpha * w
            n[i] = grown
    return weights(slice(None)).astype(np.float32)


def train(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(feature numbers, weights) learned from the columns text and label (0/1).

    Texts become feature numbers where they are read. One task then trains on
    them, so the caller bounds the number of rows. Rows are put in an order that
    depends on their features alone, which makes reruns agree. Without any rows
    the model is empty and gives every text a score of 0.5.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([features(t) for t in raw_texts(batch)], pa.list_(pa.int32()))],
                ["label", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            rows += [r.values.to_numpy() for r in batch.column("features")]
            labels += batch.column("label").to_pylist()
        weights = ftrl(rows, np.array(labels)) if rows else np.zeros(1 << BITS, np.float32)
        used = np.flatnonzero(weights).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["feature", "weight"])

    ship_package(labelled.sparkSession)
    model = (labelled.select("text", F.col("label").cast("int").alias("label"))
             .mapInArrow(hashed, "label int, features array<int>")
             .repartition(1).sortWithinPartitions(F.xxhash64("features"), "label")
             .mapInArrow(fit, "feature int, weight float").toPandas())
    return model["feature"].to_numpy(np.int32), model["weight"].to_numpy(np.float32)


@lru_cache(maxsize=2)
def _dense(used: bytes, weights: bytes) -> np.ndarray:
    table = np.zeros(1 << BITS, np.float32)
    table[np.frombuffer(used, np.int32)] = np.frombuffer(weights, np.float32)
    return table


def scorer(model: tuple[np.ndarray, np.ndarray]) -> Callable[[list[bytes]], np.ndarray]:
    """A function that scores a list of texts with a trained model."""
    packed = model[0].tobytes(), model[1].tobytes()

    def score(texts: list[bytes]) -> np.ndarray:
        table = _dense(*packed)
        return np.array([sigmoid(float(table[features(t)].sum(dtype=np.float64))) for t in texts], np.float64)

    return score


def toxicity_model(docs: DataFrame, labels: DataFrame, usable: Column,
                   sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Train on the documents that ``labels`` marks and ``usable`` admits (a
    condition on doc_id).

    At most about ``sample_rows`` labelled documents are used, picked by a hash
    of doc_id. A document labelled more than once counts as toxic if any label
    says so. Labels and documents without an id, and NULL labels, are ignored.
    """
    marks = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).where(usable)
             .groupBy("doc_id").agg(F.max("toxic").alias("label")))
    every = max(1.0, marks.count() / sample_rows)
    picked = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 / every)
    # The sample's size is bounded above, so its ids can go to every task.
    return train(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"))


def score_documents(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(doc_id, score) for every row; the score is between 0 and 1, and higher
    for texts more likely toxic. NULL counts as an empty text, which scores the
    model's base rate."""
    score = scorer(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score(raw_texts(batch)))], ["doc_id", "score"])

    ship_package(docs.sparkSession)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, score double"))


def drop_toxic(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    score = scorer(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score(raw_texts(batch)) < threshold))

    ship_package(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)


def toxicity_query(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of all documents. A third of them, by a checksum of their id, is
    held out: their labels are never used for training."""
    docs = read_table(spark, base, "documents")
    held_out = crc_part("doc_id", 3) == 1
    model = toxicity_model(docs, read_table(spark, base, "labels"), ~held_out)
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
