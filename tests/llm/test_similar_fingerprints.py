"""Similar fingerprints against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fundlens.llm.spotsigs import fingerprint_classes, signatures, similar_classes


@pytest.mark.parametrize("at_least", [0.5, 0.8, 1.0])
def test_finds_the_pairs_that_comparing_all_finds(spark, at_least):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(25):  # groups of edited copies, of very different lengths
        base = [f"the {' '.join(rng.choices(words, k=3))}" for _ in range(rng.choice([1, 2, 4, 5, 10, 40]))]
        for _ in range(6):
            copy = [p if rng.random() < 0.93 else f"the {' '.join(rng.choices(words, k=3))}" for p in base]
            texts.append(" ".join(copy[:len(copy) - rng.randrange(2)] + ["the common closing words"]))
    rows = list(enumerate(texts)) + [(900, None), (901, ""), (902, texts[0]), (None, texts[0]), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {r["doc_id"]: frozenset(r["found"]) for r in docs.where("doc_id is not null").select(
        "doc_id", signatures(F.coalesce("text", F.lit(""))).alias("found")).collect()}
    classes = fingerprint_classes(docs)
    smallest = {}
    for i in sorted(sets):
        smallest.setdefault(sets[i], i)
    assert classes.count() == len(sets)
    assert {r["doc_id"]: r["class_id"] for r in classes.collect()} == {i: smallest[s] for i, s in sets.items()}
    want = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in combinations(sorted(smallest.values()), 2)}
    want = {pair: likeness for pair, likeness in want.items() if likeness >= at_least}
    got = similar_classes(classes, at_least).collect()
    assert len(got) == len(want) and {(r["class_id"], r["other_id"]): r["likeness"] for r in got} == want
    assert want or at_least == 1.0


def test_no_documents(spark):
    assert similar_classes(fingerprint_classes(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
