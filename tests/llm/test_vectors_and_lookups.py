"""Neighbour search, bit-sliced distances and the line index on random numbers."""

from __future__ import annotations

import numpy as np

from fundlens.llm.line_index import LineIndex
from fundlens.llm.neighbours import nearest_neighbours, usable_vectors
from fundlens.llm.simhash import close_pairs


def test_neighbours_are_those_of_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 24)).round(2)
    vectors[100:140] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    broken = [(1000, None), (1050, [0.0] * 24), (1100, [float("nan")] * 24), (None, [1.0] * 24), (1150, [None] * 24)]
    usable = usable_vectors(spark.createDataFrame(rows + broken + rows[:3], "vec_id long, embedding array<double>"))
    got = {}
    for r in nearest_neighbours(usable, usable.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert sorted(got) == list(range(0, 400, 50))
    for q, found in got.items():
        cosines = (unit @ unit[q]).round(12)
        want = sorted((i for i in range(400) if i != q), key=lambda i: (-cosines[i], i))[:5]
        assert [i for i, _ in found] == want
        assert np.allclose([s for _, s in found], cosines[want], atol=1e-12)


def test_few_candidates_are_all_returned(spark):
    usable = usable_vectors(spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<double>"))
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in
            nearest_neighbours(usable, usable.where("vec_id = 0")).collect()] == [(0, 1, 1)]
    assert nearest_neighbours(usable.limit(0), usable.limit(0)).count() == 0


def test_neighbours_of_very_large_and_small_vectors(spark):
    rows = [(0, [1e200, 2e200]), (1, [2e-200, 4e-200]), (2, [-1.0, 0.0]), (3, [1e200, 0.0]), (4, [1.0, 2.0, 3.0])]
    usable = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = [(r["vec_id"], round(r["score"], 9)) for r in nearest_neighbours(usable, usable.where("vec_id = 0")).orderBy("rank").collect()]
    assert got == [(1, 1.0), (3, round(5 ** -0.5, 9)), (2, -round(5 ** -0.5, 9))]


def test_bit_planes_find_all_close_pairs():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 40, np.uint64)
    values = np.concatenate([base, base ^ np.uint64(1 << 5), base ^ np.uint64(7), base ^ np.uint64((1 << 60) + 1)])
    ends = np.repeat([70, 160], [70, 90])
    a, b = close_pairs(values, ends, 2)
    want = {(i, j) for i in range(160) for j in range(i + 1, ends[i]) if int(values[i] ^ values[j]).bit_count() <= 2}
    assert set(zip(a.tolist(), b.tolist())) == want and len(a) == len(want)


def test_line_index_gives_every_line_a_slot_of_its_own():
    rng = np.random.default_rng(3)
    high, low = rng.integers(0, 1 << 63, (2, 5000), np.uint64)
    index = LineIndex.from_bytes(LineIndex(high, low, np.full(5000, 2), np.arange(5000)).to_bytes())
    assert sorted(index.find(high, low)) == list(range(5000))
    assert (index.find(low, high) == -1).all()
    assert not index.drops(high, low, np.arange(5000)).any() and index.drops(high, low, np.arange(5000) + 1).all()
