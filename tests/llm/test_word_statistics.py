"""Operators on words and shingles, against plain Python versions of the same job.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fundlens.llm import divergence, ngram_join, spelling

#: Extra columns take names that operators use for columns of their own.
SCHEMA = "doc_id long, text string, lang string, source string, node string, label string, size string, word string"


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source), of which the last two may be left out."""
    full = [(*r, *[None] * (4 - len(r)), "n", "l", "s", "w") for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def groups_of(members, links):
    """Smallest member reachable from each member."""
    group = {m: m for m in members}
    while True:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group


def shingles(text):
    words = (text or "").lower().split()
    width = min(4, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def similar(a, b):
    return 100 * len(a & b) >= 85 * len(a | b) and bool(a)


@pytest.fixture(scope="module")
def copies():
    rng = random.Random(21)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=k)) for k in (7, 9, 10, 40, 90, 90, 400, 2500) for _ in range(3)]
    for _ in range(160):  # copies of copies with words changed, dropped or added at one place
        found = rng.choice(texts).split()
        at, cut = rng.randrange(len(found)), rng.randint(0, max(1, len(found) // 12))
        texts.append(" ".join(found[:at] + rng.choices(words, k=rng.randint(0, cut)) + found[at + cut:]))
    shared = " ".join(rng.choices(words, k=60))
    texts += [f"{shared} {' '.join(rng.choices(words, k=50))}" for _ in range(30)]
    texts += [None, "", " \t\n", "one two", "ONE  two", "one two three", texts[0].upper(), texts[20]]
    return dict(enumerate(texts, 5))


def test_ngram_groups_are_those_of_all_pairs(spark, copies, monkeypatch):
    sets = {i: shingles(t) for i, t in copies.items()}
    links = [(a, b) for a in sets for b in sets if a < b and similar(sets[a], sets[b])]
    group = groups_of(sets, links)
    assert len(set(group.values())) < len(group) - 60
    want = {i: (len(sets[i]), group[i]) for i in sets}
    docs = documents(spark, list(copies.items()))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.ngram_groups(docs).collect()}
    assert got == want
    monkeypatch.setattr(ngram_join, "TILE_SETS", 5)  # large tiles are dealt into blocks
    again = ngram_join.ngram_groups(docs.unionByName(documents(spark, [(9, copies[9])]))).collect()
    assert len(again) == len(want) + 1
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in again} == want


def test_ngram_groups_of_rows_without_ids_and_of_no_rows(spark):
    text = " ".join(f"x{i}" for i in range(30))
    got = ngram_join.ngram_groups(documents(spark, [(None, text), (4, text), (None, "a b"), (7, None)])).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == ["(4, 27, 4)", "(7, 0, 7)", "(None, 1, None)", "(None, 27, 4)"]
    assert ngram_join.ngram_groups(documents(spark, [(1, "a")]).limit(0)).count() == 0


def test_bitmaps_never_hide_a_similar_pair(copies):
    rng = random.Random(22)
    sets = [ngram_join.shingle_set(t.encode()) for t in copies.values() if t]
    for a, b in (rng.sample(sets, 2) for _ in range(2000)):
        apart = len(np.setxor1d(a, b))
        one, other = ngram_join.bitmap(a), ngram_join.bitmap(b)
        words = min(len(one), len(other))
        bits = np.bitwise_count(ngram_join._folded(one, words) ^ ngram_join._folded(other, words)).sum()
        assert bits <= apart


def plain_divergence(rows):
    uses, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w)
                        for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
        uses[lang or "", source or ""].update(found)
        held[lang or ""].update(found.keys())
    want = set()
    for lang, holders in held.items():
        kept = [t for t, n in holders.items() if n >= 3]
        sources = {s: c for (of, s), c in uses.items() if of == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return [1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept]

        p = {s: shares(c) for s, c in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(sum((x - y)**2 // y for x, y in zip(p[s], p[o])), o) for o in sources if o != s]
            terms = [((x - y)**2 // y, t) for t, x, y in zip(kept, p[s], q) if sources[s][t] and x > y]
            for part, items in (("pair", pairs), ("term", terms)):
                order = sorted(items, key=lambda i: (-i[0], i[1].encode()))
                want |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(order[:200], 1)}
    return want


@pytest.mark.parametrize("cells", [divergence.TILE_CELLS, 200])
def test_divergence_is_that_of_the_whole_matrix(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "TILE_CELLS", cells)
    rng = random.Random(23)
    words = [f"{rng.choice('abcÄéß')}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(500)]
    rows = []
    for i in range(260):
        source = rng.choice([None, "", "Z", "é", *map(str, range(12))])
        start = 30 * len(source or "") + 20 * ord((source or "a")[0]) % 300
        rows.append((i, ", ".join(rng.choices(words[start:start + 150], k=rng.randint(0, 60))), rng.choice(["en", "de", None]), source))
    rows += [(900, None, "en", "silent"), (901, "Once only", "fr", "a"), (902, "", "fr", "b"), (903, None, None, None), rows[0]]
    got = divergence.source_divergence(documents(spark, rows)).collect()
    assert {tuple(r) for r in got} == plain_divergence(rows)
    assert len(got) == len(set(got))


def test_divergence_of_no_rows(spark):
    assert divergence.source_divergence(documents(spark, [(1, "a")]).limit(0)).count() == 0


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_are_those_of_all_pairs(spark):
    rng = random.Random(24)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(400)}
    words |= {"aaaaaa", "aaaaaaa", "aaaaaaaa", "letter", "letters", "lettre", "xletter", "let" * 300, "let" * 299 + "lét"}
    counts = {w: rng.choice([4, 5, 6, 30, 31, 200]) for w in sorted(words)}
    uses = [w.upper() if "é" not in w and rng.random() < 0.3 else w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(uses)
    rows = [(i, "1, ".join(uses[i::40])) for i in range(40)] + [(41, None), (42, ""), (43, "123 ?")]
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in kept if one_edit_apart(w, o)] for w in kept}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-kept[o], o), default=None)
        if best and kept[best] >= 5 * kept[w]:
            form[w] = best
    want = set()
    for w in kept:
        root = w
        while root in form:
            root = form[root]
        want.add((w, form.get(w), root, kept[w], len(near[w]), kept.get(form.get(w))))
    assert len(form) > 10
    got = spelling.spelling_variants(documents(spark, rows)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_spelling_variants_of_no_words(spark):
    assert spelling.spelling_variants(documents(spark, [(1, "short words"), (2, None)])).count() == 0
    assert spelling.spelling_variants(documents(spark, [(1, "a")]).limit(0)).count() == 0
