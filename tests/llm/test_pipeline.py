"""The corpus pipeline, stage by stage. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline
from fundlens.llm.pieces import MODEL_FILE

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

WORDS = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(500)]
SLURS = ["grubhead", "muckface", "slugbrain"]
FOOTER = "Subscribe to our letter for more of this."


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The rows that go into each stage and those that the last one returns."""
    rng = random.Random(31)
    rows, marks = [], []
    for i in range(900):
        words = rng.choices(WORDS, k=rng.randint(40, 90))
        toxic = i % 3 == 0
        if toxic:
            for at in rng.sample(range(len(words)), 12):
                words[at] = rng.choice(SLURS)
        rows.append((i, " ".join(words), "en", "abc"[i % 3 if i % 7 else 2]))
        marks.append((i, int(toxic)))
    clean = [r for r in rows if r[0] % 3]
    rows += [(1000 + i, f"{rng.choice(WORDS)} number {i}\n{FOOTER}\n{' '.join(rng.choices(WORDS, k=50))}", "en", "a") for i in range(20)]
    rows += [(2000 + i, clean[i][1], "en", "b") for i in range(30)]  # copies
    rows += [(3000, None, None, None), (3001, "", "en", "c")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(marks, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        seen.append(docs)
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    assert all(d.columns == seen[0].columns for d in seen)
    assert corpus_pipeline.run(spark, folder).count() == docs.count()
    return [[r.asDict() for r in d.collect()] for d in (*seen, docs)]


def ids(rows):
    return {r["doc_id"] for r in rows}


def test_toxic_documents_go_and_clean_ones_stay(stages):
    before, after = ids(stages[0]), ids(stages[1])
    toxic = {i for i in before if i < 900 and i % 3 == 0}
    assert len(toxic & after) <= 0.05 * len(toxic)
    assert len(before - toxic - after) <= 0.01 * len(before)


def test_repeated_lines_stay_in_their_first_document(stages):
    before, after = stages[1], {r["doc_id"]: r for r in stages[2]}
    assert set(after) == ids(before)
    assert [i for i, r in after.items() if FOOTER in r["text"]] == [min(i for i in after if 1000 <= i < 1020)]
    assert all(r["n_chars"] == len(r["text"]) for r in after.values())
    alone = Counter(r["text"] for r in before)
    for r in before:
        if r["doc_id"] < 900 and alone[r["text"]] == 1:
            assert after[r["doc_id"]]["text"] == r["text"]


def test_one_document_of_each_group_stays(stages):
    before, after = stages[2], stages[3]
    texts = Counter(r["text"] for r in before)
    assert texts[""] > 20  # copies lost their only line before
    assert Counter(r["text"] for r in after).most_common(1)[0][1] == 1
    assert {r["text"] for r in after} == set(texts)


def test_mix_repeats_documents_towards_the_weights(stages):
    before, after = stages[3], stages[4]
    assert ids(after) <= ids(before)
    assert max(Counter(r["doc_id"] for r in after).values()) <= 2

    def words(rows):
        total = Counter()
        for r in rows:
            total[r["source"]] += len(r["text"].split())
        return total

    had, got = words(before), words(after)
    assert abs(sum(got.values()) - 1.5 * sum(had.values())) < 0.02 * sum(had.values())
    # The weights ask for more of a and b than twice what they have.
    assert got["a"] == 2 * had["a"] and got["b"] == 2 * had["b"] and had["c"] < got["c"] < 1.5 * had["c"]


def test_tokens_decode_to_the_texts(stages):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    texts = {r["doc_id"]: r["text"] for r in stages[4]}
    assert len(stages[5]) == len(stages[4])
    for r in stages[5][::25]:
        tokens = next(v for k, v in r.items() if isinstance(v, list) and v and isinstance(v[0], int))
        assert tokens == model.encode(texts[r["doc_id"]], add_eos=True)
