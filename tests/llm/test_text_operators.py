"""Corpus operators on texts, against plain Python versions of the same job.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from fundlens.llm import language, licences, lines, mixing, pieces, simhash, spans, spotsigs, toxicity

#: Extra columns take names that operators use for columns of their own.
SCHEMA = "doc_id long, text string, source string, size string, span string, label string, key string"
WORDS = [f"w{i}x" for i in range(400)]


def documents(spark, rows):
    """Rows of (doc_id, text) or (doc_id, text, source)."""
    full = [(*r, *[None] * (3 - len(r)), "s", "p", "l", "k") for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def prose(rng, words):
    return " ".join(rng.choices(WORDS, k=words))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [(1, "a")]).limit(0)
    marks = none.select("doc_id", F.lit(1).alias("toxic"))
    model = toxicity.toxicity_model(none, marks, F.lit(True))
    for result in (mixing.mix_documents(none), spotsigs.fingerprint_edits(none), simhash.keep_one_per_group(none),
                   lines.drop_repeated_lines(none), spans.drop_repeated_spans(none), licences.find_licences(none),
                   toxicity.drop_toxic(none, model)):
        assert result.count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, rng.randint(1, 60)), "a" if i % 3 else rng.choice(["b", "c", None])) for i in range(900)]
    docs = documents(spark, [*rows, (901, None, "a"), (902, " \t\n", "b"), rows[0]])
    sizes = mixing.document_sizes(docs)
    plan = mixing.document_copies(sizes).collect()
    totals = {}
    for _, text, source in [*rows, rows[0]]:
        totals[source] = totals.get(source, 0) + len(text.split())
    weights = dict(zip(sorted(totals, key=lambda s: (s is None, s)), (5, 2, 1, 5)))
    targets, free, left = {}, set(totals), 1.5 * sum(totals.values())
    while free:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 2 * totals[s]}
        targets |= {s: 2 * totals[s] for s in full} or share
        left, free = left - sum(2 * totals[s] for s in full), free - full if full else set()
    taken = mixing.mix_documents(docs).select("source", mixing.word_count("text").alias("n"))
    got = {r["source"]: r["n"] for r in taken.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    for source, target in targets.items():
        assert abs(got[source] - target) <= 120, source
    assert max(r["copies"] for r in plan) <= 2
    assert {r["source"]: round(r["target"], 3) for r in plan} == {s: round(t, 3) for s, t in targets.items()}
    assert sorted(map(str, plan)) == sorted(map(str, mixing.document_copies(sizes.repartition(5)).collect()))


def test_edits_take_the_text_of_the_next_document(spark):
    rng = random.Random(2)
    texts = {i: f"The {prose(rng, 3)} and the {prose(rng, rng.randint(0, 50))}" for i in range(1, 30)}
    texts |= {30: "", 31: None, 32: "Ünï😀 " * 40, 33: texts[5], 34: texts[5]}
    got = {r["doc_id"]: r for r in spotsigs.fingerprint_edits(documents(spark, list(texts.items()))).collect()}
    order = sorted(texts, reverse=True)
    for here, after in zip(order, order[1:] + order[:1]):
        text, other = texts[here] or "", texts[after] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + other[:third]
        assert (got[here]["n_chars"], got[here]["edited_sha256"]) == (len(text), sha(edited)), here
        assert 0 <= got[here]["near_edited"] <= 1
    assert got[5]["fingerprint"] == got[33]["fingerprint"] == got[34]["fingerprint"] != got[6]["fingerprint"]
    assert got[34]["near_next"] == 1 and got[7]["near_next"] < 0.2


def test_fingerprints_cover_texts_without_anchors(spark):
    rng = random.Random(14)
    signs = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(600))
    plain = prose(rng, 300)
    pairs = [(plain, plain[:-6] + " other"), ("w1 w2 w3 w4 w5", "w1 w2 w3 w4 w6"), (signs, signs[:400] + signs[:200]),
             ("\u3002".join(signs[i:i + 9] for i in range(0, 600, 9)), "\u3002".join(signs[i:i + 9] for i in range(0, 300, 9)))]
    docs = documents(spark, [(i, t) for i, t in enumerate(t for pair in pairs for t in pair)])
    got = {r["doc_id"]: r["found"] for r in docs.select("doc_id", spotsigs.signatures(F.col("text")).alias("found")).collect()}
    for i in range(0, len(got), 2):
        assert got[i] != got[i + 1], i
    assert len(set(got[0]) & set(got[1])) > 290
    moved = documents(spark, [(1, "new " + plain)]).select(spotsigs.signatures(F.col("text")).alias("found")).first()["found"]
    assert len(set(got[0]) & set(moved)) > 290


def plain_simhash(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_are_those_of_all_pairs(spark):
    rng = random.Random(3)
    texts = {i: prose(rng, 300) for i in range(10, 40)}
    for i in range(40, 160):  # copies with a changed word
        words = texts[rng.randint(10, 39)].split()
        words[rng.randrange(300)] = "changed"
        texts[i] = " ".join(words)
    texts |= {1: None, 2: "", 3: "one two", 4: "one  TWO", 5: texts[10]}
    prints = {i: plain_simhash(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        new = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2) for i in texts}
        if new == group:
            break
        group = new
    docs = documents(spark, list(texts.items()))
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in simhash.simhash_groups(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in texts}
    assert len(set(group.values())) < 120
    kept = simhash.keep_one_per_group(docs.union(docs.limit(5)))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_different_texts_under_one_id_both_stay(spark):
    rng = random.Random(15)
    one, two, three = (prose(rng, 200) for _ in range(3))
    docs = documents(spark, [(1, one), (1, two), (1, one), (2, two), (3, three), (None, three)])
    got = [(r["doc_id"], r["text"]) for r in simhash.keep_one_per_group(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, one), (1, two), (3, three), (None, three)], key=str)


def test_repeated_lines_stay_in_the_first_document(spark):
    rng = random.Random(4)
    pool = ["Subscribe to our letter", "  subscribe TO our letter\t", "short", "", "ÄÖÜäöüß 12", "ten chars!"]
    texts = {i: "\n".join(rng.choice([*pool, prose(rng, 5)]) for _ in range(rng.randint(1, 12))) for i in range(200)}
    texts |= {200: None, 201: "", 202: "only here, twice\nonly here, twice"}
    key = {line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
           for t in texts.values() for line in (t or "").split("\n")}
    holders = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key[line], set()).add(i)
    got = {r["doc_id"]: r for r in lines.drop_repeated_lines(documents(spark, list(texts.items()))).collect()}
    for i, text in texts.items():
        all_lines = (text or "").split("\n")
        kept = [ln for ln in all_lines if len(key[ln]) < 10 or min(holders[key[ln]]) == i]
        assert (got[i]["text"], got[i]["_llm_lines"], got[i]["_llm_dropped"]) == (
            "\n".join(kept), len(all_lines), len(all_lines) - len(kept)), i


def test_texts_without_repeated_lines_stay_whole(spark):
    texts = {i: f"the first line of text {i}\nthe second line of text {i}" for i in range(300)}
    got = lines.drop_repeated_lines(documents(spark, list(texts.items()))).collect()
    assert {r["doc_id"]: r["text"] for r in got} == texts


def test_repeated_passages_go_and_the_rest_stays(spark):
    rng = random.Random(5)
    passage = ". ".join(prose(rng, 9) for _ in range(8)) + ". "
    own = {i: ". ".join(prose(rng, 7) for _ in range(6)) + ". " for i in range(1, 6)}
    texts = {1: own[1], 2: own[2] + passage, 3: passage + own[3], 4: own[4] + passage + own[5], 5: None, 6: ""}
    got = {r["doc_id"]: r["text"] for r in spans.drop_repeated_spans(documents(spark, list(texts.items()))).collect()}
    assert got == {1: texts[1], 2: texts[2], 3: own[3], 4: own[4] + own[5], 5: "", 6: ""}


def test_passages_repeated_within_a_text_stay_once(spark):
    rng = random.Random(11)
    passage = ". ".join(prose(rng, 9) for _ in range(8)) + ".\n"
    texts = [(1, passage + passage.upper()), (2, "  \n" + prose(rng, 60)), (2, "  \n" + prose(rng, 60)), (3, " \n")]
    got = [(r["doc_id"], r["text"]) for r in spans.drop_repeated_spans(documents(spark, texts)).collect()]
    assert sorted(got) == sorted([(1, passage), *texts[1:]])


def test_sentences_end_at_marks_breaks_and_within_ten_words():
    text = f" A b. c\n {prose(random.Random(12), 300)} f!".encode()
    starts, words = spans.sentences(text)
    parts = [text[a:b] for a, b in zip(starts, starts[1:])]
    assert parts[:2] == [b" A b. ", b"c\n "] and b"".join(parts) == text
    assert [len(p.split()) for p in parts] == [b - a for a, b in zip(words, words[1:])]
    assert max(len(p.split()) for p in parts) <= 10 and len(parts) < 100


@pytest.mark.parametrize("marks", ["", ".", ",;."])
def test_fifty_repeated_words_go_wherever_they_stand(spark, marks):
    rng = random.Random(13)

    def text(words):
        return " ".join(w + (rng.choice(marks) if marks and rng.random() < 0.1 else "") for w in prose(rng, words).split())

    texts = {}
    for i in range(0, 200, 2):
        passage = text(50)
        for k in (i, i + 1):
            texts[k] = [f"{text(rng.randint(1, 60))} before{k}", passage, f"after{k} {text(rng.randint(1, 60))}"]
    docs = documents(spark, [(i, " ".join(t)) for i, t in texts.items()])
    got = {r["doc_id"]: r["text"] for r in spans.drop_repeated_spans(docs).collect()}
    left = []
    for i, (before, passage, after) in texts.items():
        if i % 2 == 0:
            assert got[i] == f"{before} {passage} {after}"
            continue
        assert got[i].startswith(before) and got[i].endswith(after)
        left.append(len(got[i].split()) - len(before.split()) - len(after.split()))
    assert max(left) <= 30 and sum(left) / len(left) < 12


def test_licence_notices_are_found_in_running_text(spark):
    rng = random.Random(6)
    texts = {1: prose(rng, 50), 2: f"{prose(rng, 40)} Released under the\nMIT License. {prose(rng, 900)}",
             3: "licensed under the apache license, version 2.0", 4: None, 5: "", 6: "the MIT License"}
    found = licences.find_licences(documents(spark, [*texts.items(), (2, texts[2])])).collect()
    assert sorted((r["doc_id"], r["licence"], r["containment"]) for r in found) == [(2, "MIT", 1.0), (3, "Apache-2.0", 1.0)]


def test_other_versions_are_not_reported_as_known_ones(spark):
    mozilla = "The contents of this file are subject to the Mozilla Public License Version {} (the License)."
    eclipse = "This program is made available under the terms of the Eclipse Public License v{} which is here."
    texts = {"MPL-1.1": mozilla.format("1.1"), "EPL-1.0": eclipse.format("1.0"), 3: mozilla.format("1.0"), 4: eclipse.format("3.0"),
             5: "Licensed under the Apache License, Version 1.1", 6: mozilla.format("1. One")}
    got = licences.find_licences(documents(spark, list(enumerate(texts.values(), 1)))).collect()
    assert {(r["doc_id"], r["licence"]) for r in got} == {(1, "MPL-1.1"), (2, "EPL-1.0")}


def test_related_licences_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published "
           "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    work = "This work is licensed under a Creative Commons {} International License."
    texts = {
        "GPL-2.0": gnu.format("General Public License", "2"), "GPL-3.0": gnu.format("General Public License", "3"),
        "LGPL-2.1": gnu.format("Lesser General Public License", "2.1"),
        "LGPL-3.0": gnu.format("Lesser General Public License", "3"),
        "AGPL-3.0": gnu.format("Affero General Public License", "3"),
        "CC-BY-4.0": work.format("Attribution 4.0"), "CC-BY-SA-4.0": work.format("Attribution-ShareAlike 4.0"),
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
               "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "CC0-1.0": "Released under Creative Commons CC0 1.0 Universal.",
    }
    want = [{name} for name in texts] + [{"GPL-2.0", "GPL-3.0"}, {"AGPL-3.0", "GPL-3.0"}]
    docs = documents(spark, [(i, " Some words between. ".join(texts[n] for n in sorted(names))) for i, names in enumerate(want)])
    got = [set() for _ in want]
    for r in licences.find_licences(docs).collect():
        got[r["doc_id"]].add(r["licence"])
    assert got == want


def test_toxic_texts_are_told_from_others(spark):
    rng = random.Random(7)
    bad = ["vile", "scum", "idiot", "hateful"]  # stand for insults
    rows = [(i, prose(rng, 40) + (" " + " ".join(rng.choices(bad, k=4)) if i % 4 == 0 else "")) for i in range(1600)]
    docs = documents(spark, [*rows, (9000, None), (9001, ""), rows[1]])
    marks = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.toxicity_model(docs, marks, F.col("doc_id") % 2 == 0)
    odd = documents(spark, [(i, prose(rng, 40) + (" you idiot scum vile" if i % 2 else "")) for i in range(200)])
    assert {r["doc_id"] % 2 for r in toxicity.drop_toxic(odd, model).collect()} == {0}
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(docs, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[9000] == scores[9001] < 0.7


def test_languages_are_told_apart(spark):
    rng = random.Random(8)
    stems = {"xx": ["garden", "window", "thought", "weather", "house"], "yy": ["jardín", "ventana", "cabeza", "tiempo", "mesa"]}
    rows = [(i, " ".join(rng.choices(stems[lang], k=12)), lang) for i, lang in enumerate(["xx", "yy"] * 150)]
    docs = documents(spark, [*rows, (900, None, "xx"), (901, "12 + 3", None), (902, "", "yy")]).withColumnRenamed("source", "lang")
    filters = language.train(docs, F.col("doc_id") % 5 != 0)
    got = {r["doc_id"]: r for r in language.identify_languages(docs, filters).collect()}
    assert all(got[i]["lang_pred"] == lang and got[i]["score"] > 0.5 for i, _, lang in rows)
    assert {got[i]["lang_pred"] for i in (900, 901, 902)} == {"und"}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_tokens_are_the_librarys_and_spans_cover_the_text(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    library = SentencePieceProcessor(model_file=path)
    texts = {1: "Hello  world\n\tÜber 😀​ naïve ", 2: None, 3: "", 4: " ▁ x" * 3000, 5: "a\u0000b",
             6: "Hello  world,\nüber naïve ", 7: " ", 8: "   ", 9: "a  "}
    rng = random.Random(9)
    texts |= {i: "".join(rng.choices("  ab\n\tzé,.'the<s></s>😀1", k=rng.randint(1, 200))) for i in range(10, 400)}
    got = {r["doc_id"]: r for r in pieces.encode_documents(documents(spark, list(texts.items())), path).collect()}
    encoder = pieces.SpanEncoder(open(path, "rb").read())
    for i, text in texts.items():
        ids = library.encode(text or "", add_eos=True)
        assert (got[i]["ids"], got[i]["decoded"]) == (ids, library.decode(ids)), i
        assert got[i]["ends"] == sorted(got[i]["ends"])
        assert got[i]["ends"][-1] == len((text or "").encode())
    assert got[6]["ends"] == encoder.recorded(texts[6])[1].tolist()
