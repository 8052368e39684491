"""Search for licence notices in documents.

A text's words are shingled by five, and windows of two neighbouring shingles
slide over the text word by word. Each band of a window is the smaller of its
shingle hashes in an order of the band's own, and a window retrieves the templates
that agree with it in any band. Retrieved templates are then verified by the share
of their shingles found.

A notice that names a version only counts where the version is found with it. Other
notices of related licences share most of their words. Where all that speaks for one
licence also speaks for another whose notice matches better, only the better counts.

A window inside a full copy of a notice equals a window of its template and is
always found. The worst case is a notice of exactly five words, a single shingle.
A band misses it if both neighbours in the text come first in the band's order,
which has a chance of one in three. With 12 bands, about two in a million such
notices are missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import cut
from fundlens.session import read_table

SHINGLE = 5
WINDOW = 2
BANDS = 12
TURN = 5
CONTAINED = 0.8

_GNU = ("it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, "
        "or (at your option) any later version")
_GNU_ONLY = "it under the terms of the GNU {} version {} as published by the Free Software Foundation"
_GNU_SHORT = "licensed under the GNU {}, version {}"


def _gnu(name: str, version: str) -> list[str]:
    return [notice.format(name, version) for notice in (_GNU, _GNU_ONLY, _GNU_SHORT)]


def _creative_commons() -> dict[str, list[str]]:
    """Notices of the six Creative Commons licences in their versions."""
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    scopes = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
    return {f"CC-{kind}-{version}": [
        f"Licensed under CC {kind} {version}",
        f"This work is licensed under a Creative Commons {name} {version} {scope} License",
        f"Creative Commons {name} {version} {scope}",
    ] for kind, name in kinds.items() for version, scope in scopes.items()}


#: Short notices by which documents and source files state their licence.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ],
    "ISC": [
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.0": _gnu("Library General Public License", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "EPL-1.0": ["made available under the terms of the Eclipse Public License v1.0"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": [
        "Licensed under CC0 1.0",
        "Creative Commons CC0 1.0 Universal",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights "
        "to this software to the public domain worldwide",
        "has waived all copyright and related or neighboring rights to",
    ],
    **_creative_commons(),
}


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingled(texts: DataFrame) -> DataFrame:
    """Replace the column ``text`` by ``shingles``: the hashes of every run of
    SHINGLE words, lower-cased letters and digits. NULL under SHINGLE words."""
    others = [c for c in texts.columns if c != "text"]
    words = _words("text")
    last = F.size("words") - SHINGLE + 1
    return (texts.select(*others, F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
            .select(*others, F.transform(F.when(last >= 1, F.sequence(F.lit(1), last)),
                                         lambda i: F.xxhash64(F.slice("words", i, SHINGLE))).alias("shingles")))


def banded_windows(texts: DataFrame) -> DataFrame:
    """Explode ``shingles`` into windows, and these into bands: ``window`` has the
    shingle hashes, ``value`` is the smallest of them when all are turned by
    TURN x ``band`` bits, so that each band orders them by bits of its own."""
    others = [c for c in texts.columns if c != "shingles"]
    starts = F.sequence(F.lit(1), F.greatest(F.size("shingles") - WINDOW + 1, F.lit(1)))
    spans = F.transform(F.when(F.size("shingles") > 0, starts), lambda i: F.slice("shingles", i, WINDOW))
    turned = [f"shiftleft(get(window, {k}), {TURN} * band) | shiftrightunsigned(get(window, {k}), 64 - {TURN} * band)"
              for k in range(WINDOW)]
    return (texts.select(*others, F.explode(spans).alias("window"))
            .select(*others, "window", F.explode(F.array(*[F.lit(b) for b in range(BANDS)])).alias("band"))
            .select(*others, "window", "band", F.expr(f"least({', '.join(turned)})").alias("value")))


def template_table(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    """(template, licence, telling, shingles) of every notice. ``telling`` holds the
    shingles with the whole version number, and is empty without one."""
    rows = [(i, name, text) for i, (name, text) in
            enumerate((name, text) for name, texts in notices.items() for text in texts)]
    texts = spark.createDataFrame(rows, "template int, licence string, text string")
    numbers = F.transform(_words("text"), lambda w: w.rlike("[0-9]").cast("int"))
    table = shingled(texts.select("template", "licence", numbers.alias("numbers"), "text"))
    held = F.transform("shingles", lambda _, i: F.aggregate(F.slice("numbers", i + 1, SHINGLE), F.lit(0), lambda a, n: a + n))
    return (table.withColumn("held", held)
            .select("template", "licence", F.filter("shingles", lambda _, i: (F.get("held", i) > 0) & (
                F.get("held", i) == F.array_max("held"))).alias("telling"), "shingles"))


def find_licences(docs: DataFrame, notices: dict[str, list[str]] = NOTICES,
                  contained: float = CONTAINED) -> DataFrame:
    """(doc_id, licence, containment): the licences whose notice a document holds.

    A notice counts if at least the part ``contained`` of its shingles occur in
    the document, and with them the version number that it names; ``containment`` is
    that of the licence's best notice. A notice found only by shingles that a better match of another licence has too does not
    count: it is a relative of the notice that is really there. Documents
    without a licence, with fewer than five words or with NULL text have no row.
    Rows that repeat a doc_id count as one document. ``notices`` is a catalogue
    held by the caller, so it is small enough to send to every task. Notices under
    five words cannot be told from ordinary text and are never found.
    """
    templates = cut(template_table(docs.sparkSession, notices))
    known = templates.select("template", "licence", F.explode("shingles").alias("shingle")).distinct()
    keys = cut(banded_windows(templates).select("template", "band", "value").distinct())
    values = ", ".join(f"{row['value']}L" for row in keys.select("value").distinct().collect())

    texts = shingled(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    near = (banded_windows(texts).where(f"value in ({values})")
            .join(F.broadcast(keys), ["band", "value"])
            .select("doc_id", "template", F.explode("window").alias("shingle")))
    sizes = (known.groupBy("template", "licence").agg(F.count("*").alias("size"))
             .join(templates.select("template", "telling"), "template"))
    matches = (near.join(F.broadcast(known.select("template", "shingle")), ["template", "shingle"])
               .distinct().groupBy("doc_id", "template").agg(F.collect_list("shingle").alias("found"))
               .join(F.broadcast(sizes), "template")
               .withColumn("containment", F.size("found") / F.col("size")).where(F.col("containment") >= contained)
               .where((F.size("telling") == 0) | F.arrays_overlap("telling", "found"))
               .groupBy("doc_id").agg(F.collect_list(F.struct("licence", "containment", "found")).alias("matches")))

    def better(m: Column, other: Column) -> Column:
        rank, other_rank = (F.struct(x["containment"], F.size(x["found"])) for x in (m, other))
        return ((other["licence"] != m["licence"]) & (other_rank > rank)
                & (F.size(F.array_except(m["found"], other["found"])) == 0))

    own = F.filter("matches", lambda m: ~F.exists("matches", lambda other: better(m, other)))
    return (matches.select("doc_id", F.explode(own).alias("match")).select("doc_id", "match.licence", "match.containment")
            .groupBy("doc_id", "licence").agg(F.max("containment").alias("containment")))


def licences_query(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(read_table(spark, base, "documents"))
