"""Spelling variants: frequent words that differ by one letter.

All words form a trie, held as a table of edges. A node is a prefix after which
words go on in different ways, and an edge leads to the next such node or to a
word's end. Two words part at a node, so an edit can only happen there. States
(word, node, what is left of the word) take one edit against each other edge of
their node, then follow the table level by level for as long as the rest matches.
A state that reaches the end of a word has found a neighbour.

One edit leaves the first or the second half of a word as it was. Words are thus
also entered backwards, and edited in the later half only, where few words share a
node.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.common import cut, raw_texts
from fundlens.operators.graph import resolve_chains
from fundlens.session import read_table, ship_package
from fundlens.sinks.tables import staged

LETTERS = "[A-Za-zÀ-ÿ]+"
END = "$"  # no letter; closes each word in the trie


def word_counts(docs: DataFrame, pattern: str = LETTERS) -> DataFrame:
    """(word, n) over all texts, lower-cased (A-Z). Counts are summed over each
    batch of documents before they are shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = re.compile(pattern)
        for batch in batches:
            found = Counter()
            for text in raw_texts(batch):
                found.update(word.findall(text.lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array([*found], pa.string()), pa.array([*found.values()], pa.int64())],
                                             ["word", "n"])

    ship_package(docs.sparkSession)
    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes on each word's path (turned, path, at, node) and the edges (node,
    first, label, child, reached) of the trie. An edge to a word's end has no child.

    States start in the second half of their word, and the words they can reach are
    one letter longer at most. So a word enters the trie just before its middle."""
    entered = words.select(F.explode(F.expr("array(struct(false as turned, word as path), struct(true as turned, reverse(word) as path))"))
                           .alias("e")).select("e.turned", F.concat("e.path", F.lit(END)).alias("path"))
    steps = (entered.select("*", F.explode(
                 F.expr("sequence(greatest(cast((length(path) - 1) div 2 as int) - 1, 0), length(path) - 1)")).alias("at"))
             .withColumn("node", F.expr("xxhash64(turned, at, left(path, at))")))
    following = F.expr("substr(path, at + 1, 1)")
    forks = (steps.groupBy("node").agg(F.min(F.ascii(following)).alias("least"), F.max(F.ascii(following)).alias("most"))
             .where("least != most").select("node"))
    after = Window.partitionBy("turned", "path").orderBy("at")
    stops = staged(steps.join(forks, "node").withColumn("child", F.lead("node").over(after))
                   .withColumn("until", F.lead("at").over(after)), words.sparkSession, "trie-nodes")
    edges = staged(stops.select("node", F.expr("substr(path, at + 1, coalesce(until, length(path)) - at)").alias("label"), "child",
                             F.when(F.col("child").isNull(), _word()).alias("reached")).distinct(), words.sparkSession, "trie-edges")
    return stops.select("turned", "path", "at", "node"), edges.withColumn("first", F.expr("left(label, 1)"))


def _word() -> Column:
    """The word that a path was made of."""
    letters = F.expr("left(path, length(path) - 1)")
    return F.when(F.col("turned"), F.reverse(letters)).otherwise(letters)


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """(word, near): all ordered pairs of distinct ``words`` that differ by exactly
    one inserted, deleted or replaced character."""
    stops, edges = _trie(words.select("word").distinct())
    edits = F.expr("""array(struct(substr(left, 2) as left, substr(label, 2) as label),
                            struct(left as left, substr(label, 2) as label),
                            struct(substr(left, 2) as left, label as label))""")
    states = (stops.where("at >= (length(path) - 1) div 2")
              .select("node", _word().alias("word"), F.expr("substr(path, at + 1)").alias("left"))
              .join(edges, "node").where("first != left(left, 1)")
              .select("word", "child", "reached", F.explode(edits).alias("edit"))
              .select("word", "child", "reached", "edit.left", "edit.label"))
    found = None
    while True:
        states = staged(states.where("startswith(left, label)")
                        .select("word", "child", "reached", F.expr("substr(left, length(label) + 1)").alias("left"))
                        .where("(child is null) = (left = '')"), words.sparkSession, "trie-states")
        ended = states.where("child is null").select("word", F.col("reached").alias("near"))
        found = ended if found is None else found.unionByName(ended)
        states = states.where("child is not null")
        if states.isEmpty():
            return found.distinct()
        states = (states.select("word", F.col("child").alias("node"), "left")
                  .join(edges, "node").where("first = left(left, 1)").drop("node", "first"))


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of the frequent words in ``docs``.

    Words are runs of Latin letters of at least ``least_letters`` that occur
    ``least_count`` times or more. ``form`` is the most frequent word one edit away
    (ties: the first in code-point order), if it is at least ``times`` as frequent;
    ``root`` is where forms lead in the end, the word itself if it has none.
    ``n_near`` counts all words one edit away. NULL and empty texts have no words.
    """
    counts = cut(word_counts(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)))
    near = (one_edit_pairs(counts).join(counts.withColumnRenamed("word", "near").withColumnRenamed("n", "near_n"), "near")
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n")))
    common = F.col("form_n") >= times * F.col("n")
    variants = cut(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n")))
    ends = resolve_chains(variants.where("form is not null").select(F.col("word").alias("src"), F.col("form").alias("dst")))
    return (variants.join(ends.select(F.col("src").alias("word"), "canonical"), "word", "left")
            .select("word", "form", F.coalesce("canonical", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants_query(spark: SparkSession, base: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(read_table(spark, base, "documents"))
