"""Mixing document sources to target weights.

Every source gets a target number of words. Its documents are then repeated or
left out so that the words taken meet the target. A document of a source that
should contribute x times its size is taken floor(x) times, plus once more with
probability x - floor(x).

The extra copies are not drawn independently, which would miss the target by
the luck of the draw. They are settled by pivotal rounding: two documents trade
words, a random amount that keeps both expected values, until one of them is in
or out for certain. The other goes on to meet the next. Blocks of documents do
this in parallel, one undecided document per block goes up to the next level,
and so on until a single one per source is left. The words taken from a source
thus miss its target by less than one document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.common import BLANKS, broadcast_if_small, cut
from fundlens.session import read_table

BLOCK = 64
UNIT = "struct<mass:double,p:double,doc_id:bigint,size:bigint,settled:boolean>"


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    words = F.array_remove(F.split(text, BLANKS), "")
    return F.when(F.col(text).isNull(), 0).otherwise(F.size(words)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, units, target) per source of ``sizes``.

    Sources in code-point order, NULL last, take ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source; what
    a full source leaves over goes to the others by weight. Sources sorted by
    how soon they fill up form a prefix of full ones, so one running sum finds
    the common level. This handles one row per source, not per document.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("units"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    weighted = (by_source.withColumn("weight", F.get(table, turn % len(weights)))
                .withColumn("cap", most * F.col("source_size")))
    every = Window.partitionBy()
    fuller = (Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
              .rowsBetween(Window.unboundedPreceding, -1))
    def earlier(name: str) -> Column:
        return F.coalesce(F.sum(name).over(fuller), F.lit(0.0))
    level = ((share * F.sum("source_size").over(every) - earlier("cap"))
             / (F.sum("weight").over(every) - earlier("weight")))
    return (weighted.withColumn("level", level)
            .withColumn("level", F.max("level").over(every))
            .select("source", "source_size", "units",
                    F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def _coin(a: Column, b: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the two documents and the seed."""
    bits = F.xxhash64(a["doc_id"], a["size"], b["doc_id"], b["size"], F.lit(seed))
    return F.shiftrightunsigned(bits, 11) / float(1 << 53)


def _meet(state: Column, b: Column, seed: int) -> Column:
    """One pivotal step between the undecided document of ``state`` and ``b``."""
    a = state["open"]
    rise = F.least((1 - a["p"]) * a["mass"], b["p"] * b["mass"])
    fall = F.least(a["p"] * a["mass"], (1 - b["p"]) * b["mass"])

    def unit(x: Column, p: Column, settled: bool) -> Column:
        return F.struct(x["mass"].alias("mass"), p.cast("double").alias("p"), x["doc_id"].alias("doc_id"),
                        x["size"].alias("size"), F.lit(settled).alias("settled"))

    def outcome(done: Column, left: Column) -> Column:
        return F.struct(F.concat(state["done"], F.array(done)).alias("done"), left.alias("open"))

    def after(x: Column, moved: Column) -> Column:
        return F.least(F.greatest(x["p"] + moved / x["mass"], F.lit(0.0)), F.lit(1.0))

    # The chance of each direction is in inverse proportion to its length.
    rises = _coin(a, b, seed) * (rise + fall) < fall
    return (F.when(rises & ((1 - a["p"]) * a["mass"] <= b["p"] * b["mass"]),
                   outcome(unit(a, F.lit(1), True), unit(b, after(b, -rise), False)))
            .when(rises, outcome(unit(b, F.lit(0), True), unit(a, after(a, rise), False)))
            .when(a["p"] * a["mass"] <= (1 - b["p"]) * b["mass"],
                  outcome(unit(a, F.lit(0), True), unit(b, after(b, fall), False)))
            .otherwise(outcome(unit(b, F.lit(1), True), unit(a, after(a, -fall), False))))


def _settle_blocks(units: DataFrame, seed: int) -> DataFrame:
    """Let the documents of each (source, block) meet; one stays undecided."""
    members = F.sort_array(F.collect_list(F.struct("mass", "p", "doc_id", "size", F.lit(False).alias("settled"))
                                          .cast(UNIT)), asc=False)
    start = F.struct(F.array().cast(f"array<{UNIT}>").alias("done"), F.element_at("members", 1).alias("open"))
    state_type = f"struct<done:array<{UNIT}>,open:{UNIT}>"
    met = F.aggregate(F.slice("members", F.lit(2), F.size("members") - 1), start.cast(state_type),
                      lambda s, x: _meet(s, x, seed).cast(state_type))
    return (units.groupBy("source", "block").agg(members.alias("members"))
            .select("source", "block", met.alias("met"))
            .select("source", "block", F.explode(F.concat("met.done", F.array("met.open"))).alias("unit"))
            .select("source", "block", "unit.*"))


def document_copies(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                    most: float = 2.0, seed: int = 42) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for each distinct
    (doc_id, source, size) of ``sizes``.

    Rows that repeat all three are settled together and each take the same
    number of copies. Documents without words take none. Choices depend only on
    the documents and the seed, so a rerun gives the same mix however the table
    is partitioned.
    """
    targets = cut(source_targets(sizes, weights, share, most))
    rate = F.try_divide("target", F.col("source_size"))
    shared = broadcast_if_small(targets, "source").withColumnRenamed("source", "of_source")
    units = (sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("repeats"))
             .join(shared, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
             .withColumn("rate", F.when(F.col("size") > 0, rate).otherwise(0.0)))
    units = cut(units.withColumn("whole", F.floor(F.col("rate") + 1e-9))
                .withColumn("p", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0))))

    blocks = F.ceil(F.col("units") / BLOCK)
    left = units.where("p > 0").select(
        "source", F.pmod(F.xxhash64("doc_id", "size"), blocks).alias("block"), "doc_id", "size",
        (F.col("size") * F.col("repeats")).cast("double").alias("mass"), "p")
    most_blocks = targets.agg(F.max(blocks)).first()[0] or 1
    settled = []
    while True:
        level = cut(_settle_blocks(left, seed))
        settled.append(level.where("settled"))
        left = level.where("not settled")
        if most_blocks <= 1:
            break
        most_blocks = -(-most_blocks // BLOCK)
        left = left.withColumn("block", F.floor(F.col("block") / BLOCK)).drop("settled")
    # The last document of a source goes to the nearer side.
    settled.append(left.withColumn("p", F.round("p")))
    extra = reduce(DataFrame.unionByName, settled).select(
        F.col("doc_id").alias("_d"), F.col("source").alias("_s"), F.col("size").alias("_n"), F.col("p").alias("_extra"))
    same = (F.col("doc_id").eqNullSafe(F.col("_d")) & F.col("source").eqNullSafe(F.col("_s"))
            & (F.col("size") == F.col("_n")))
    return units.join(extra, same, "left").select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + F.coalesce("_extra", F.lit(0.0))).cast("int").alias("copies"))


def _with_copies(rows: DataFrame, copies: DataFrame, size: Column) -> DataFrame:
    plan = copies.select(*[F.col(c).alias(f"_llm_{c}") for c in copies.columns])
    return rows.join(plan, rows["doc_id"].eqNullSafe(F.col("_llm_doc_id"))
                     & rows["source"].eqNullSafe(F.col("_llm_source")) & (size == F.col("_llm_size")))


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size in words) of every row, stored once."""
    return cut(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count("text").alias("size")))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it (or left
    out). Options are those of ``document_copies``. An empty table stays empty."""
    copies = document_copies(document_sizes(docs), **options).where("copies > 0")
    return (_with_copies(docs, copies, word_count("text"))
            .withColumn("_llm_copy", F.explode(F.sequence(F.lit(1), F.col("_llm_copies"))))
            .select(docs.columns))


def source_mix_query(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of all documents takes from each: sources weigh 5, 2, 1
    in turn, the mix has 150% of all words, and no source is more than doubled."""
    sizes = document_sizes(read_table(spark, base, "documents"))
    return _with_copies(sizes, document_copies(sizes), F.col("size")).select(
        "doc_id", "source", "size", F.col("_llm_source_size").alias("source_size"),
        F.col("_llm_target").alias("target"), F.col("_llm_copies").alias("copies"),
        (F.col("size") * F.col("_llm_copies")).alias("taken"))
