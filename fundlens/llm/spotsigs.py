"""Document fingerprints by SpotSigs.

Common words such as "the" or "und" occur in running text but hardly in lists,
menus and other page furniture. Each of them is an anchor, and the next few
content words after it form a signature. Where a long stretch has no anchor, as in
languages without a list of anchors, every word starts a signature. The set of a
text's signatures is its fingerprint, and two texts are as alike as their sets by
Jaccard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.common import cut, sha256
from fundlens.session import read_table

CHAIN = 3
#: Characters from which on a run without anchors is long, and a word is read letter
#: by letter, as writing without spaces must be.
LONG_RUN = 60
LONG_WORD = 30
#: Common words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be by for from had has have he in is it of on or she that the they this to was were with
auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von war zu
au aux ce dans de des du elle en est et il la le les ne pas pour que qui sur un une
al con del el ella las lo los más no para por se su una y
""".split()
NO_ID = -(1 << 63)
RANGE_ROWS = 50_000
MOST_RANGES = 1_000


def signatures(text: Column) -> Column:
    """The distinct signatures of a text as sorted 32-bit hashes.

    Anchors are cut out of the text, which leaves runs of content words. A
    signature is the first CHAIN words from the start of a run, reading on into
    the next runs if it is short. The start of the text counts as an anchor, so
    every text with a content word has a signature. In a long run, and in a text that
    is a single run, CHAIN words from every word on form a signature too.
    """
    # Every word gets a space of its own on both sides, so neighbours can both match.
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "  "), F.lit(" "))
    words = "|".join(sorted(set(ANCHORS)))
    pieces = F.filter(F.split(plain, rf" (?:{words}) "), lambda r: F.trim(r) != "")

    def chains(runs: Column) -> Column:
        def chain(run: Column, i: Column) -> Column:
            ahead = [F.coalesce(F.get(runs, i + k), F.lit("")) for k in range(1, CHAIN)]
            return F.hash(F.slice(F.filter(F.split(F.concat_ws(" ", run, *ahead), " +"), lambda w: w != ""), 1, CHAIN))

        def further(run: Column) -> Column:
            words = F.filter(F.split(run, " +"), lambda w: w != "")
            units = F.flatten(F.transform(words, lambda w: F.when(F.length(w) > LONG_WORD, F.split(w, "")).otherwise(F.array(w))))
            each = F.transform(F.array(units), lambda u: F.transform(u, lambda _, i: F.when(
                i <= F.size(u) - CHAIN, F.hash(F.slice(u, i + 1, CHAIN)))))
            return F.filter(F.element_at(each, 1), lambda h: h.isNotNull())

        long = F.filter(runs, lambda r: (F.length(r) > LONG_RUN) | (F.size(runs) == 1))
        return F.concat(F.transform(runs, chain), F.flatten(F.transform(long, further)))

    # The one-element array binds the runs to a name, so they are made only once.
    return F.sort_array(F.array_distinct(F.element_at(F.transform(F.array(pieces), chains), 1)))


def fingerprint_text(found: Column) -> Column:
    """A signature set as text: eight hexadecimal digits per signature."""
    return F.array_join(F.transform(found, lambda s: F.lower(F.lpad(F.hex(s.cast("long").bitwiseAND(
        F.lit(0xFFFFFFFF))), 8, "0"))), "")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; two empty sets are alike.

    No two sets are more alike than the smaller is long relative to the larger,
    so pairs whose lengths rule out ``at_least`` get 0 without a comparison.
    """
    short, long = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (F.when(long == 0, 1.0).when(short < at_least * long, 0.0)
            .otherwise(shared / (F.size(a) + F.size(b) - shared)))


def fingerprint_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, found): documents with equal signature sets form a class,
    named by its smallest doc_id. Rows without a doc_id are left out, and of rows that
    repeat one the smallest set counts. NULL counts as an empty text."""
    found = cut(docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                        signatures(F.coalesce("text", F.lit(""))).alias("found"))
                .groupBy("doc_id").agg(F.min("found").alias("found")))
    return found.join(found.groupBy("found").agg(F.min("doc_id").alias("class_id")), "found").select("doc_id", "class_id", "found")


def similar_classes(classes: DataFrame, at_least: float = 0.8) -> DataFrame:
    """(class_id, other_id, likeness) of all pairs of classes that are alike by
    ``at_least`` (above 0), the smaller id first.

    Sets are partitioned by length, in steps so wide that a set's partners lie in its
    own partition or in a neighbouring one. Within these, two sets can only be alike
    enough if they share one of their rarest signatures, so only sets that do are
    compared. Common signatures, which many documents hold, bring no pairs together.
    """
    sets = cut(classes.where("doc_id = class_id").select("class_id", "found").distinct())
    each = sets.select("class_id", F.explode("found").alias("signature"))
    ranked = (each.join(each.groupBy("signature").agg(F.count("*").alias("held")), "signature")
              .groupBy("class_id").agg(F.sort_array(F.collect_list(F.struct("held", "signature"))).alias("ranked"))
              .withColumn("length", F.size("ranked")))
    least_shared = F.ceil(at_least * F.col("length") - 1e-9).cast("int")
    step = F.floor(F.log("length") / (F.log(F.lit(1 / at_least)) + 1e-9))
    rare = cut(ranked.select("class_id", "length", step.alias("step"),
                             F.explode(F.slice("ranked", 1, F.col("length") - least_shared + 1)["signature"]).alias("signature")))
    shorter = rare.select("signature", F.explode(F.array("step", F.col("step") + 1)).alias("step"),
                          F.col("class_id").alias("a"), F.col("length").alias("a_length"))
    longer = rare.select("signature", "step", F.col("class_id").alias("b"), F.col("length").alias("b_length"))
    once = "(a_length < b_length or a_length = b_length and a < b) and a_length >= b_length * {} - 1e-9".format(at_least)
    pairs = shorter.join(longer, ["signature", "step"]).where(once).select("a", "b").distinct()
    return (pairs.join(sets.select(F.col("class_id").alias("a"), F.col("found").alias("a_found")), "a")
            .join(sets.select(F.col("class_id").alias("b"), F.col("found").alias("b_found")), "b")
            .select(F.least("a", "b").alias("class_id"), F.greatest("a", "b").alias("other_id"),
                    likeness(F.col("a_found"), F.col("b_found"), at_least).alias("likeness"))
            .where(F.col("likeness") >= at_least))


def following_documents(keys: DataFrame) -> DataFrame:
    """(key, next_key, cut) for distinct ``keys``: the next smaller key, and the
    largest one after the smallest.

    Keys are sorted in ranges whose bounds are taken from the data. Each range
    also gets the top key of the range below, so no range needs another.
    """
    total = keys.count()
    ranges = min(MOST_RANGES, total // RANGE_ROWS + 1)
    points = [i / ranges for i in range(1, ranges)]
    row = keys.agg(F.max("key"), *([F.percentile_approx("key", points, 100 * ranges)] if points else [])).first()
    top, bounds = row[0], sorted(set(row[1])) if points else []
    if top is None:
        return keys.select("key", F.col("key").alias("next_key"), "cut")
    limits = F.array(*[F.lit(b) for b in bounds]).cast("array<long>")
    below = F.size(F.filter(limits, lambda b: b < F.col("key")))

    def place(bucket: Column, role: int) -> Column:
        return F.struct(bucket.cast("int").alias("bucket"), F.lit(role).alias("role"))

    places = F.array(place(below, 0),
                     F.when(F.array_contains(limits, F.col("key")), place(below + 1, 1)),
                     F.when(F.col("key") == top, place(F.lit(0), 2)))
    following = F.lead("key").over(Window.partitionBy("bucket").orderBy("role", F.desc("key")))
    return (keys.select("key", "cut", F.explode(F.filter(places, lambda p: p.isNotNull())).alias("place"))
            .select("key", "cut", "place.*").withColumn("next_key", following)
            .where("role = 0").select("key", "next_key", "cut"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each.

    The edit replaces the last third of a text by as much of the beginning of the
    next document in descending order of doc_id (or by all of it, if shorter). The
    last document is followed by the first. Returns, per row, doc_id, the number
    of characters, a digest of the edited text, both fingerprints, and how alike
    the document's fingerprint is to that of its edited copy and to that of the
    next document.

    NULL counts as an empty text, and a NULL doc_id as the smallest. If rows
    repeat a doc_id, the one that sorts first stands for the next document.
    """
    # Both joins below need texts by key and read one and the same shuffle of them.
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    texts = docs.select(key.alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    third = F.floor(F.char_length("text") / 3).cast("int")
    order = following_documents(cut(texts.groupBy("key").agg(F.max(third).alias("cut"))))
    asked = order.select(F.col("key").alias("for_key"), F.col("next_key").alias("key"), "cut")
    ahead = (texts.join(asked, "key")
             .select("for_key", F.struct(F.col("text").substr(F.lit(1), F.col("cut")).alias("head"),
                                         signatures(F.col("text")).alias("found")).alias("ahead"))
             .groupBy(F.col("for_key").alias("key")).agg(F.min("ahead").alias("ahead")))
    length = F.char_length("text")
    edited = F.concat(F.col("text").substr(F.lit(1), length - third), F.col("ahead.head").substr(F.lit(1), third))
    return (texts.join(ahead, "key")
            .select(F.nullif(F.col("key"), F.lit(NO_ID)).alias("doc_id"), length.cast("long").alias("n_chars"), edited.alias("edited"),
                    signatures(F.col("text")).alias("found"), F.col("ahead.found").alias("found_next"))
            .withColumn("found_edited", signatures(F.col("edited")))
            .select("doc_id", "n_chars", sha256(F.col("edited")).alias("edited_sha256"),
                    fingerprint_text(F.col("found")).alias("fingerprint"),
                    fingerprint_text(F.col("found_edited")).alias("edited_fingerprint"),
                    likeness(F.col("found"), F.col("found_edited")).alias("near_edited"),
                    likeness(F.col("found"), F.col("found_next")).alias("near_next")))


def fingerprints_query(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents, tried against edits and other documents."""
    return fingerprint_edits(read_table(spark, base, "documents"))
