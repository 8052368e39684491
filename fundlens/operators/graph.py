"""Iterative graph jobs on edge tables: following alias chains and finding
connected groups. Each round is a join; lineage is cut with reliable
checkpoints in the cluster's checkpoint folder, and the driver only sees the
count that decides whether another round is needed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round's result and cut its lineage (reliable checkpoint)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow src -> dst links to their end.

    ``edges`` has one row per src (columns src, dst). Returns (src, canonical,
    hops): the first value reached that is not a src, and the number of links
    followed; both NULL for a src on, or leading into, a cycle.

    Pointer doubling: every round replaces each unfinished link by the link of
    its target, doubling the distance covered, so a chain of length L needs
    about log2(L) rounds. After the distance exceeds the number of links, an
    unfinished src must be on a path that revisits a node, i.e. a cycle.
    """
    n = edges.count()
    srcs = edges.select(F.col("src").alias("dst"), F.lit(False).alias("_is_src_probe"))
    state = (edges.join(srcs, "dst", "left")
             .select("src", "dst", F.lit(1).alias("hops"),
                     F.col("_is_src_probe").isNull().alias("done")))
    state = _cut(state)
    rounds = max(1, math.ceil(math.log2(n + 1)) + 1)
    for _ in range(rounds):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        nxt = state.select(F.col("src").alias("_via"), F.col("dst").alias("_dst"),
                           F.col("hops").alias("_hops"), F.col("done").alias("_done"))
        todo = state.where(~F.col("done")).join(nxt, F.col("dst") == F.col("_via"))
        stepped = todo.select("src", F.col("_dst").alias("dst"),
                              (F.col("hops") + F.col("_hops")).alias("hops"),
                              F.col("_done").alias("done"))
        state = _cut(state.where(F.col("done")).unionByName(stepped))
    return state.select(
        "src",
        F.when(F.col("done"), F.col("dst")).alias("canonical"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"),
    )


def _lowest(pairs: DataFrame) -> DataFrame:
    """Add ``low`` to each (u, v) pair: the smallest of u and all its v."""
    low = pairs.groupBy("u").agg(F.min("v").alias("low"))
    return (pairs.join(low, "u")
            .select("u", "v", F.least("u", "low").alias("low")))


def connected_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected group.

    ``nodes`` has column node; ``edges`` has (a, b), undirected. Returns
    (node, label). Edges with a NULL end link nothing.

    Each round rewires the edges twice: every node's larger neighbours, then
    its smaller ones, are tied to the smallest node it knows. The longest path
    shrinks by a constant factor, so rounds grow with its logarithm. The loop
    ends when a round leaves the edges as they were: by then each node is tied
    to its group's smallest node alone. Minima combine before the shuffle, so
    a node with many neighbours sends one row per task for them.
    """
    links = _cut(edges.where(F.col("a") != F.col("b"))
                 .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                 .distinct())
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        upper = (_lowest(both).where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lower = _lowest(upper)
        lower = (lower.select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(lower.select("u", F.col("low").alias("v")))
                 .where(F.col("u") != F.col("v")))
        links = _cut(lower.distinct())
    labels = links.select(F.col("u").alias("node"), F.col("v").alias("_root"))
    return (nodes.select("node").distinct().join(labels, "node", "left")
            .select("node", F.coalesce("_root", "node").alias("label")))
