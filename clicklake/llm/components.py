"""Connected components of an undirected graph, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, label: str = "components") -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst); a component is named by its least node.

    Alternates two steps that keep components as they are and shorten paths: every larger neighbour
    of a node is linked to the node's least neighbour (large star), then every smaller one, with the
    node itself (small star). The graph ends as stars around the least nodes, after about log(n)
    rounds. Both aggregations combine before their shuffle, so a node with very many edges costs one
    row per task; edges are never gathered by node. Null ends, loops and repeated edges are ignored.
    """
    pairs = (
        edges.where("src is not null and dst is not null and src <> dst")
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
    )
    pairs = scratch.keep(pairs, f"{label}_0")
    signature, turn = None, 0
    while True:
        both = pairs.select("u", "v").unionAll(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
        after = small.select("e.u", "e.v").where("u <> v").distinct()
        turn += 1
        kept = scratch.keep(after, f"{label}_{turn}")
        scratch.drop(f"{label}_{turn - 1}")
        pairs = kept
        now = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == signature:
            break
        signature = now
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)
