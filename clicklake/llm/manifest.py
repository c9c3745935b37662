"""A manifest that proves, document by document, what a data set held when it was published.

Every document is a leaf of a Merkle tree. The leaves of a language form one tree, in order of their
doc_id, and the trees' roots form another, so one digest stands for the whole data set. The manifest
is a store of records, each under the digest of what it holds: the digests of its up to eight children.

To prove documents, requests descend from the root together. The digits of a leaf's rank, to the base of
eight, say which child to follow; the other children are collected on the way. Read backwards, these
segments lead from the leaf to the root. Requests share their way as long as their digits agree, so a
step costs as many rows as it reaches records, not as there are documents.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.llm.scratch import Scratch

DIGIT_BITS = 3
FANOUT = 1 << DIGIT_BITS
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


class Manifest(NamedTuple):
    leaves: DataFrame  #: (tree, rank, doc_id, digest)
    records: list[DataFrame]  #: (digest, children) of all languages' trees, by height above the leaves
    roots: DataFrame  #: (tree, rank, leaves, digest) of every language, and how many leaves it has
    root_records: list[DataFrame]  #: (digest, children) of the tree over the languages' roots
    root: DataFrame  #: one row (tree, leaves, digest), none for an empty data set


def encoded(column: str) -> Column:
    """A value with its length in bytes before it, so that values beside each other can't be read in another way."""
    text = F.col(column).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digests(docs: DataFrame) -> DataFrame:
    """(tree, lang, doc_id, digest) of every row, from all of LEAF_COLUMNS."""
    return docs.select(encoded("lang").alias("tree"), "lang", "doc_id", F.sha2(F.concat(*map(encoded, LEAF_COLUMNS)), 256).alias("digest"))


def _ranked(rows: DataFrame, order: list[str], scratch: Scratch, name: str) -> DataFrame:
    """``rows`` with their rank within their tree, and the tree's number of leaves.

    The rows are sorted over all tasks. Only one row per task and tree is counted up in one place.
    """
    placed = scratch.keep(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), name)
    part = F.shiftright("at", 33).alias("part")  # the id's upper bits say which task sorted the row
    parts = placed.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    parts = parts.select("tree", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("leaves"))
    return placed.withColumn("part", part).join(parts, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _grow(nodes: DataFrame, scratch: Scratch, name: str) -> tuple[list[DataFrame], DataFrame]:
    """The records above ``nodes`` (tree, leaves, rank, digest) level by level, and each tree's root."""
    columns = ["tree", "leaves", "rank", "digest"]
    widest = nodes.agg(F.max("leaves")).first()[0] or 0
    records, width, roots = [], 1, nodes.where("leaves = 1").select(columns)
    while width < widest:
        runs = nodes.where(F.col("leaves") > width).groupBy("tree", "leaves", F.shiftright("rank", DIGIT_BITS).alias("rank"))
        children = runs.agg(F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children"))
        width *= FANOUT
        nodes = scratch.keep(children.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), f"{name}_{width}")
        records.append(nodes.select("digest", "children"))
        roots = roots.unionAll(nodes.where(F.col("leaves") <= width).select(columns))
    return records, roots


def build_manifest(docs: DataFrame, scratch: Scratch) -> Manifest:
    """The manifest of ``docs``, which has LEAF_COLUMNS; other columns are ignored.

    A null lang forms a tree of its own, before the others. Rows without a doc_id come first in their tree, and
    rows that repeat one are in order of their digests.
    """
    leaves = _ranked(leaf_digests(docs).drop("lang"), ["tree", "doc_id", "digest"], scratch, "leaves")
    records, roots = _grow(leaves, scratch, "records")
    langs = leaf_digests(docs).select("tree", "lang").distinct()
    named = roots.select("tree", "leaves", "digest").join(langs, "tree")
    named = named.select(F.lit("").alias("tree"), "lang", F.struct("tree", "leaves").alias("below"), "digest")
    ranked = scratch.keep(_ranked(named, ["lang"], scratch, "langs"), "roots")
    root_records, root = _grow(ranked, scratch, "root_records")
    return Manifest(leaves, records, ranked.select("below.tree", "rank", "below.leaves", "digest"), root_records, root)


def _descend(heads: DataFrame, records: list[DataFrame], requests: DataFrame) -> DataFrame:
    """(head, path, item) for every row of ``requests`` (tree, rank, item): its way down from the tree's root.

    ``heads`` has each tree's root (tree, leaves, digest), the ``path`` that leads to it, and a value ``head``
    to hand on. A path is an array of steps, each with the digests left and right of the child taken.
    """
    wanted = requests.groupBy("tree", F.shiftright("rank", DIGIT_BITS).alias("rank")).agg(F.collect_list(F.struct(F.col("rank").bitwiseAND(FANOUT - 1).cast("int").alias("digit"), "item")).alias("items"))
    prefixes = [wanted.select("tree", "rank")]
    for _ in records[2:]:
        prefixes.append(prefixes[-1].select("tree", F.shiftright("rank", DIGIT_BITS).alias("rank")).distinct())

    def step(digit: Column) -> Column:
        left = F.array_join(F.slice("children", F.lit(1), digit), "")
        return F.struct(left.alias("left"), F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("right"))

    columns = ["tree", "head", "path", "rank", "digest"]
    heads = heads.withColumn("rank", F.lit(0).cast("long"))
    at = heads.where("false").select(columns)
    for height in range(len(records), 0, -1):
        entering = heads.where((F.col("leaves") > FANOUT ** (height - 1)) & (F.col("leaves") <= FANOUT**height))
        opened = at.unionAll(entering.select(columns)).join(records[height - 1].dropDuplicates(["digest"]), "digest")
        if height > 1:
            below = opened.select("tree", "head", "path", "rank", "children", F.posexplode("children").alias("digit", "digest"))
            at = below.select("tree", "head", F.concat("path", F.array(step(F.col("digit")))).alias("path"), (F.col("rank") * FANOUT + F.col("digit")).alias("rank"), "digest")
            at = at.join(prefixes[height - 2], ["tree", "rank"], "left_semi").select(columns)
        else:
            at = opened.select("tree", "head", "path", "rank", "children")
    alone = heads.where("leaves = 1").select("tree", "head", "path", "rank", F.lit(None).cast("array<string>").alias("children"))
    parents = at.select(alone.columns).unionAll(alone) if records else alone
    found = parents.join(wanted, ["tree", "rank"]).select("head", "path", "children", F.explode("items").alias("i"))
    last = F.when(F.col("children").isNull(), F.array().cast("array<struct<left: string, right: string>>")).otherwise(F.array(step(F.col("i.digit"))))
    return found.select("head", F.concat("path", last).alias("path"), "i.item")


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Whether each delivered document is the one in the manifest, with the proof.

    ``docs`` has LEAF_COLUMNS. Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified). ``leaf``,
    ``subroot`` and ``root`` are the manifest's digests, and ``proof_sha256`` that of all digests beside the way from
    the leaf to the root. ``folded_root`` is what the delivered document and these digests give. A document that
    isn't in the manifest has nulls and isn't verified. Rows are matched by doc_id; those that repeat one, in order
    of their digests.
    """
    once = Window.partitionBy("doc_id").orderBy("digest")
    published = manifest.leaves.select(F.col("doc_id").alias("id"), "tree", "rank", F.col("digest").alias("leaf"), F.row_number().over(once).alias("times"))
    delivered = leaf_digests(docs).select("doc_id", F.col("digest").alias("given"), F.row_number().over(once).alias("nth"))
    both = delivered.join(published, delivered["doc_id"].eqNullSafe(published["id"]) & (F.col("nth") == F.col("times")), "left")
    none = F.array().cast("array<struct<left: string, right: string>>")

    top = manifest.root.select("tree", "leaves", "digest", none.alias("path"), F.col("digest").alias("head"))
    below = manifest.roots.select(F.lit("").alias("tree"), "rank", F.struct("tree", "leaves", "digest").alias("item"))
    heads = _descend(top, manifest.root_records, below).select("item.tree", "item.leaves", "item.digest", "path", F.struct(F.col("item.digest").alias("subroot"), F.col("head").alias("root")).alias("head"))
    requests = both.where("leaf is not null").select("tree", "rank", F.struct("doc_id", "leaf", "given").alias("item"))
    proven = _descend(heads, manifest.records, requests).withColumn("way", F.reverse("path"))
    siblings = F.array_join(F.transform("way", lambda s: F.concat(s["left"], s["right"])), "")
    folded = F.aggregate("way", F.col("item.given"), lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))
    proven = proven.select("item.doc_id", "item.leaf", "head.subroot", "head.root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
    unknown = both.where("leaf is null").select("doc_id", *(F.lit(None).cast("string").alias(c) for c in proven.columns[1:]))
    return proven.unionAll(unknown).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
