"""Benchmark items inside training documents, found by a containment search on word shingles.

An item is short and a document may be long, so their Jaccard similarity says little; what counts is
the share of the item's shingles that the document contains. Items are partitioned by size, and each
keeps its k smallest shingle hashes, with k such that a document with 80 % of the item's shingles must
contain one of them. The search so misses nothing. Candidates are checked on all shingles.

A document's shingles are not all hashed for this: each kept shingle is looked up by its longest word,
and only where that word stands in the document is the run of words around it compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.llm.scratch import Scratch

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Rows of kept shingles up to which they are sent to every executor (about 100 bytes each). Beyond
#: that, documents and items meet by a shuffle on the word.
BROADCAST_ROWS = 500_000


def words_of(text: Column) -> Column:
    """Runs of letters and digits in small letters; all that isn't ASCII counts as letters."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    return F.array_remove(words, "")


def _runs(words: Column, size: Column) -> Column:
    """Every run of ``size`` words, as structs of its place and hash."""
    last = F.size(words) - size
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(words, i + 1, size)).alias("hash")))


def item_shingles(benchmark: DataFrame) -> DataFrame:
    """(item_id, size, words, shingles): an item of fewer than five words has one shingle of all of them."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    items = items.withColumn("size", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
    return items.withColumn("shingles", F.array_distinct(F.transform(_runs(F.col("words"), F.col("size")), lambda r: r["hash"])))


def smallest_shingles(items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(anchor, offset, size, hash, item_id) of the shingles that stand for an item.

    Items are partitioned by their number of shingles into (2^(p-1), 2^p]. A document may lack up to
    ``1 - min_containment`` of the partition's largest size, so one shingle more than that is kept.
    """
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("shingles"))))
    keep = (F.floor(largest * (1 - min_containment) + 1e-9) + 1).cast("int")
    chosen = items.withColumn("kept", F.slice(F.array_sort("shingles"), F.lit(1), keep))
    runs = chosen.select("item_id", "size", "words", "kept", F.explode(_runs(F.col("words"), F.col("size"))).alias("run"))
    runs = runs.where(F.array_contains("kept", F.col("run.hash"))).withColumn("run_words", F.slice("words", F.col("run.at") + 1, F.col("size")))
    anchor = F.array_max(F.transform("run_words", lambda w: F.struct(F.length(w).alias("length"), w.alias("word"))))["word"]
    runs = runs.withColumn("anchor", anchor)
    return runs.select("anchor", (F.array_position("run_words", F.col("anchor")) - 1).cast("int").alias("offset"), "size", F.col("run.hash").alias("hash"), "item_id").distinct()


def surroundings(placed: DataFrame) -> DataFrame:
    """``placed`` (doc_id, doc_words, at, anchor) with no more words than a shingle around the anchor can have.

    This is what a shuffle by word should carry, not a text's words once for each of them.
    """
    before = F.least("at", F.lit(SHINGLE_WORDS - 1))
    around = F.slice("doc_words", F.col("at") - before + 1, before + SHINGLE_WORDS)
    return placed.select("doc_id", around.alias("doc_words"), before.alias("at"), "anchor")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, item_shingles, shared_shingles, containment) of every item that a document holds.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored. A document
    holds an item if it contains at least 80 % of the item's distinct five-word shingles. Null and
    empty texts hold nothing and are held by nothing. Rows that repeat a doc_id count as one document,
    those that repeat an item_id as one item each; each pair is returned once, with its highest share.
    """
    scratch = Scratch(docs.sparkSession, "benchmark_overlap")
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    items = scratch.keep(item_shingles(benchmark.select("item_id", "text")), "items")
    keys = scratch.keep(smallest_shingles(items, min_containment), "keys")
    placed = docs.select("doc_id", words_of(F.col("text")).alias("doc_words")).select("doc_id", "doc_words", F.posexplode("doc_words").alias("at", "anchor"))
    if keys.count() <= BROADCAST_ROWS:
        keys = F.broadcast(keys)
    else:
        placed = surroundings(placed)
    found = placed.join(keys, "anchor").where(
        (F.col("at") >= F.col("offset"))
        & (F.xxhash64(F.slice("doc_words", F.greatest(F.col("at") - F.col("offset"), F.lit(0)) + 1, F.col("size"))) == F.col("hash"))
    )
    candidates = scratch.keep(found.select("doc_id", "item_id").distinct(), "candidates")

    texts = docs.join(candidates, "doc_id").select("doc_id", "item_id", words_of(F.col("text")).alias("doc_words"))
    both = texts.join(items.select("item_id", "size", "shingles"), "item_id")
    held = F.transform(_runs(F.col("doc_words"), F.col("size")), lambda r: r["hash"])
    counted = both.select("doc_id", "item_id", F.size("shingles").alias("n"), F.size(F.array_intersect("shingles", held)).alias("shared"))
    shares = counted.withColumn("containment", F.col("shared") / F.col("n")).where(F.col("containment") >= min_containment)
    best = shares.groupBy("doc_id", "item_id").agg(F.max(F.struct("containment", "n", "shared")).alias("b"))
    return best.select("doc_id", "item_id", F.col("b.n").alias("item_shingles"), F.col("b.shared").alias("shared_shingles"), "b.containment")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Rows without a doc_id stay."""
    held = benchmark_overlaps(docs, benchmark).select(F.col("doc_id").alias("_held")).distinct()
    return docs.join(held, docs["doc_id"] == held["_held"], "left_anti")
