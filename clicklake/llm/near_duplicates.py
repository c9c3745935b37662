"""Groups of near-duplicate documents by the probability Jaccard of their weighted word shingles.

1. Each text is reduced to a ProbMinHash sketch: every shingle sends a Poisson process of arrivals,
   at a rate equal to its count, to random registers; a register keeps its earliest arrival. A
   shingle's process ends once it is later than every register, so a sketch costs little more than
   one step a shingle. Texts with the same words in the same order are merged by a 128-bit digest.
2. Runs of registers form bands. Texts that share a band are candidates. In a crowded band each is
   first compared with two pivots, not with every other text, so a group of n near copies costs about n
   comparisons.
3. Comparisons count shared shingles exactly.
4. Verified links are joined into groups by connected components.
5. Where a crowded band still holds several groups, its texts are described by how they differ from the band's pivot. If
   two texts are alike but not both like the pivot, they have differences from it in common, such as the same edit. They
   meet by the rarest of these, so many that no such pair is missed; two that are like the pivot are linked already.
   Texts far from the pivot meet by their own rarest shingles in the same way. So near copies with edits of their own
   don't meet each other, and all pairs of a band are decided in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.components import connected_components
from clicklake.llm.scratch import Scratch
from clicklake.llm.words import chunks, mix, powers, shingles

MIN_SIMILARITY = 0.8
BANDS = 20
BAND_REGISTERS = 5
#: Texts in a band up to which all are compared with each other.
SMALL_BAND = 8
#: Texts less similar than NEAR_PIVOT to their band's pivot are compared by their own shingles, those more similar than
#: FAR_FROM_PIVOT by their differences from it. As these overlap by 1 - MIN_SIMILARITY, two similar texts share one way.
NEAR_PIVOT, FAR_FROM_PIVOT = 0.6, 0.4

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MAX = (1 << 64) - 1
_LOW = np.uint64(0xFFFFFFFF)


def weighted_shingles(text: np.ndarray, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, count) of the distinct shingles of each text, in order of text and hash."""
    order = np.lexsort((hashed, text))
    text, hashed = text[order], hashed[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashed[1:] != hashed[:-1])
    at = np.flatnonzero(new)
    return text[at], hashed[at], np.diff(np.append(at, len(text)))


def sketch(texts: int, text: np.ndarray, hashed: np.ndarray, weight: np.ndarray, registers: int) -> np.ndarray:
    """The shingle (its hash's low half) that arrives first in each register, per text.

    Two texts agree in a register with a probability equal to their probability Jaccard similarity.
    """
    first = np.full((texts, registers), np.iinfo(np.uint64).max, np.uint64)  # arrival time, then shingle
    flat = first.reshape(-1)
    time = np.zeros(len(hashed), np.float64)
    step = 0
    while len(hashed):
        draw = mix(hashed + np.uint64(step * int(_GOLDEN) & _MAX))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weight
        register = (mix(draw ^ _GOLDEN) % np.uint64(registers)).astype(np.int64)
        bits = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        np.minimum.at(flat, text * registers + register, bits | (hashed & _LOW))
        latest = first.max(axis=1) | _LOW
        alive = bits <= latest[text]
        text, hashed, weight, time = text[alive], hashed[alive], weight[alive], time[alive]
        step += 1
    return first & _LOW


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id")
        for row, words in chunks(batch.column("text")):
            n = words.texts
            owner, _, hashed = shingles(words)
            owner, hashed, weight = weighted_shingles(owner, hashed)
            registers = sketch(n, owner, hashed, weight, BANDS * BAND_REGISTERS).reshape(n, BANDS, BAND_REGISTERS)
            band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS))
            for r in range(BAND_REGISTERS):
                band = mix(band * _GOLDEN + registers[:, :, r])
            at = np.arange(len(words.hash)) - words.first[words.text]
            digests = []
            for base in (_GOLDEN, np.uint64(0xD1342543DE82EF95)):
                sums = np.zeros(len(words.hash) + 1, np.uint64)
                np.cumsum(words.hash * powers(base, int(at.max(initial=0)) + 1)[at], out=sums[1:])
                digests.append(mix(sums[words.first[1:]] - sums[words.first[:-1]]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(row, n),
                    pa.array(digests[0]),
                    pa.array(digests[1]),
                    pa.array(np.bincount(owner, weight, n).astype(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), band.reshape(-1).view(np.int64)),
                ],
                names=["doc_id", "d1", "d2", "size", "bands"],
            )


def _shingle_set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles as sorted 64-bit numbers; a repeated shingle gets a number for each time."""
    for batch in batches:
        ids = batch.column("doc_id")
        for row, words in chunks(batch.column("text")):
            owner, _, hashed = shingles(words)
            order = np.lexsort((hashed, owner))
            owner, hashed = owner[order], hashed[order]
            new = np.ones(len(owner), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (hashed[1:] != hashed[:-1])
            runs = np.flatnonzero(new)
            nth = np.arange(len(owner)) - np.repeat(runs, np.diff(np.append(runs, len(owner))))
            numbered = hashed + nth.astype(np.uint64) * _GOLDEN
            first = np.searchsorted(owner, np.arange(words.texts + 1))
            sets = [np.sort(numbered[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([ids.slice(row, words.texts), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def _compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = np.zeros(batch.num_rows)
        for i, (a, b) in enumerate(zip(batch.column("a_set"), batch.column("b_set"), strict=True)):
            x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            if min(len(x), len(y)) >= MIN_SIMILARITY * max(len(x), len(y)) > 0:
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = np.count_nonzero(both[1:] == both[:-1])
                alike[i] = shared / (len(both) - shared)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(alike)], names=["a", "b", "similarity"])


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, group_id, copies) for every row of ``docs`` (doc_id, text; other columns are ignored).

    ``group_id`` is the least doc_id among the documents that are linked, directly or through others,
    by a weighted Jaccard similarity of five-word shingles of at least 0.8. ``copies`` counts the
    documents with the same words. Texts without words, null ones included, form one group. Rows
    without a doc_id are left out, and repeated rows stay. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "near_duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    sketches = scratch.keep(docs.mapInArrow(_sketch_batches, "doc_id long, d1 long, d2 long, size long, bands array<long>"), "sketches")
    texts = sketches.groupBy("d1", "d2").agg(F.min("doc_id").alias("doc"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    texts = scratch.keep(texts, "texts")
    members = scratch.keep(shared_bands(texts.select("doc", F.explode("bands").alias("band"))), "members")
    pivots = scratch.keep(crowd_pivots(members), "pivots")
    pairs = scratch.keep(candidate_pairs(members, pivots), "pairs")

    # The texts are shuffled at any size, so that a run's cost follows its input.
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = docs.join(wanted.hint("merge"), "doc_id", "left_semi").mapInArrow(_shingle_set_batches, "doc_id long, shingles binary")
    sets = scratch.keep(sets, "shingle_sets")
    groups = connected_components(_links(pairs, sets), scratch)

    open_ = scratch.keep(_between_groups(pivots.where("typical").select("doc", "pivot"), groups), "open")
    if not open_.isEmpty():
        rest = scratch.keep(rarest_differences(_with_pivots(open_, sets)), "differences")
        more = scratch.keep(pairs_between_groups(rest).join(pairs, ["a", "b"], "left_anti"), "more_pairs")
        known = groups.select(F.col("node").alias("src"), F.col("component").alias("dst"))
        groups = connected_components(known.unionAll(_links(more, sets)), scratch, "all_components")

    classes = texts.join(groups, texts["doc"] == groups["node"], "left").select("d1", "d2", F.coalesce("component", "doc").alias("group_id"), "copies")
    return sketches.select("doc_id", "d1", "d2").join(classes, ["d1", "d2"]).select("doc_id", "group_id", "copies")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(src, dst) of the pairs (a, b) whose shingles are alike."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set")).hint("merge")
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set")).hint("merge")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "a_set", "b_set")
    alike = both.mapInArrow(_compare_batches, "a long, b long, similarity double").where(F.col("similarity") >= MIN_SIMILARITY)
    return alike.select(F.col("a").alias("src"), F.col("b").alias("dst"))


def _between_groups(pivots: DataFrame, groups: DataFrame) -> DataFrame:
    """(doc, pivot, component) of the texts (doc, pivot) whose pivot has texts of several groups."""
    labelled = pivots.join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    several = labelled.groupBy("pivot").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi").select("pivot")
    return labelled.join(several, "pivot").select("doc", "pivot", "component")


def _difference_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What tells each text from its pivot, one row for each shingle that only one of them has.

    With x and y shingles in two texts and d in only one of them, they are alike if d <= (x + y) / 9. The differences of two
    texts from a pivot therefore share at least half of what is beyond that. ``least`` is how many a text shares
    with any other that it has to meet if one of both isn't like the pivot, ``least_half`` if the other one isn't.
    """
    names = ["band", "crowd", "doc", "component", "size", "like_pivot", "least", "least_half"]
    kinds = [pa.int64()] * 5 + [pa.bool_()] + [pa.int64()] * 2
    for batch in batches:
        docs, pivots, components = (np.asarray(batch.column(c)) for c in ("doc", "pivot", "component"))
        elements, counts, facts = [np.zeros(0, np.uint64)], [], []
        for i, (a, b) in enumerate(zip(batch.column("doc_set"), batch.column("pivot_set"), strict=True)):
            x, p = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            own, missing = np.setdiff1d(x, p, assume_unique=True), np.setdiff1d(p, x, assume_unique=True)
            d, shared = len(own) + len(missing), len(x) - len(own)
            similarity = shared / max(d + shared, 1)
            ways = []
            if similarity >= FAR_FROM_PIVOT:
                half = (d + (len(p) - len(x)) / 9) / 2
                ways.append((np.concatenate([own, ~missing]), 1, similarity >= MIN_SIMILARITY, half if similarity >= MIN_SIMILARITY else d - len(x) / 4, half))
            if similarity < NEAR_PIVOT:
                ways.append((x, 2, False, MIN_SIMILARITY * len(x), MIN_SIMILARITY * len(x)))
            for found, way, like, least, half in ways:
                crowd = mix(np.array([pivots[i]], np.int64).view(np.uint64) * _GOLDEN + np.uint64(way))
                elements.append(mix(found * _GOLDEN + crowd))
                counts.append(len(found))
                facts.append((crowd.view(np.int64)[0], docs[i], components[i], len(x), like, max(1, np.ceil(least - 1e-6)), max(1, np.ceil(half - 1e-6))))
        columns = [np.repeat(np.array(c), counts) for c in zip(*facts, strict=True)] or [np.zeros(0)] * 7
        columns = [np.concatenate(elements).view(np.int64), *columns]
        yield pa.RecordBatch.from_arrays([pa.array(c).cast(k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _with_pivots(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """The texts (doc, pivot, component) with their own shingles and the pivot's."""
    mine = sets.select(F.col("doc_id").alias("doc"), F.col("shingles").alias("doc_set")).hint("merge")
    theirs = sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("pivot_set")).hint("merge")
    return texts.join(theirs, "pivot").join(mine, "doc").select("doc", "pivot", "component", "doc_set", "pivot_set")


def rarest_differences(texts: DataFrame) -> DataFrame:
    """(band, doc, component, size, like_pivot, half): the differences by which texts with their pivots have to meet.

    They are each text's rarest ones, so many that what is left is too little to be all that two similar texts share.
    Those that no other text has are left out. ``half`` marks those that are enough to meet a text unlike the pivot.
    """
    each = texts.mapInArrow(_difference_batches, "band long, crowd long, doc long, component long, size long, like_pivot boolean, least long, least_half long")
    shared = each.join(each.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band")
    rarest = shared.groupBy("doc", "crowd").agg(
        F.array_sort(F.collect_list(F.struct("n", "band"))).alias("shared"), *[F.first(c).alias(c) for c in ("component", "size", "like_pivot", "least", "least_half")]
    )
    needed = F.slice("shared", F.lit(1), F.greatest(F.size("shared") - F.col("least") + 1, F.lit(0)).cast("int"))
    rows = rarest.select("doc", "component", "size", "like_pivot", (F.size("shared") - F.col("least_half")).alias("last"), F.posexplode(needed).alias("at", "difference"))
    return rows.select("difference.band", "doc", "component", "size", "like_pivot", (F.col("at") <= F.col("last")).alias("half"))


def pairs_between_groups(rarest: DataFrame) -> DataFrame:
    """(a, b) to compare, a < b: texts of different groups that share one of their rarest differences from a pivot."""
    unlike = rarest.where("not like_pivot").select("band", *[F.col(c).alias(f"my_{c}") for c in ("doc", "component", "size", "half")])
    other = rarest.where("half").select("band", "doc", "component", "size", "like_pivot")
    both = unlike.join(other, "band").where("component <> my_component and (like_pivot or (my_half and my_doc < doc))")
    both = both.where(F.least("size", "my_size") >= MIN_SIMILARITY * F.greatest("size", "my_size"))
    return both.select(F.least("doc", "my_doc").alias("a"), F.greatest("doc", "my_doc").alias("b")).distinct()


def rarest_shingles(sets: DataFrame) -> DataFrame:
    """``rarest_differences`` of texts (doc_id, shingles) without a pivot: the shingles of which any similar text has one, too."""
    alone = sets.select(F.col("doc_id").alias("doc"), F.lit(0).cast("long").alias("pivot"), F.col("doc_id").alias("component"), F.col("shingles").alias("doc_set"), F.lit(b"").alias("pivot_set"))
    return rarest_differences(alone)


def shared_bands(banded: DataFrame) -> DataFrame:
    """(doc, weight, band, n): the bands (doc, band) that n texts share; the more crowded a text's bands, the higher its weight."""
    crowded = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    placed = banded.join(crowded, "band").groupBy("doc").agg(F.collect_list(F.struct("band", "n")).alias("bands"), F.sum(F.log2("n")).alias("weight"))
    return placed.select("doc", "weight", F.explode("bands").alias("b")).select("doc", "weight", "b.band", "b.n")


def crowd_pivots(members: DataFrame) -> DataFrame:
    """(doc, pivot, typical): the two texts that each text of a larger band is compared with.

    One is its most typical text, the one whose bands are the most crowded, the other is picked by a hash: a
    typical text is close to all others of its group, and each text meets the pivots of all its bands.
    """
    large = members.where(F.col("n") > SMALL_BAND)
    pivots = large.groupBy("band").agg(F.max_by("doc", F.struct("weight", -F.col("doc"))).alias("first"), F.min_by("doc", F.xxhash64("doc", "band")).alias("second"))
    both = F.array(F.struct(F.col("first").alias("pivot"), F.lit(True).alias("typical")), F.struct(F.col("second").alias("pivot"), F.lit(False).alias("typical")))
    return large.join(pivots, "band").select("doc", F.explode(both).alias("p")).select("doc", "p.pivot", "p.typical").where("doc <> pivot").distinct()


def candidate_pairs(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """(a, b) to compare first, a < b: all texts of a small band with each other, those of larger ones with their pivots."""
    small = members.where(F.col("n") <= SMALL_BAND).groupBy("band").agg(F.array_sort(F.collect_list("doc")).alias("docs"))
    rest = F.transform("docs", lambda x, i: F.transform(F.slice("docs", i + 2, SMALL_BAND), lambda y: F.struct(x.alias("a"), y.alias("b"))))
    near = small.select(F.explode(F.flatten(rest)).alias("p")).select("p.a", "p.b")
    return near.unionAll(pivots.select(F.least("doc", "pivot").alias("a"), F.greatest("doc", "pivot").alias("b"))).distinct()


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without all but one document of each near-duplicate group: the one with the least doc_id.

    Rows without a doc_id stay. Of rows that repeat a kept doc_id, all stay.
    """
    extra = near_duplicate_groups(docs).where("doc_id <> group_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(extra, docs["doc_id"] == extra["_dropped"], "left_anti")
