"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Anchors are compared with all rows, a block of anchors at a time. The anchors of a block are linked by a
spanning tree with short edges. A row's score at one anchor bounds that at its neighbour in the tree: the two
differ by at most the edge's length times the row's norm. So each task scores the tree from its root on, and
a row again only where the bounds leave it a chance to fall into a window that an anchor still looks for.
The first pass looks for each anchor's positives, the second for negatives in the windows below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklake.llm.scratch import Scratch

POSITIVES = 5
NEGATIVES = 3
#: A negative scores at least and at most so many hundredths of the positive's score.
LOWEST, HIGHEST = 50, 95
#: Components are rounded down to multiples of 1/256, so that scores are whole numbers.
SCALE = 256
#: Anchors that are broadcast at a time: 2 MB for 64 components.
BLOCK = 4096
#: Scores that a task holds at a time.
_SCORES = 1 << 21


class Anchors(NamedTuple):
    """A block of anchors, each after its parent in the tree, and the windows of scores it looks for."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    distance: np.ndarray
    levels: list[np.ndarray]  # the anchors at each depth of the tree
    low: np.ndarray  # (windows, anchors)
    high: np.ndarray


def _matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows of whole numbers; short ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.asarray(column.value_lengths(), np.int64)
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(np.asarray(column.flatten(), np.float64) * SCALE)
    return out


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, parent, distance): the shortest tree, grown from the first vector on. ``parent`` counts in that order."""
    n = len(vectors)
    order, parent, length = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n)
    near, link = np.full(n, np.inf), np.full(n, -1)
    at = 0
    for i in range(n):
        order[i], parent[i], length[i] = at, link[at], near[at] if i else 0.0
        distance = np.sqrt(((vectors - vectors[at]) ** 2).sum(axis=1))
        closer = distance < near
        near[closer], link[closer] = distance[closer], i
        near[order[: i + 1]] = -1.0  # in the tree
        at = int(np.argmin(np.where(near < 0, np.inf, near)))
    return order, parent, length


def _link(block: pa.Table) -> pa.Table:
    order, parent, distance = spanning_tree(_matrix(block["embedding"]))
    linked = block.take(pa.array(order))
    for name, values in (("place", np.arange(len(order))), ("parent", parent), ("distance", distance)):
        linked = linked.append_column(name, pa.array(values))
    return linked


def _anchors(rows: pa.Table) -> Anchors:
    rows = rows.sort_by("place")
    parent = np.asarray(rows["parent"])
    depth = np.zeros(len(parent), np.int64)
    for i, p in enumerate(parent.tolist()):
        depth[i] = depth[p] + 1 if i else 0
    levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1])
    anywhere = np.full((1, len(parent)), np.inf)
    return Anchors(np.asarray(rows["vec_id"]), np.asarray(rows["label"]), _matrix(rows["embedding"]), parent, np.asarray(rows["distance"]), levels, -anywhere, anywhere)


def scores_in_windows(anchors: Anchors, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Scores of ``vectors`` at all anchors; those that can't lie between ``low`` and ``high`` may stay nan."""
    norm = np.sqrt((vectors**2).sum(axis=1)) * (1 + 1e-9)
    exact = np.full((len(anchors.ids), len(vectors)), np.nan)
    least, most = np.full_like(exact, -np.inf), np.full_like(exact, np.inf)
    for depth, some in enumerate(anchors.levels):
        if depth:
            slack = anchors.distance[some, None] * norm + 1e-6
            least[some], most[some] = least[anchors.parent[some]] - slack, most[anchors.parent[some]] + slack
        open_ = np.flatnonzero(((most[some] >= low[some, None]) & (least[some] <= high[some, None])).any(axis=0))
        if len(open_):
            at = np.ix_(some, open_)
            exact[at] = least[at] = most[at] = anchors.vectors[some] @ vectors[open_].T
    return exact


def _search(batches: Iterator[pa.RecordBatch], block: Broadcast, same_label: bool, keep: int) -> Iterator[pa.RecordBatch]:
    """The best ``keep`` rows of this task for each window."""
    anchors: Anchors = block.value
    windows, n = anchors.low.shape
    width = anchors.vectors.shape[1]
    floor = anchors.low.copy()  # no row below can still be among the best
    found = [np.zeros((3, 0)) for _ in range(windows)]  # anchor, row, score
    found_ids = [np.zeros(0, np.int64) for _ in range(windows)]
    for batch in batches:
        ids, labels, vectors = np.asarray(batch.column("vec_id")), np.asarray(batch.column("label")), _matrix(batch.column("embedding"), width)
        step = max(1, _SCORES // n)
        for i in range(0, len(ids), step):
            part = slice(i, i + step)
            scores = scores_in_windows(anchors, vectors[part, :width], floor.min(axis=0), anchors.high.max(axis=0))
            fits = (labels[part] == anchors.labels[:, None]) == same_label
            fits &= ids[part] != anchors.ids[:, None]
            for w in range(windows):
                anchor, row = np.nonzero(fits & (scores >= floor[w][:, None]) & (scores <= anchors.high[w][:, None]))
                if not len(anchor):
                    continue
                anchor, vec_id, score = (np.concatenate(c) for c in ((found[w][0].astype(np.int64), anchor), (found_ids[w], ids[part][row]), (found[w][2], scores[anchor, row])))
                order = np.lexsort((vec_id, -score, anchor))
                anchor, vec_id, score = anchor[order], vec_id[order], score[order]
                rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
                full = rank == keep - 1
                floor[w][anchor[full]] = score[full]
                best = rank < keep
                found[w], found_ids[w] = np.stack([anchor[best], rank[best], score[best]]), vec_id[best]
    for w in range(windows):
        columns = [anchors.ids[found[w][0].astype(np.int64)], np.full(len(found_ids[w]), w), found_ids[w], found[w][2].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "window", "vec_id", "score"])


def _best(vectors: DataFrame, anchors: Anchors, same_label: bool, keep: int) -> DataFrame:
    """(anchor_id, window, rank, vec_id, score): the best ``keep`` rows of all tasks."""
    block = vectors.sparkSession.sparkContext.broadcast(anchors)
    found = vectors.mapInArrow(partial(_search, block=block, same_label=same_label, keep=keep), "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor.

    Both tables have vec_id, embedding (an array of numbers) and label; other columns are ignored. An anchor's
    positives are the five other rows of its label with the highest inner product. For each, the three best rows of
    other labels are returned whose score is 50 to 95 hundredths of the positive's. Equal scores are ordered by
    vec_id. Rows with a null or infinite value, or without any vector, take no part. Missing components at a vector's
    end count as 0, and what goes beyond the anchors' length is ignored. Of anchors that repeat a vec_id one counts; other
    rows that repeat one count each. Scores are exact below 2**53. Without anchors the result is empty.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "hard_negatives")

    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # nan is greater
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("long").alias("label"))
        return rows.where("vec_id is not null and label is not null and embedding is not null").where(finite)

    vectors = usable(vectors)
    anchors = usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.label", "row.embedding")
    blocks = -(-anchors.count() // BLOCK)
    linked = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))))
    linked = scratch.keep(linked.groupBy("block").applyInArrow(_link, "vec_id long, label long, embedding array<double>, block long, place long, parent long, distance double"), "anchors")
    results = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for b in range(blocks):
        rows = linked.where(F.col("block") == b).toArrow()
        if not len(rows):
            continue
        block = _anchors(rows)
        positives = scratch.keep(_best(vectors, block, True, POSITIVES), f"positives_{b}").select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        low, high = np.full((POSITIVES, len(block.ids)), np.inf), np.full((POSITIVES, len(block.ids)), -np.inf)
        by_id = np.argsort(block.ids)
        known = positives.select("anchor_id", "window", "positive_score").toArrow()  # five rows an anchor of this block
        at = np.asarray(known["window"]), by_id[np.searchsorted(block.ids[by_id], np.asarray(known["anchor_id"]))]
        score = np.asarray(known["positive_score"])
        low[at], high[at] = -(-LOWEST * score // 100), HIGHEST * score // 100
        negatives = _best(vectors, block._replace(low=low, high=high), False, NEGATIVES).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        both = negatives.join(positives, ["anchor_id", "window"]).select(results.columns)
        results = results.unionAll(scratch.keep(both, f"negatives_{b}"))
    return results
