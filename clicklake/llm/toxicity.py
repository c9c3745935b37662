"""Toxicity scores by weak supervision.

1. Voters are found in labelled documents: words and beginnings of words that stand in many toxic and
   hardly any clean ones, and a few patterns of style. A voter fires or abstains;
   one more fires where no word does.
2. A generative model estimates, by expectation maximisation, how often each voter fires on toxic and
   on clean documents. Voters that fire together beyond what the class explains count for less.
3. Its posterior labels train a linear classifier on how often the voters' words occur and on the
   text's length. The classifier scores every document.

Everything is fitted on at most ``TRAINING_ROWS`` labelled documents, picked by a hash of their id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.words import Words, chunks

TRAINING_ROWS = 10_000
#: Candidates that the voters are picked from, and the most voters picked.
CANDIDATES, VOTERS = 2_000, 150
#: Toxic documents that a voter must stand in, and how much likelier it must be there than in clean ones.
MIN_DOCUMENTS, MIN_LIFT = 3, 8.0
#: Bytes of a word's beginning that are looked at, besides the whole word (0).
BEGINNINGS = (4, 5, 6, 7)
#: Patterns of style: shouting, pressing, masked swearing, direct address.
PATTERNS = (r"\b[A-Z]{4,}\b.*\b[A-Z]{4,}\b", r"[!?]{3,}", r"\b[A-Za-z][*@#$%]{2,}[A-Za-z]*\b", r"(?i)\byou (?:are|re|all)\b")


class Model(NamedTuple):
    """A linear model over voters' words. ``kinds`` holds the length of each beginning, 0 for whole words."""

    kinds: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray  # one a voter, then one for the text's length
    bias: float


def held_out(doc_id) -> F.Column:
    """Documents that labels are never learned from: a fifth, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def _kinds(words: Words) -> Iterator[tuple[int, np.ndarray]]:
    yield 0, words.hash
    yield from words.prefixes.items()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents that each word and beginning stands in, summed over a part of the texts."""
    for batch in batches:
        toxic = np.asarray(batch.column("toxic"))
        for row, words in chunks(batch.column("text"), BEGINNINGS):
            label = toxic[row : row + words.texts]
            for kind, hashes in _kinds(words):
                order = np.lexsort((words.text, hashes))
                h, t = hashes[order], words.text[order]
                once = np.ones(len(h), bool)
                once[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
                h, positive = h[once], label[t[once]].astype(np.int64)
                first = np.flatnonzero(np.append(True, h[1:] != h[:-1])) if len(h) else np.zeros(0, np.int64)
                total = np.diff(np.append(first, len(h)))
                hits = np.add.reduceat(positive, first) if len(h) else positive
                columns = [np.full(len(first), kind), h[first].view(np.int64), hits, total - hits]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["kind", "hash", "toxic", "clean"])


def occurrences(words: Words, kinds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """How often each feature stands in each text."""
    counts = np.zeros((words.texts, len(hashes)), np.int32)
    for kind, found in _kinds(words):
        columns = np.flatnonzero(kinds == kind)
        if len(columns) and len(found):
            columns = columns[np.argsort(hashes[columns])]
            at = np.minimum(np.searchsorted(hashes[columns], found), len(columns) - 1)
            hit = hashes[columns][at] == found
            np.add.at(counts, (words.text[hit], columns[at[hit]]), 1)
    return counts


def pick_voters(present: np.ndarray, toxic: np.ndarray) -> list[int]:
    """Features that together cover the toxic documents several times.

    Each pick counts the toxic documents it stands in, those covered already for less, so that the
    shared words of a few copied documents don't crowd out words that toxic documents really share.
    """
    weight, picks = np.ones(int(toxic.sum())), []
    hits, misses = present[toxic].astype(np.float64), present[~toxic].sum(axis=0)
    while len(picks) < min(VOTERS, present.shape[1]):
        gain = weight @ hits - misses
        gain[picks] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] < 1:
            break
        picks.append(best)
        weight[hits[:, best] > 0] *= 0.6
    return picks


def posterior_labels(fires: np.ndarray, toxic: np.ndarray, turns: int = 30) -> np.ndarray:
    """Probability of toxicity from the voters alone, by the generative model.

    A voter that abstains says nothing. The labels only set the starting point and the share of toxic
    documents.
    """
    share = toxic.mean()
    belief = np.clip(toxic.astype(np.float64), 0.05, 0.95)
    fires = fires.astype(np.float64)
    for _ in range(turns):
        rates = [(w @ fires + s * 0.5) / (w.sum() + 1) for w, s in ((belief, 0.1), (1 - belief, 0.02))]
        rest = fires - np.outer(belief, rates[0]) - np.outer(1 - belief, rates[1])
        spread = np.sqrt((rest**2).mean(axis=0) + 0.02)  # voters that never err have hardly any rest to compare
        shared = np.abs((rest / spread).T @ (rest / spread)) / len(rest)
        np.fill_diagonal(shared, 0)
        independence = 1 / (1 + np.where(shared > 0.6, shared, 0).sum(axis=0))
        on = np.log(rates[0] / rates[1]) * independence
        odds = np.log(share / (1 - share)) + fires @ on
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 0.1, turns: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w, ridge = np.zeros(x.shape[1]), np.append(np.full(features.shape[1], penalty), 1e-3)
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (target - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def _inputs(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.hstack([np.log1p(counts), np.log1p(lengths)[:, None] / 10])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit on labelled documents that aren't held out. Without both labels the model scores all alike."""
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    usable = usable.where(~held_out("doc_id")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic").cache()  # at most `rows` ids
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    none = Model(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(1), 30.0 if n_toxic > n_clean else -30.0)
    if not n_toxic or not n_clean:
        return none

    counted = texts.mapInArrow(_count_features, "kind long, hash long, toxic long, clean long")
    counted = counted.groupBy("kind", "hash").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    lift = (F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / n_clean)
    strong = counted.where((F.col("toxic") >= MIN_DOCUMENTS) & (lift >= MIN_LIFT))
    found = strong.orderBy(F.desc(F.col("toxic") * F.log(lift)), "kind", "hash").limit(CANDIDATES).collect()
    if not found:
        return none
    kinds, hashes = np.array([r["kind"] for r in found]), np.array([r["hash"] for r in found], np.int64).view(np.uint64)

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in chunks(batch.column("text"), BEGINNINGS):
                counts = occurrences(words, kinds, hashes).astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(row, words.texts), pa.array([c.tobytes() for c in counts], pa.binary()), pa.array(np.diff(words.first)), batch.column("styles").slice(row, words.texts)],
                    names=["toxic", "counts", "words", "styles"],
                )

    styles = F.array(*[F.coalesce(F.col("text").rlike(p), F.lit(False)).cast("int") for p in PATTERNS])
    seen = texts.select("text", "toxic", styles.alias("styles")).mapInArrow(observe, "toxic int, counts binary, words long, styles array<int>").toPandas()
    texts.unpersist()
    toxic = seen["toxic"].to_numpy() == 1
    counts = np.stack([np.frombuffer(c, np.uint16) for c in seen["counts"]])
    picks = pick_voters(counts > 0, toxic)
    if not picks:
        return none
    fires = counts[:, picks] > 0
    silent = ~fires.any(axis=1, keepdims=True)  # votes for clean where no word votes for toxic
    fires = np.hstack([fires, silent, np.stack(seen["styles"].to_list()) > 0])
    belief = posterior_labels(fires, toxic)
    weights, bias = fit_linear(_inputs(counts[:, picks], seen["words"].to_numpy()), belief)
    return Model(kinds[picks], hashes[picks], weights, bias)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text), from 0 to 1."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in chunks(batch.column("text"), BEGINNINGS):
                odds = _inputs(occurrences(words, model.kinds, model.hashes), np.diff(words.first)) @ model.weights + model.bias
                scores = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, words.texts), pa.array(scores)], names=["doc_id", "score"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(apply, "doc_id long, score double")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``, trained on ``labels`` (doc_id, toxic).

    ``predicted`` is 1 from a score of 0.5 on. Null and empty texts are scored as texts without words.
    Repeated rows are scored alike; labels that are neither 0 nor 1 are ignored, and a document labelled
    both ways counts as toxic. Without toxic or without clean labels all documents score alike.
    """
    scored = score(docs, train(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted toxic. Rows without a doc_id stay."""
    rejected = toxicity_scores(docs, labels).where("predicted = 1").select(F.col("doc_id").alias("_toxic")).distinct()
    return docs.join(rejected, docs["doc_id"] == rejected["_toxic"], "left_anti")
