"""Training batches of documents of similar length, with as little padding as possible.

Documents are counted by length over the whole corpus. Dynamic programming over that histogram picks
the bucket boundaries with the least total padding when every document is padded to its bucket's
longest one. Inside a bucket, documents form batches up to a token budget.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.llm.scratch import Scratch

BUCKETS = 16
BATCH_TOKENS = 16_384
#: Bytes of text that are counted at a time, unless a single text is longer.
CHUNK_BYTES = 4 << 20
#: Lengths up to this are counted exactly; above it, lengths within one part in as many are counted
#: together. The histogram so has a few thousand rows at most, whatever the corpus.
EXACT_LENGTHS = 256
#: Padded tokens that one task makes batches of. A larger bucket is dealt into several such parts at
#: random; each part leaves at most one batch that isn't full.
PART_TOKENS = 4_000_000


_codes = np.arange(256)
_IS_WORD = np.array([chr(c).isalnum() for c in range(128)] + [True] * 128)
#: Bytes that are a token each: ASCII marks, and the first of characters of three bytes or more, since
#: scripts such as Chinese put no spaces between words.
_ALONE = (~_IS_WORD & (_codes > 32) & (_codes < 127)) | (_codes >= 0xE0)
_IS_WORD[0xE0:] = False


def token_counts(texts: pa.Array) -> np.ndarray:
    """The words and punctuation marks of each text; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    counts, row = np.zeros(len(texts), np.int64), 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        part, ends = data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        inside = _IS_WORD[part] | ((part >= 0x80) & (part < 0xC0))
        follows = np.zeros(len(part) + 1, bool)
        follows[1:] = inside | (part >= 0xE0)
        follows[ends] = False  # a word ends where its text ends
        counts[row:stop] = np.diff(np.searchsorted(np.flatnonzero(_ALONE[part] | (inside & ~follows[:-1])), ends))
        row = stop
    return counts


def counted_tokens(text: Column) -> Column:
    """The number of words and punctuation marks."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(token_counts(texts))

    return count(text)


def length_class(length: Column) -> Column:
    """The histogram row of a length: itself, or above ``EXACT_LENGTHS`` its leading binary digits."""
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)) / EXACT_LENGTHS)) + 1, F.lit(0)) )
    return (F.floor(length / step) * step).cast("long")


def best_boundaries(longest: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` buckets that pad the least.

    ``longest`` has the length that each histogram row is padded to at least, ascending; ``counts``
    its documents. Adding a constant to every cost changes no choice, so the padded size is minimised.
    """
    n = len(longest)
    if n == 0:
        return []
    before = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        following, choice = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        following[0] = 0
        for end in range(1, n + 1):
            padded = cost[:end] + longest[end - 1] * (before[end] - before[:end])
            choice[end] = int(np.argmin(padded))
            following[end] = padded[choice[end]]
        cost = following
        choices.append(choice)
    ends, end = [], n
    for choice in reversed(choices):
        if end == 0:
            break
        ends.append(int(longest[end - 1]))
        end = int(choice[end])
    return sorted(ends)


def pack_batches(
    docs: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, tokens: Callable[[Column], Column] = counted_tokens
) -> DataFrame:
    """Batches of ``docs`` (doc_id, text; other columns are ignored), one row a batch:

    batch_id, padded_length, doc_ids, lengths, texts, tokens (without padding) and padding. Every row
    is in exactly one batch, whole: repeated rows and rows without doc_id too. A batch holds as many
    documents as fit its budget at the padded length, and at least one, so a document longer than the
    budget is a batch of its own. ``tokens`` measures a text, once, and may call a tokenizer. Null and empty texts have length 0. An empty table has no batches.
    """
    docs = Scratch(docs.sparkSession, "packing").keep(docs.select("doc_id", "text", tokens(F.col("text")).alias("length")), "measured")
    histogram = docs.groupBy(length_class(F.col("length")).alias("class")).agg(F.max("length").alias("longest"), F.count("*").alias("n"))
    rows = sorted((r["longest"], r["n"]) for r in histogram.collect())
    longest, counts = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64)
    ends = best_boundaries(longest, counts, buckets)
    bucket = F.lit(None).cast("int")
    padded, parts = F.lit(0).cast("long"), F.lit(1)
    for i in reversed(range(len(ends))):
        low = ends[i - 1] if i else -1
        held = int(counts[(longest > low) & (longest <= ends[i])].sum())
        fits = F.col("length") <= ends[i]
        bucket = F.when(fits, i).otherwise(bucket)
        padded = F.when(fits, F.lit(ends[i]).cast("long")).otherwise(padded)
        parts = F.when(fits, held * ends[i] // PART_TOKENS + 1).otherwise(parts)
    dealt = docs.select("*", bucket.alias("bucket"), padded.alias("padded_length"), parts.alias("parts"))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.col("parts")))
    capacity = F.greatest(F.floor(batch_tokens / F.greatest("padded_length", F.lit(1))), F.lit(1))
    place = F.row_number().over(Window.partitionBy("bucket", "part").orderBy("doc_id")) - 1
    batches = (
        dealt.withColumn("batch", F.floor(place / capacity))
        .groupBy("bucket", "part", "batch", "padded_length")
        .agg(F.collect_list(F.struct("doc_id", "length", "text")).alias("docs"), F.sum("length").alias("tokens"))
    )
    return batches.select(
        F.concat_ws("-", "bucket", "part", "batch").alias("batch_id"),
        "padded_length",
        F.col("docs.doc_id").alias("doc_ids"),
        F.col("docs.length").alias("lengths"),
        F.col("docs.text").alias("texts"),
        "tokens",
        (F.size("docs") * F.col("padded_length") - F.col("tokens")).alias("padding"),
    )
