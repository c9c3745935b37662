"""Removes every byte of a text collection that lies in a string of 100 bytes found earlier, too.

Suffix arrays find the repetitions, one per small part of the collection, so that no task holds it all:

1. Anchors: of the 69 runs of 32 bytes in a string of 100, the one with the least hash is its anchor.
   Equal strings have equal anchors, so they meet if texts are dealt out by anchor. Neighbouring strings
   mostly share one, about one for every 32 bytes; together they form a stretch of 100 to 168 bytes.
2. Equal stretches are merged, first within each task. All but the first are repeated throughout. What
   remains open are anchors with different stretches: where texts cease to agree.
3. These stretches are cut out of the texts and sorted by anchor. Their suffix array, over symbols of eight
   bytes counted from the anchor, puts equal strings beside each other; the first place of each is kept.
4. An anchor with very many different stretches, such as a common line, would make one suffix array too
   large. There each string of 100 bytes is a row of its own, and an aggregation finds its first place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.llm.scratch import Scratch
from clicklake.llm.suffix_order import suffix_order
from clicklake.llm.words import mix

LENGTH = 100
ANCHOR = 32
SYMBOL = 8
#: Whole symbols that every string of 100 bytes contains, wherever it starts, and the bytes besides.
SYMBOLS = (LENGTH - SYMBOL + 1) // SYMBOL
REST = LENGTH - SYMBOLS * SYMBOL
#: Rows of one anchor up to which a suffix array compares its stretches.
CROWD = 16_384

_CHUNK = 1 << 17  # bytes of text taken at once, so that arrays stay in the processor's cache
_FLUSH = 1 << 20  # anchors held by a task before equal stretches are merged
_PART = 4096  # stretches in one suffix array, apart from those of one anchor
_SPREAD = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0xD1342543DE82EF95

# A place packs which text it is, if several have the same doc_id, the first byte, the number of strings of
# 100 bytes that start from there on, and the anchor's distance modulo the size of a symbol. It sorts by text and byte.
_TEXT, _START, _COUNT, _SHIFT = 40, 10, 3, 0


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row of the first text, bytes, where each text starts and the last ends), a part of the batch at a time."""
    column = batch.column("text").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _CHUNK, side="right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first byte in it, strings, anchor's distance, anchor's hash, content's hash) of every stretch."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    hashed = {1: _SPREAD[data]}
    size = 1
    while size < ANCHOR:
        part = hashed[size]
        hashed[2 * size] = part[:-size] * _power(size) + part[size:]
        size *= 2
    runs = hashed[ANCHOR]
    least = (runs >> np.uint64(32) << np.uint64(32)) | np.arange(len(runs), dtype=np.uint64)  # ties: the first
    width, span = LENGTH - ANCHOR + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span : width - span + n])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    first = np.flatnonzero(text[:n] == text[LENGTH - 1 :])
    anchor = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else anchor
    count = np.diff(np.append(new, len(anchor)))
    first, anchor = first[new], anchor[new]

    def string(at: np.ndarray) -> np.ndarray:
        """Hash of the 100 bytes from each place."""
        value, done = runs[at], ANCHOR
        for size in (32, 32, 4):
            value, done = value * _power(size) + hashed[size][at + done], done + size
        return value

    content = mix(string(first) + mix(string(first + count - 1) + (anchor - first + 128 * count).astype(np.uint64)))
    return text[first], first - offsets[text[first]], count, anchor - first, mix(runs[anchor]), content


def _first_of_runs(new: np.ndarray) -> np.ndarray:
    """For each row, the last one up to it that is new."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _merged(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """The first of equal stretches as they are, the others as places known to repeat, with their number in ``content``."""
    anchor, content, doc, place = (np.concatenate(c) for c in zip(*parts, strict=True))
    order = np.lexsort((place, doc, content, anchor))
    anchor, content, doc, place = anchor[order], content[order], doc[order], place[order]
    first = _first_of_runs(np.append(True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])))
    again = (doc != doc[first]) | (place != place[first])  # equal places are one text, given twice
    more_doc, more = doc[again], place[again]
    order = np.lexsort((more, more_doc))
    more_doc, more = more_doc[order], more[order]
    count, start = more >> _COUNT & 127, more >> _START
    new = np.flatnonzero(np.append(True, (more_doc[1:] != more_doc[:-1]) | (start[1:] != (start + count)[:-1]))) if len(more) else more
    total = np.add.reduceat(count, new) if len(new) else count
    keep = ~again
    columns = [
        np.concatenate([anchor[keep].view(np.int64), mix(more[new].astype(np.uint64) + mix(more_doc[new].astype(np.uint64))).view(np.int64)]),
        np.concatenate([content[keep].view(np.int64), total]),
        np.concatenate([doc[keep], more_doc[new]]),
        np.concatenate([place[keep], start[new] << _START]),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "content", "doc", "place"])


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, held = [], 0
    for batch in batches:
        doc, version = np.asarray(batch.column("doc")), np.asarray(batch.column("version"))
        for row, data, offsets in _texts(batch):
            text, first, count, distance, anchor, content = stretches(data, offsets)
            place = version[row + text] << _TEXT | first << _START | count << _COUNT | distance % SYMBOL << _SHIFT
            parts.append((anchor, content, doc[row + text], place))
            held += len(text)
            if held >= _FLUSH:
                yield _merged(parts)
                parts, held = [], 0
    if held:
        yield _merged(parts)


def _compare_equal(batches: Iterator[pa.RecordBatch], crowd: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor, content and place: which are repeated, and which are still open (with their anchor)."""

    def told(rows: np.ndarray, crowded: bool, carried: int = 0) -> pa.RecordBatch:
        """``carried`` is 1 if the first row was told before and only stands for its content here."""
        anchor, content, doc, place = rows
        known = (place >> _COUNT & 127) == 0
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new = new_anchor | np.append(True, content[1:] != content[:-1])
        first = _first_of_runs(new)
        group = np.cumsum(new_anchor) - 1
        open_ = new & ~known & ((np.bincount(group, new) > 1)[group] | crowded)
        out = known | open_ | (doc != doc[first]) | (place != place[first])
        out[:carried] = False
        length = np.where(known, content, place >> _COUNT & 127)
        columns = [doc[out], place[out], length[out], pa.array(anchor[out], mask=~open_[out]), np.full(out.sum(), crowded)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc", "place", "length", "anchor", "crowded"])

    held = np.zeros((4, 0), np.int64)  # rows of the last anchor, or one row of it if it is crowded
    crowded = False
    for batch in batches:
        rows = np.concatenate([held, np.stack([np.asarray(batch.column(c)) for c in ("anchor", "content", "doc", "place")])], axis=1)
        if not rows.shape[1]:
            continue
        if crowded:
            same = int(np.searchsorted(rows[0], rows[0, 0], side="right"))
            yield told(rows[:, :same], True, carried=1)
            if same == rows.shape[1]:
                held = rows[:, int(np.searchsorted(rows[1], rows[1, -1])) :][:, :1]
                continue
            rows, crowded = rows[:, same:], False
        last = int(np.searchsorted(rows[0], rows[0, -1]))
        if last:
            yield told(rows[:, :last], False)
        held = rows[:, last:]
        if held.shape[1] > crowd:
            yield told(held, True)
            held, crowded = held[:, int(np.searchsorted(held[1], held[1, -1])) :][:, :1], True
    if held.shape[1] and not crowded:
        yield told(held, False)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each text's open stretches."""
    for batch in batches:
        opened = batch.column("open")
        row = np.repeat(np.arange(batch.num_rows), np.asarray(opened.value_lengths()))
        anchor, place, crowded = opened.flatten().flatten()
        at = np.asarray(place)
        start, size = at >> _START & (1 << 30) - 1, (at >> _COUNT & 127) + LENGTH - 1
        texts = [text.as_buffer() for text in batch.column("text").cast(pa.binary())]
        strings = [texts[r][s : s + n].to_pybytes() for r, s, n in zip(row.tolist(), start.tolist(), size.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([anchor, batch.column("doc").take(pa.array(row)), place, crowded, pa.array(strings, pa.binary())], names=["anchor", "doc", "place", "crowded", "bytes"])


def repeated_starts(strings: list[bytes], count: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """For ``count`` starts in each string, one after the other: do the same 100 bytes start before, too?

    ``shift`` is where symbols begin in each string.
    """
    data = np.frombuffer(b"".join(strings) + bytes(SYMBOL), np.uint8)
    size = np.fromiter(map(len, strings), np.int64, len(strings))
    begin = np.cumsum(size) - size
    symbols = (size - shift) // SYMBOL + 1  # with one that ends the string
    first = np.cumsum(symbols) - symbols
    at = np.repeat(begin + shift - first * SYMBOL, symbols) + np.arange(symbols.sum()) * SYMBOL
    value = np.zeros(len(at), np.uint64)
    for k in range(SYMBOL):
        value = value << np.uint64(8) | data[np.minimum(at + k, len(data) - 1)]
    rank = np.unique(value, return_inverse=True)[1] + 2
    rank[first + symbols - 1] = 1
    rank = np.append(rank, np.zeros(SYMBOLS + 1, np.int64))
    order = np.array(suffix_order(rank[: len(at) + 1]))
    alike = np.ones(len(order) - 1, bool)
    for k in range(SYMBOLS):
        alike &= rank[order[1:] + k] == rank[order[:-1] + k]
    run = np.empty(len(order), np.uint64)
    run[order] = np.cumsum(np.append(True, ~alike))

    owner = np.repeat(np.arange(len(strings)), count)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    skipped = (step - shift[owner] + SYMBOL - 1) // SYMBOL  # symbols that begin before the start
    lead = shift[owner] + skipped * SYMBOL - step
    key = mix(run[first[owner] + skipped] * np.uint64(SYMBOL) + lead.astype(np.uint64))
    rest = np.zeros(len(owner), np.uint64)
    for k in range(REST):
        byte = data[begin[owner] + step + np.where(k < lead, k, SYMBOLS * SYMBOL + k)]
        rest = rest * np.uint64(257) + byte
        if k % SYMBOL == SYMBOL - 1 or k == REST - 1:
            key, rest = mix(key + rest), np.zeros(len(owner), np.uint64)
    order = np.argsort(key, kind="stable")
    again = np.zeros(len(owner), bool)
    again[order[1:]] = key[order[1:]] == key[order[:-1]]
    return again


def _compare_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor: the places from which strings repeat, by a suffix array for every few thousand rows."""

    def compared(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by([("doc", "ascending"), ("place", "ascending")])
        doc, place = np.asarray(rows["doc"]), np.asarray(rows["place"])
        once = np.append(True, (doc[1:] != doc[:-1]) | (place[1:] != place[:-1]))  # not so where a text is given twice
        rows, doc, place = rows.filter(pa.array(once)), doc[once], place[once]
        count = place >> _COUNT & 127
        again = repeated_starts(rows["bytes"].to_pylist(), count, place >> _SHIFT & SYMBOL - 1)
        owner = np.repeat(np.arange(len(doc)), count)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        begins = np.flatnonzero(again & np.append(True, ~again[:-1] | (owner[1:] != owner[:-1])))
        ends = np.flatnonzero(again & np.append(~again[1:] | (owner[1:] != owner[:-1]), True))
        owner, step = owner[begins], step[begins]
        columns = [doc[owner], (place[owner] >> _START) + step << _START, ends - begins + 1]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc", "place", "length"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        rows = pa.Table.from_batches(held)
        if len(rows) < _PART:
            continue
        anchor = np.asarray(rows["anchor"])
        last = int(np.searchsorted(anchor, anchor[-1]))
        starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        done = 0
        while last - done >= _PART:
            stop = int(starts[np.searchsorted(starts, done + _PART)]) if done + _PART <= starts[-1] else last
            yield compared(rows.slice(done, stop - done))
            done = stop
        held = rows.slice(done).to_batches()
    if held and sum(map(len, held)):
        yield compared(pa.Table.from_batches(held))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the places of each text to spans, and leave those out."""
    for batch in batches:
        texts, found = batch.column("text").cast(pa.binary()), batch.column("repeats")
        sizes = pc.binary_length(texts).cast(pa.int64())
        spans, kept = [], []
        for text, repeats in zip(texts, found, strict=True):
            if not repeats.is_valid:
                spans.append([])
                kept.append(text.as_py())
                continue
            place, length = (np.asarray(c) for c in repeats.values.flatten())
            order = np.argsort(place)
            start = (place >> _START & (1 << 30) - 1)[order]
            end = np.maximum.accumulate(start + length[order] + LENGTH - 1)
            new = np.append(True, start[1:] > end[:-1])
            start, end = start[new].tolist(), end[np.append(new[1:], True)].tolist()
            spans.append([{"start": a, "end": b} for a, b in zip(start, end, strict=True)])
            data = text.as_buffer()
            kept.append(b"".join(data[a : b].to_pybytes() for a, b in zip([0, *end], [*start, data.size], strict=True)))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(spans, kind), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])


def _crowded_repeats(crowded: DataFrame, scratch: Scratch) -> DataFrame:
    """Places of crowded anchors from which strings repeat: all but the first place of each string."""
    start = F.posexplode(F.sequence(F.lit(1), _part("place", _COUNT, 7).cast("int"))).alias("step", "from")
    each = crowded.select("doc", "place", "bytes", start).select("doc", (F.shiftleft(F.shiftright("place", _START) + F.col("step"), _START)).alias("place"), F.expr(f"substring(bytes, from, {LENGTH})").alias("string"))
    each = scratch.keep(each.select("doc", "place", F.xxhash64("string").alias("h1"), F.xxhash64("string", F.lit(1)).alias("h2")), "crowded")
    first = each.groupBy("h1", "h2").agg(F.min(F.struct("doc", "place")).alias("first")).select("first.doc", "first.place")
    return each.join(first, ["doc", "place"], "left_anti").select("doc", "place", F.lit(1).cast("long").alias("length"))


def _part(column: str, shift: int, bits: int) -> Column:
    return F.shiftright(F.col(column), shift).bitwiseAND(F.lit((1 << bits) - 1))


def remove_repeated_strings(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(doc_id, n_bytes, spans, kept): each text of ``docs`` (doc_id, text) without what came before.

    A byte is removed if it lies in a string of 100 bytes that also starts in a text with a smaller doc_id
    or earlier in the same text. Texts are compared as they are given, not as they are left. ``spans`` has
    the bytes removed, as ``start`` and ``end`` (exclusive), in order and apart from each other; ``kept`` the
    other bytes, which may begin or end within a character. Null texts count as empty. Rows without a doc_id come
    first. Equal rows count as one text: none repeats another. Different texts with one doc_id are compared in an order of
    their own. Other columns are ignored. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "repeated_strings")
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64(text).bitwiseAND(F.lit((1 << 23) - 1)).alias("version"))
    found = docs.select("doc", "version", "text").mapInArrow(_find_stretches, "anchor long, content long, doc long, place long")
    found = found.repartition("anchor").sortWithinPartitions("anchor", "content", "doc", "place")
    told = scratch.keep(found.mapInArrow(partial(_compare_equal, crowd=crowd), "doc long, place long, length long, anchor long, crowded boolean"), "told")

    version = F.shiftright("place", _TEXT).alias("version")
    opened = told.where("anchor is not null").groupBy("doc", version).agg(F.collect_list(F.struct("anchor", "place", "crowded")).alias("open"))
    cut = docs.select("doc", "version", "text").join(opened, ["doc", "version"]).select("doc", "text", "open")
    cut = scratch.keep(cut.mapInArrow(_cut_out, "anchor long, doc long, place long, crowded boolean, bytes binary"), "open")
    compared = cut.where("not crowded").repartition("anchor").sortWithinPartitions("anchor").select("anchor", "doc", "place", "bytes")
    repeats = told.where("anchor is null").select("doc", "place", "length").unionAll(compared.mapInArrow(_compare_open, "doc long, place long, length long"))
    crowded = cut.where("crowded")
    if not crowded.isEmpty():
        repeats = repeats.unionAll(_crowded_repeats(crowded, scratch))
    repeats = scratch.keep(repeats.groupBy("doc", version).agg(F.collect_list(F.struct("place", "length")).alias("repeats")), "repeats")
    both = docs.join(repeats, ["doc", "version"], "left").select("doc_id", "text", "repeats")
    return both.mapInArrow(_remove, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
