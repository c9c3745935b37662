"""Passages of fifty words or more that several documents share, exactly or nearly.

1. Windows: under one hash function, all passages of a text whose least shingle is the same one form a
   compact window: from the last smaller shingle before it to the first after it. A Cartesian tree over
   the least shingles gives these windows, about one for every 25 words. Two passages of similarity s
   have the same least shingle with probability s.
2. Interval joins: windows meet that have the same least shingle and the same ten words from there on, or, under
   every other hash function, up to there. At similarity 0.8, one changed word in fifty, this fails for one in three
   hash functions, so four of them find a pair with 99 %. Each window is joined to the first document that it meets,
   and to the first with which it has twenty words in common. A phrase that very many documents share so costs
   two comparisons for each of them, even if none has more in common with the first.
3. Verification: of each pair of documents, the joined stretches are compared shingle by shingle.
4. The rest: a window in which no passage was found may share one with any other document that it meets. Two
   windows that share a passage have most of its shingles around the least one in common, so they also share one of the
   rarest of these. By those, such windows meet all earlier documents. What the first document has, too, doesn't
   count: if two windows share nothing else, comparing with the first one was enough. Of documents that surely have a
   passage there, the first and the most similar one are enough, too: a family of similar texts doesn't cost a
   comparison for each pair. Where words repeat themselves, a passage has few different shingles, so it's counted how
   many it has at least: one word that is repeated in many texts doesn't make them alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.scratch import Scratch
from clicklake.llm.words import SHINGLE_WORDS, chunks, mix, shingles

MIN_WORDS = 50
MIN_SIMILARITY = 0.8
HASHES = 4
#: Shingles in a row that may differ inside a passage: what two changed words next to each other cause.
MAX_GAP = SHINGLE_WORDS + 1

_WIDTH = MIN_WORDS - SHINGLE_WORDS + 1  # shingles of the shortest passage
_GOLDEN = 0x9E3779B97F4A7C15
#: How far the words reach that windows must have in common, in shingles from the least one: for any document, and for
#: one that likely has the whole passage.
_NEAR, _FAR = (5,), (10, 15)
#: Shingles that a passage of the least length shares at least with a similar one.
_SHARED = MIN_SIMILARITY * _WIDTH
#: Shingles of the longest passage that is similar to one of the least length.
_LONGEST = int(_WIDTH / MIN_SIMILARITY)
#: Windows with one key up to which a single task joins them by their rarest shingles.
_CROWD = 4096
#: Rows that a task holds at a time.
_ROWS = 1 << 20
#: Bytes before and after the least shingle are packed in units of 16, up to 1 MB, beside its own place.
_UNIT, _BITS = 4, 16


def least_shingles(values: np.ndarray, text: np.ndarray, width: int = _WIDTH) -> np.ndarray:
    """Places that hold the least value of some stretch of ``width`` values within one text."""
    n = len(values)
    if n < width:
        return np.zeros(0, np.int64)
    bits = np.uint64(n.bit_length())
    ranked = (values >> bits << bits) | np.arange(n, dtype=np.uint64)  # ties: the first
    span = 1
    while span * 2 <= width:
        ranked = np.minimum(ranked[: len(ranked) - span], ranked[span:])
        span *= 2
    least = np.minimum(ranked[: n - width + 1], ranked[width - span : width - span + n - width + 1])
    least = least[text[: n - width + 1] == text[width - 1 :]]
    return np.unique((least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64))


def window_bounds(values: np.ndarray, text: np.ndarray, places: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last shingle of each place's window, by one pass over the Cartesian tree.

    The stack holds the branch from the root to the current place. ``first`` has each text's first
    shingle, and one past the last text's end.
    """
    left, right = first[text[places]].copy(), first[text[places] + 1] - 1
    lefts, rights = left.tolist(), right.tolist()
    branch: list[int] = []
    at, value, owner = places.tolist(), values[places].tolist(), text[places].tolist()
    for i, v in enumerate(value):
        if branch and owner[branch[-1]] != owner[i]:
            branch.clear()
        while branch and value[branch[-1]] > v:
            rights[branch.pop()] = at[i] - 1
        if branch:
            lefts[i] = at[branch[-1]] + 1
        branch.append(i)
    return np.array(lefts, np.int64), np.array(rights, np.int64)


def _find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, context, doc, window): the least shingle with the words beside it, and with more of them."""
    most = (1 << _BITS) - 1
    for batch in batches:
        ids = np.asarray(batch.column("doc_id"))
        for row, words in chunks(batch.column("text")):
            text, at, hashed = shingles(words)
            if len(at) < _WIDTH:
                continue
            first = np.searchsorted(text, np.arange(words.texts + 1))
            for k in range(HASHES):
                values = mix(hashed ^ np.uint64(_GOLDEN * (k + 1) & 0xFFFFFFFFFFFFFFFF))
                places = least_shingles(values, text)
                owner = text[places]
                left, right = window_bounds(values, text, places, first)
                key = values[places]
                contexts = []
                for steps in (_NEAR, _FAR):
                    for step in steps:
                        beside = np.clip(places + (step if k % 2 else -step), first[owner], first[owner + 1] - 1)
                        key = mix(key * np.uint64(_GOLDEN) + hashed[beside])
                    contexts.append(key)
                start = words.start[at[places]]
                end = words.end[np.minimum(at[right] + SHINGLE_WORDS, words.first[owner + 1]) - 1]
                before, after = (np.minimum((n >> _UNIT) + 1, most) for n in (start - words.start[at[left]], end - start))
                columns = [*(c.view(np.int64) for c in contexts), ids[row + owner], start << 2 * _BITS | before << _BITS | after]
                # Where a text repeats itself, what lies between the first and the last time is compared with them.
                order = np.lexsort((places, contexts[-1], owner))
                new = np.append(True, (np.diff(owner[order]) != 0) | (np.diff(contexts[-1][order]) != 0)) if len(order) else np.zeros(0, bool)
                ends = order[new | np.append(new[1:], True)[: len(new)]]
                columns = [c[ends] for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["key", "context", "doc", "window"])


def _stretches(mine: np.ndarray, theirs: np.ndarray) -> list[np.ndarray]:
    """From which byte to which two windows with the same least shingle are compared, for both texts."""
    most = (1 << _BITS) - 1
    before = np.minimum(mine >> _BITS & most, theirs >> _BITS & most) << _UNIT
    after = np.minimum(mine & most, theirs & most) << _UNIT
    at, other_at = mine >> 2 * _BITS, theirs >> 2 * _BITS
    return [np.maximum(at - before, 0), at + after, np.maximum(other_at - before, 0), other_at + after]


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key and document: what each has to be compared with, and from which byte to which.

    Those compared with the first row of their key also have the key and both windows. So do further windows of the
    first document, which is its own ``other`` there.
    A key with more rows than a task holds at a time is continued with the first row of each context.
    """
    names = ["key", "context", "doc", "window"]

    def joined(rows: np.ndarray, carried: int) -> tuple[pa.RecordBatch, np.ndarray]:
        key, context, doc, window = rows
        by_context = np.lexsort((np.arange(len(key)), context, key))
        new_key = np.append(True, key[1:] != key[:-1])
        new = np.append(True, (np.diff(key[by_context]) != 0) | (np.diff(context[by_context]) != 0))
        firsts = np.empty(len(key), np.int64)
        firsts[by_context] = by_context[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
        first_of_key = np.maximum.accumulate(np.where(new_key, np.arange(len(key)), 0))
        last_of_key = np.append(np.flatnonzero(new_key)[1:], len(key))[np.cumsum(new_key) - 1] - 1
        shared = (doc[last_of_key] > doc[first_of_key]) & (np.arange(len(key)) > first_of_key)
        out = []
        for first, wanted in ((first_of_key, shared), (firsts, doc[firsts] < doc)):
            later = np.flatnonzero(wanted)
            later = later[later >= carried]
            other = first[later]
            keyed = np.full(len(later), first is first_of_key)
            out.append([doc[later], doc[other], *_stretches(window[later], window[other]), keyed, key[later], window[later], window[other]])
        columns = [pa.array(np.concatenate(c)) for c in zip(*out, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=["doc", "other", "a0", "a1", "b0", "b1", "keyed", "key", "window", "other_window"]), np.unique(firsts)

    parts, size, carried = [], 0, 0
    for batch in batches:
        parts.append(np.stack([np.asarray(batch.column(c)) for c in names]))
        size += batch.num_rows
        if size < _ROWS:
            continue
        rows = np.concatenate(parts, axis=1)
        last = int(np.searchsorted(rows[0], rows[0, -1]))
        if last:
            yield joined(rows[:, :last], carried)[0]
            parts, carried = [rows[:, last:]], 0
        else:
            found, firsts = joined(rows, carried)
            yield found
            parts, carried = [rows[:, firsts]], len(firsts)
        size = parts[0].shape[1] - carried
    if parts and size:
        yield joined(np.concatenate(parts, axis=1), carried)[0]


def _longer(hashed: np.ndarray, width: int, n: int) -> np.ndarray:
    """Hashes of ``n`` shingles in a row, from those of ``width`` in a row."""
    left = len(hashed) - (n - width)
    longer = hashed[:left]
    for k in [*range(width, n - width, width), n - width] if n > width else []:
        longer = mix(longer * np.uint64(_GOLDEN) + hashed[k : k + left])
    return longer


def aligned(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of ``x`` that ``y`` has, too, and a place in ``y`` for each.

    Of several places, the one is taken from which the texts agree the longest, or that continues the
    match before it: an earlier occurrence of some phrase doesn't divide a passage.
    """
    runs = []  # (shingles in a row, their hash from each place of x and of y, the first such place in y), the longest first
    a, b, width = x, y, 1
    for n in (1, 4, 16, _WIDTH):
        if n > min(len(x), len(y)):
            break
        a, b = _longer(a, width, n), _longer(b, width, n)
        width = n
        order = np.argsort(b, kind="stable")
        at = np.minimum(np.searchsorted(b[order], a), len(b) - 1)
        runs.insert(0, (n, a, b, np.where(b[order][at] == a, order[at], -1)))
    place = np.full(len(x), -1, np.int64)
    shared = np.flatnonzero(runs[-1][3] >= 0) if runs else np.zeros(0, np.int64)
    i, shift = 0, 0
    for hit in shared.tolist():
        if hit < i:
            continue
        for n, a, b, first in runs:
            if hit < len(a) and first[hit] >= 0:
                if not (0 <= hit + shift < len(b) and b[hit + shift] == a[hit]):
                    shift = int(first[hit]) - hit
                place[hit : hit + n] = np.arange(hit, hit + n) + shift
                i = hit + n
                break
    return shared, place[shared]


def shared_passages(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """Stretches of shingles that ``x`` shares with ``y``: (first, last, first and last in y, similarity)."""
    # Too few common shingles for any passage, even if all of x's repetitions are in it.
    if np.count_nonzero(np.isin(x, y)) < MIN_SIMILARITY * (_WIDTH - (len(x) - len(np.unique(x)))):
        return []
    hits, place = aligned(x, y)
    found = []

    # Split where too much differs; only if what remains isn't alike, also where y continues elsewhere
    # (a text that repeats itself matches its first repetition again and again), then at any difference.
    splits = ((MAX_GAP + SHINGLE_WORDS, len(y)), (MAX_GAP + SHINGLE_WORDS, MAX_GAP + 2 * SHINGLE_WORDS), (1, len(y)), (1, 1))

    def collect(hits: np.ndarray, place: np.ndarray, level: int) -> None:
        gap, jump = splits[level]
        breaks = np.flatnonzero((np.diff(hits) > gap) | (np.abs(np.diff(place)) > jump)) + 1
        for i, j in zip(np.append(0, breaks), np.append(breaks, len(hits)), strict=True):
            if j <= i or hits[j - 1] - hits[i] + 1 < _WIDTH:
                continue
            low, high = int(place[i:j].min()), int(place[i:j].max())
            a, b = np.unique(x[hits[i] : hits[j - 1] + 1]), np.unique(y[low : high + 1])
            shared = len(np.intersect1d(a, b, assume_unique=True))
            similarity = shared / (len(a) + len(b) - shared)
            if similarity >= MIN_SIMILARITY:
                found.append((int(hits[i]), int(hits[j - 1]), low, high, similarity))
            elif level + 1 < len(splits):
                collect(hits[i:j], place[i:j], level + 1)

    if len(hits):
        collect(hits, place, 0)
    return found


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "end", "words", "other_id", "first_byte", "last_byte", "similarity"]
    for batch in batches:
        ids, others, before, skipped = (np.asarray(batch.column(c)) for c in ("doc", "other", "before", "a0"))
        n, out = batch.num_rows, []
        both = pa.concat_arrays([batch.column("text"), batch.column("other_text")])
        both = both.take(pa.array(np.arange(2 * n).reshape(2, n).T.reshape(-1)))  # each text beside its other
        held: dict[int, tuple] = {}
        for row, words in chunks(both):
            text, at, hashed = shingles(words)
            first = np.searchsorted(text, np.arange(words.texts + 1))
            for t in range(words.texts):
                part = slice(first[t], first[t + 1])
                held[row + t] = (hashed[part], words.start[at[part]], words.end[np.minimum(at[part] + SHINGLE_WORDS, words.first[t + 1]) - 1])
                if (row + t) % 2 == 0:
                    continue
                (x, start, end), (y, _, _) = held.pop(row + t - 1), held.pop(row + t)
                i = (row + t) // 2
                passages = shared_passages(x, y)
                if passages:
                    data = np.frombuffer(both[row + t - 1].as_buffer(), np.uint8)
                    points = np.append(0, np.cumsum((data & 0xC0) != 0x80)) + before[i]
                    out += [(ids[i], points[start[a]], points[end[b]], b - a + SHINGLE_WORDS, others[i], skipped[i] + start[a], skipped[i] + end[b], s) for a, b, _, _, s in passages]
        columns = list(zip(*out, strict=True)) or [()] * len(names)
        kinds = [pa.int64()] * 7 + [pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _places_before(near: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """For each shingle of a window, one row a window, the place where it stood the last time before, or -1."""
    row, place = np.nonzero(inside)
    keyed = row.astype(np.uint64) << np.uint64(32) | near[inside]
    order = np.argsort(keyed, kind="stable")
    again = np.flatnonzero(keyed[order[1:]] == keyed[order[:-1]])
    last = np.full(near.shape, -1)
    last[row[order[again + 1]], place[order[again + 1]]] = place[order[again]]
    return last


def _different(hits: np.ndarray, last: np.ndarray) -> np.ndarray:
    """How many different hits each passage of the least length around a window's least shingle has, by where it starts."""
    row, place = np.nonzero(hits)
    # A shingle is a new one for passages that start after the last such shingle, and not after this one.
    start, stop = (np.minimum(at, _WIDTH) + row * (_WIDTH + 1) for at in (np.maximum(last[row, place], place - _WIDTH) + 1, place + 1))
    n = len(hits) * (_WIDTH + 1)
    return np.cumsum((np.bincount(start, minlength=n) - np.bincount(stop, minlength=n)).reshape(-1, _WIDTH + 1), axis=1)[:, :_WIDTH]


def _whole(inside: np.ndarray) -> np.ndarray:
    """Which of the passages in ``_different`` lie inside the text."""
    return inside[:, :_WIDTH] & inside[:, _WIDTH - 1 :]


def _may_share(x: np.ndarray, inside: np.ndarray, y: np.ndarray, also: np.ndarray, enough: np.ndarray) -> np.ndarray:
    """Whether one of two windows has a passage of which the other has enough different shingles, for each row.

    ``enough`` is the ``least`` of both windows, the greater one.
    """
    row = np.arange(len(x), dtype=np.uint64)[:, None] << np.uint64(32)
    found = np.zeros(len(x), bool)
    for a, here, b, there in ((x, inside, y, also), (y, also, x, inside)):
        last = _places_before(a, here)
        shared = _different(here & np.isin(row | a, (row | b)[there]), last)
        found |= (_whole(here) & (shared >= np.maximum(MIN_SIMILARITY * _different(here, last), enough[:, None]))).any(axis=1)
    return found


def _nearby_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each window, the shingles that a passage of the least length around its least one may have, in order.

    ``before`` of them precede the least one, and ``least`` is how many different ones such a passage shares at least
    with a similar one. 32 bits of a shingle do, as those of one key only are compared.
    """
    reach = np.arange(1 - _WIDTH, _WIDTH)
    names = ["key", "doc", "window", "open", "first", "crowd", "before", "least", "shingles"]
    for batch in batches:
        windows = batch.column("windows")
        ids, ends, fields = np.asarray(batch.column("doc")), np.asarray(windows.offsets), windows.values
        places = np.asarray(fields.field("window")) >> 2 * _BITS
        for row, words in chunks(batch.column("text")):
            text, at, hashed = shingles(words)
            start = np.searchsorted(text, np.arange(words.texts + 1))
            for t in range(words.texts):
                part, byte = hashed[start[t] : start[t + 1]].astype(np.uint32), words.start[at[start[t] : start[t + 1]]]
                for low in range(ends[row + t], ends[row + t + 1], _ROWS >> 7):
                    n = min(_ROWS >> 7, ends[row + t + 1] - low)
                    near = np.searchsorted(byte, places[low : low + n])[:, None] + reach
                    inside = (near >= 0) & (near < len(part))
                    values = np.zeros(near.shape, np.uint32)
                    values[inside] = part[near[inside]]
                    different = np.where(_whole(inside), _different(inside, _places_before(values, inside)), _WIDTH).min(axis=1)
                    least = np.ceil(MIN_SIMILARITY * different).astype(np.int32)
                    offsets = np.append(0, np.cumsum(inside.sum(axis=1))).astype(np.int32)
                    lists = pa.ListArray.from_arrays(offsets, values[inside].view(np.int32))
                    before = inside[:, : _WIDTH - 1].sum(axis=1).astype(np.int32)
                    given = [fields.field(c).slice(low, n) for c in ("key", "window", "open", "first", "crowd")]
                    columns = [given[0], pa.array(np.full(n, ids[row + t])), *given[1:], pa.array(before), pa.array(least), lists]
                    yield pa.RecordBatch.from_arrays(columns, names=names)


def _side_by_side(lists: pa.ListArray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of ``_nearby_shingles``, one row a window with the least ones below each other, and where there are any."""
    ends = np.asarray(lists.offsets)
    row = np.repeat(np.arange(len(before)), np.diff(ends))
    place = np.arange(len(row)) - (ends[:-1] - ends[0])[row] + (_WIDTH - 1 - before)[row]
    near, inside = np.zeros((len(before), 2 * _WIDTH - 1), np.uint32), np.zeros((len(before), 2 * _WIDTH - 1), bool)
    near[row, place], inside[row, place] = np.asarray(lists.flatten()).view(np.uint32), True
    return near, inside


def _sure(least: np.ndarray) -> np.ndarray:
    """How many shingles in the same places make two passages of the least length similar, whatever repeats itself."""
    different = _WIDTH - np.where(least < _SHARED, (_SHARED - least + 1) / MIN_SIMILARITY, 0)
    return _WIDTH - different * (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY)


def _most(hits: np.ndarray, width: int) -> np.ndarray:
    """The most hits in ``width`` places in a row, for each row."""
    sums = np.zeros((len(hits), hits.shape[1] + 1), np.int16)
    np.cumsum(hits, axis=1, out=sums[:, 1:])
    return (sums[:, width:] - sums[:, :-width]).max(axis=1)


def _meet_by_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key and document: the open windows with those of earlier documents that may share a passage.

    Where some surely do, word by word but for a few changed ones, the first and the most similar one are enough.
    """

    def joined(table: pa.Table) -> pa.RecordBatch:
        key, doc, window, open_, first, before, least = (table.column(c).to_numpy() for c in ("key", "doc", "window", "open", "first", "before", "least"))
        near, inside = _side_by_side(table.column("shingles").combine_chunks(), before)
        number = np.cumsum(np.append(False, key[1:] != key[:-1]))
        owner, place = np.nonzero(inside)
        _, shingle = np.unique(number[owner].astype(np.uint64) << np.uint64(32) | near[owner, place], return_inverse=True)
        ids = np.full(near.shape, shingle.max() + 1)
        ids[owner, place] = shingle
        _, once = np.unique(owner << 32 | shingle, return_index=True)
        once_each = np.zeros(near.shape, bool)
        once_each[owner[once], place[once]] = True
        owner, shingle = owner[once], shingle[once]
        n = np.bincount(shingle)
        known = np.zeros(len(n), bool)
        known[shingle[first[owner]]] = True
        shared = n[shingle] > 1
        needed = np.bincount(owner[shared], minlength=len(key)) - least + 1
        new = shared & ~known[shingle]
        owner, shingle = owner[new], shingle[new]
        order = np.lexsort((shingle, n[shingle], owner))
        owner, shingle = owner[order], shingle[order]
        rarest = np.arange(len(owner)) - np.searchsorted(owner, owner) < needed[owner]
        owner, shingle = owner[rarest], shingle[rarest]
        by_shingle = owner[np.argsort(shingle, kind="stable")]
        ends = np.append(0, np.cumsum(np.bincount(shingle, minlength=len(n))))
        starts = np.searchsorted(owner, np.arange(len(key) + 1))
        has, sure_from = np.zeros(len(n) + 1, bool), _sure(least)
        mine, theirs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for x in np.flatnonzero(open_ & (starts[1:] > starts[:-1])).tolist():
            met = np.unique(np.concatenate([by_shingle[ends[s] : ends[s + 1]] for s in shingle[starts[x] : starts[x + 1]].tolist()]))
            met = met[doc[met] < doc[x]]
            if not len(met):
                continue
            has[ids[x][inside[x]]] = True
            hits, enough = has[ids[met]], np.maximum(least[met], least[x])
            met = met[((hits & once_each[met]).sum(axis=1) >= enough) & (_most(hits, _LONGEST) >= enough)]
            mine_too = (np.broadcast_to(of[x], (len(met), of.shape[1])) for of in (near, inside))
            met = met[_may_share(*mine_too, near[met], inside[met], np.maximum(least[met], least[x]))]
            has[ids[x]] = False
            same = (ids[met] == ids[x]) & inside[x]
            sure = np.flatnonzero(_most(same, _WIDTH) >= sure_from[x])
            if len(sure):
                met = met[np.unique([sure[0], sure[np.argmax(same[sure].sum(axis=1))]])]
            mine.append(np.full(len(met), x))
            theirs.append(met)
        i, j = np.concatenate(mine), np.concatenate(theirs)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (doc[i], doc[j], window[i], window[j])], names=["doc", "other", "window", "other_window"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= _ROWS >> 6:
            table = pa.Table.from_batches(held)
            keys = table.column("key").to_numpy()
            last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
            if last:
                yield joined(table.slice(0, last).combine_chunks())
                held, size = table.slice(last).combine_chunks().to_batches(), len(keys) - last
    if size:
        yield joined(pa.Table.from_batches(held).combine_chunks())


def _window_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stretches = _stretches(np.asarray(batch.column("window")), np.asarray(batch.column("other_window")))
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("other"), *map(pa.array, stretches)], names=["doc", "other", "a0", "a1", "b0", "b1"])


def _windows_met(docs: DataFrame) -> DataFrame:
    """What ``_meet`` finds for the windows of all texts."""
    windows = docs.select("doc_id", "text").mapInArrow(_find_windows, "key long, context long, doc long, window long")
    kinds = "doc long, other long, a0 long, a1 long, b0 long, b1 long, keyed boolean, key long, window long, other_window long"
    return windows.repartition("key").sortWithinPartitions("key", "doc").mapInArrow(_meet, kinds)


def _by_document(met: DataFrame) -> DataFrame:
    """One row for each pair of documents, with all that has to be compared."""
    return met.where("doc <> other").groupBy("doc", "other").agg(*[F.min(c).alias(c) for c in ("a0", "b0")], *[F.max(c).alias(c) for c in ("a1", "b1")])


def pairs_to_compare(docs: DataFrame) -> DataFrame:
    """(doc, other, a0, b0, a1, b1): each text (doc_id, text) with earlier ones that it may share a passage with.

    Bytes a0 to a1 are compared with b0 to b1 of the other text. These are the pairs to compare first.
    """
    return _by_document(_windows_met(docs))


def open_windows(met: DataFrame, found: DataFrame) -> DataFrame:
    """(doc, key, window, open, first, crowd): all windows of the keys where a window without a passage met several others.

    ``open`` marks the windows without one, ``first`` the one that all others of the key were compared with,
    ``crowd`` those of keys with very many.
    """
    spans = found.groupBy(F.col("doc_id").alias("doc")).agg(F.collect_set(F.struct("first_byte", "last_byte")).alias("spans"))
    at = F.shiftright("window", 2 * _BITS)
    covered = F.exists("spans", lambda s: (s["first_byte"] <= at) & (at < s["last_byte"]))
    windows = met.where("keyed").join(spans, "doc", "left").select("doc", "key", "window", "other", "other_window", (~F.coalesce(covered, F.lit(False)) & (F.col("doc") > F.col("other"))).alias("open"))
    keys = windows.groupBy("key").agg(
        F.min("doc").alias("lo"), F.max(F.when(F.col("open"), F.col("doc"))).alias("hi"), (F.count("*") >= _CROWD).alias("crowd"), F.first(F.struct("other", "other_window")).alias("met")
    )
    keys = keys.where("hi > lo")
    firsts = keys.select(F.col("met.other").alias("doc"), "key", F.col("met.other_window").alias("window"), F.lit(False).alias("open"), F.lit(True).alias("first"), "crowd")
    return windows.join(keys.select("key", "crowd"), "key").select("doc", "key", "window", "open", F.lit(False).alias("first"), "crowd").unionAll(firsts)


def _mark_sure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether two windows surely share a passage, word by word but for a few changed ones, and how much is the same."""
    for batch in batches:
        (x, inside), (y, also) = (_side_by_side(batch.column(c), np.asarray(batch.column(b))) for c, b in (("shingles", "before"), ("other_shingles", "other_before")))
        alike = _may_share(x, inside, y, also, np.maximum(*(np.asarray(batch.column(c)) for c in ("least", "other_least"))))
        same = (x == y) & inside & also
        sure = _most(same, _WIDTH) >= _sure(np.asarray(batch.column("least")))
        names = ["doc", "other", "window", "other_window"]
        marked = pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(sure), pa.array(same.sum(axis=1))], names=[*names, "sure", "same"])
        yield marked.filter(pa.array(alike))


def _meet_in_crowds(windows: DataFrame, scratch: Scratch) -> DataFrame:
    """What ``_meet_by_shingles`` finds, for keys with more windows than a task should hold."""
    each = windows.select("key", "doc", "window", "open", "first", "least", F.explode(F.array_distinct("shingles")).alias("shingle"))
    shared = each.groupBy("key", "shingle").agg(F.count("*").alias("n"), F.max("first").alias("known")).where("n > 1")
    rarest = each.where("not first").join(shared, ["key", "shingle"]).groupBy("key", "doc", "window", "open").agg(
        F.count("*").alias("size"), F.min("least").alias("least"), F.array_sort(F.collect_list(F.when(~F.col("known"), F.struct("n", "shingle")))).alias("new")
    )
    needed = F.slice("new", F.lit(1), F.greatest(F.col("size") - F.col("least") + 1, F.lit(0)).cast("int"))
    rarest = rarest.select("key", "doc", "window", "open", F.explode(needed["shingle"]).alias("shingle"))
    theirs = rarest.select("key", "shingle", F.col("doc").alias("other"), F.col("window").alias("other_window"))
    met = rarest.where("open").join(theirs, ["key", "shingle"]).where("other < doc").select("key", "doc", "other", "window", "other_window").distinct()

    lists = windows.where("not first").select("key", "doc", "window", "before", "least", "shingles").dropDuplicates(["key", "doc", "window"])
    others = lists.select("key", F.col("doc").alias("other"), F.col("window").alias("other_window"), F.col("least").alias("other_least"), F.col("before").alias("other_before"), F.col("shingles").alias("other_shingles"))
    alike = met.join(lists, ["key", "doc", "window"]).join(others, ["key", "other", "other_window"]).where(F.size(F.array_intersect("shingles", "other_shingles")) >= F.greatest("least", "other_least"))
    alike = alike.select("doc", "other", "window", "other_window", "least", "other_least", "before", "shingles", "other_before", "other_shingles")
    compared = scratch.keep(alike.mapInArrow(_mark_sure, "doc long, other long, window long, other_window long, sure boolean, same long"), "crowds")
    other = F.struct("other", "other_window")
    sure = compared.where("sure").groupBy("doc", "window").agg(F.array_distinct(F.array(F.min(other), F.max_by(other, F.struct("same", -F.col("other"))))).alias("met"))
    rest = compared.join(sure, ["doc", "window"], "left_anti")
    columns = ["doc", "other", "window", "other_window"]
    return sure.select("doc", "window", F.explode("met").alias("met")).select("doc", "met.other", "window", "met.other_window").unionAll(rest.select(columns))


def remaining_pairs(windows: DataFrame, docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``pairs_to_compare`` of ``open_windows`` with the earlier documents that may share a passage there.

    They share one of their rarest shingles that their key's first window lacks: of each window so many are taken
    that what is left is too little for a passage. Of documents that surely share one, only the first and the
    most similar are returned.
    """
    texts = windows.groupBy("doc").agg(F.collect_list(F.struct("key", "window", "open", "first", "crowd")).alias("windows")).join(docs, F.col("doc") == docs["doc_id"])
    kinds = "key long, doc long, window long, open boolean, first boolean, crowd boolean, before int, least int, shingles array<int>"
    near = scratch.keep(texts.select("doc", "text", "windows").mapInArrow(_nearby_shingles, kinds), "nearby_shingles")
    met = near.where("not crowd").repartition("key").sortWithinPartitions("key", "doc").mapInArrow(_meet_by_shingles, "doc long, other long, window long, other_window long")
    both = met.unionAll(_meet_in_crowds(near.where("crowd"), scratch))
    return _by_document(both.mapInArrow(_window_stretches, "doc long, other long, a0 long, a1 long, b0 long, b1 long"))


def _passages(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The passages that ``pairs_to_compare`` share, with their place in code points and in bytes."""

    def cut(first: str, last: str):
        return F.substring(F.col("text").cast("binary"), F.col(first).cast("int") + 1, (F.col(last) - F.col(first)).cast("int")).cast("string")

    earlier = pairs.join(docs, pairs["other"] == docs["doc_id"]).select("doc", "other", "a0", "a1", cut("b0", "b1").alias("other_text"))
    skipped = F.length(F.substring(F.col("text").cast("binary"), F.lit(1), F.col("a0").cast("int")).cast("string")).cast("long")
    both = earlier.join(docs, earlier["doc"] == docs["doc_id"]).select("doc", "other", "a0", skipped.alias("before"), cut("a0", "a1").alias("text"), "other_text")
    return both.mapInArrow(_verify, "doc_id long, start long, end long, words long, other_id long, first_byte long, last_byte long, similarity double")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, words, other_id, similarity) of passages that an earlier document has, too.

    ``docs`` has doc_id and text; other columns are ignored. A passage has at least 50 words and a
    Jaccard similarity of five-word shingles of at least 0.8 to one in the document ``other_id``, which
    has a smaller id. ``start`` and ``end`` are code points of the text. The first document with a
    passage isn't returned for it. Passages may overlap where a document shares text with several
    others. Null and short texts share nothing. Rows that repeat a
    doc_id aren't compared with each other, and what one of them shares is returned for the doc_id. Rows without one are left
    out.
    """
    scratch = Scratch(docs.sparkSession, "repeated_passages")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    met = scratch.keep(_windows_met(docs), "met")
    found = scratch.keep(_passages(_by_document(met), docs), "found")
    windows = scratch.keep(open_windows(met, found), "open")
    columns = ["doc_id", "start", "end", "words", "other_id", "similarity"]
    if windows.isEmpty():
        return found.select(columns)
    pairs = scratch.keep(remaining_pairs(windows, docs, scratch), "remaining_pairs")
    more = _passages(pairs, docs).join(found, ["doc_id", "start", "end", "other_id"], "left_anti")
    return found.select(columns).unionAll(more.select(columns))


def _free_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` doesn't have."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage left in its first document only.

    Documents of which nothing but white space is left are dropped; untouched ones stay as they are.
    ``n_chars``, where there is one, is counted again. Rows without a doc_id stay.
    """
    doc, spans_ = _free_name(docs, "doc"), _free_name(docs, "spans")
    spans = repeated_passages(docs).groupBy(F.col("doc_id").alias(doc)).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias(spans_))
    # Keep what lies between the passages: the state is the kept text and how far the text has been dealt with.
    start = F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("done"))

    def step(state, span):
        more = F.substring(F.col("text"), (state["done"] + 1).cast("int"), F.greatest(span["start"] - state["done"], F.lit(0)).cast("int"))
        return F.struct(F.concat(state["kept"], more).alias("kept"), F.greatest(state["done"], span["end"]).alias("done"))

    def finish(state):
        return F.concat(state["kept"], F.substring(F.col("text"), (state["done"] + 1).cast("int"), F.length("text")))

    cleaned = F.when(F.col(spans_).isNull(), F.col("text")).otherwise(F.aggregate(spans_, start, step, finish))
    joined = docs.join(spans, docs["doc_id"] == spans[doc], "left").withColumn("text", cleaned)
    joined = joined.where(F.col(spans_).isNull() | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col(spans_).isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return joined.select(docs.columns)
