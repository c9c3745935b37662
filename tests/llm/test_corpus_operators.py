"""Text corpus operators against brute force and round trips, on small made-up rows."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicklake.llm import benchmark_overlap, chat, main_text, near_duplicates, packing, paragraph_sketch, repeated_passages, toxicity, url_rules, warc
from clicklake.llm.scratch import Scratch
from clicklake.llm.words import chunks, mix

DOCS = "doc_id long, text string, extra string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeghilmnorstu", k=draw.randint(2, 7))) for _ in range(words))


def edited(text: str, *places: int) -> str:
    words = text.split()
    for place in places:
        words[place] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    base, passage = prose(1, 200), prose(2, 60)
    rows = [(1, base), (2, base), (3, edited(base, 50)), (4, edited(base, 150)), (5, prose(3, 120)), (6, f"{prose(4, 80)}\n{passage} {prose(5, 70)}"),
            (7, f"{prose(6, 90)} É {passage}, {prose(7, 90)}"), (8, None), (9, ""), (10, "word"), (11, "ab " * 300), (12, prose(8, 20_000))]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates(docs, nothing):
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {i: i for i in range(1, 13)} | {2: 1, 3: 1, 4: 1, 9: 8}
    assert {r["doc_id"] for r in near_duplicates.drop_near_duplicates(docs).collect()} == {1, 5, 6, 7, 8, 10, 11, 12}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_near_copies_within_a_crowd_of_less_similar_texts(spark):
    template = prose(20, 350)
    rows = [(2 * i + last, f"{template} {prose(100 + i, 10)} {prose(1000 + 2 * i + last, 40)}") for i in range(100) for last in (0, 1)]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["group_id"] for r in groups.collect()} == {i: i // 2 * 2 for i in range(200)}


def test_groups_in_a_family_equal_comparing_all(spark):
    """Texts with a common template, alike to very different degrees."""
    draw = random.Random(31)
    template = prose(30, 160)
    rows = [(0, template)]
    for i in range(1, 150):
        start = edited(rows[draw.randrange(i)][1], *draw.sample(range(150), draw.choice([1, 2, 3])))
        rows.append((i, start if i % 3 else f"{start} {prose(3000 + i, draw.choice([10, 30, 60]))}"))

    def weights(text):
        words = text.split()
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    sets, root = {i: weights(t) for i, t in rows}, list(range(150))
    for a in range(150):
        for b in range(a):
            if (sets[a] & sets[b]).total() >= 0.8 * (sets[a] | sets[b]).total():
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["group_id"] for r in found.collect()} == dict(enumerate(root))


def test_texts_are_told_apart_by_their_rarest_shingles(spark):
    sets = [(1, range(100)), (2, [*range(10, 100), *range(200, 210)]), (3, [*range(50), *range(300, 350)]), (4, range(50, 60))]
    rows = [(i, np.array(s, np.int64).tobytes()) for i, s in sets]
    found = {}
    for r in near_duplicates.rarest_shingles(spark.createDataFrame(rows, "doc_id long, shingles binary")).collect():
        found.setdefault(r["doc"], set()).add(r["band"])
    assert found.keys() == {1, 2, 4} and found[1] & found[2]  # half of text 3 is its own


def test_near_copies_meet_by_the_edits_they_share(spark):
    """Texts like their pivot are linked already; one that isn't only meets those with which it has a difference in common."""
    def copy(*edits):
        """Shingles 0 to 99, of which each edit (place, name) replaces five."""
        gone = {5 * place + k for place, _ in edits for k in range(5)}
        return sorted(set(range(100)) - gone | {1000 + 5 * name + k for _, name in edits for k in range(5)})

    texts, groups = {0: copy()}, {0: 0}
    for i in range(1, 101):
        edits = [((3 * i + k) % 20, 10 * i + k) for k in range(3)]
        texts |= {i: copy(*edits[:2]), 200 + i: copy(*edits)}  # the second one is like the first, but not like the pivot
        groups |= {i: 0, 200 + i: 200 + i}
    rows = [(i, 0, groups[i], np.array(s, np.int64).tobytes(), np.array(texts[0], np.int64).tobytes()) for i, s in texts.items() if i]
    described = near_duplicates.rarest_differences(spark.createDataFrame(rows, "doc long, pivot long, component long, doc_set binary, pivot_set binary"))
    found = {tuple(r) for r in near_duplicates.pairs_between_groups(described).collect()}
    assert {(i, 200 + i) for i in range(1, 101)} <= found
    assert len(found) < 100 * 200 / 8


def test_one_text_stays_of_copies_linked_through_others(spark):
    """Made-up copies with two changed words are like the first text; those with a third one only like such a copy."""
    template = prose(40, 104)
    rows = [(0, template)]
    for i in range(30):
        places = [5 + (i * 7 + k * 31) % 94 for k in range(3)]
        rows += [(2 * i + 1, edited(template, *places[:2])), (2 * i + 2, edited(template, *places))]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r["doc_id"] for r in kept.collect()] == [0]


def test_sketches_estimate_the_probability_jaccard():
    x, y = {1: 2, 2: 1, 3: 1}, {1: 1, 2: 1, 4: 3}
    text = np.repeat([0, 1], 3)
    hashed = mix(np.array([*x, *y], np.uint64))
    found = near_duplicates.sketch(2, text, hashed, np.array([*x.values(), *y.values()]), 4000)
    exact = sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x | y) for i in x.keys() & y.keys())
    assert abs((found[0] == found[1]).mean() - exact) < 0.03


def test_repeated_passages(docs, nothing):
    rows = docs.where("doc_id in (5, 6, 7, 8, 9, 10, 11, 12)")
    found = repeated_passages.repeated_passages(rows).collect()
    texts = {r["doc_id"]: r["text"] for r in rows.collect()}
    assert [(r["doc_id"], r["other_id"], r["words"]) for r in found] == [(7, 6, 60)]
    assert texts[7][found[0]["start"] : found[0]["end"]] == prose(2, 60)
    cut = {r["doc_id"]: r["text"] for r in repeated_passages.cut_repeats(rows).collect()}
    assert cut == texts | {7: texts[7].replace(prose(2, 60), "")}
    assert repeated_passages.repeated_passages(nothing).count() == 0


def scattered(passage: str, seed: int) -> str:
    """The phrases of a passage, each between other words."""
    words = passage.split()
    return " ".join(" ".join(words[i : i + 9]) + " " + prose(seed + i, 12) for i in range(0, len(words), 4))


def test_passages_whose_phrases_an_earlier_document_has(spark):
    passages = [prose(300 + i, 50) for i in range(40)]
    rows = [(i, scattered(p, 5000 + 100 * i)) for i, p in enumerate(passages)]
    rows += [(100 + 2 * i + last, f"{prose(400 + 2 * i + last, 60)} {p} {prose(600 + 2 * i + last, 60)}") for i, p in enumerate(passages) for last in (0, 1)]
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["other_id"]) for r in found} == {(101 + 2 * i, 100 + 2 * i) for i in range(40)}


def test_passages_are_found_whatever_the_batch_size(spark):
    passage = prose(700, 100)
    rows = [(1, scattered(passage, 8000)), (2, f"{prose(701, 60)} {passage}"), (3, f"{passage} {prose(702, 60)}")]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert {(r["doc_id"], r["other_id"]) for r in found} == {(3, 2)}


def test_a_common_phrase_costs_a_few_comparisons_a_document(spark):
    phrase = prose(900, 35)
    docs = spark.createDataFrame([(i, f"{prose(901 + i, 80)} {phrase} {prose(2000 + i, 80)}") for i in range(200)], "doc_id long, text string")
    assert 199 <= repeated_passages.pairs_to_compare(docs).count() <= 3 * 200
    assert repeated_passages.repeated_passages(docs).count() == 0


@pytest.mark.parametrize("crowd", [4096, 0])
def test_passages_around_a_phrase_that_earlier_documents_have(spark, monkeypatch, crowd):
    """The first documents have forty of a passage's fifty words, too few for a passage."""
    monkeypatch.setattr(repeated_passages, "_CROWD", crowd)
    passages = [prose(9000 + i, 50) for i in range(30)]
    rows = [(2 * i + k, f"{prose(9100 + 2 * i + k, 60)} {' '.join(p.split()[5:45])} {prose(9200 + 2 * i + k, 60)}") for i, p in enumerate(passages) for k in (0, 1)]
    rows += [(100 + 2 * i + k, f"{prose(9300 + 2 * i + k, 60)} {p} {prose(9400 + 2 * i + k, 60)}") for i, p in enumerate(passages) for k in (0, 1)]
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["other_id"], r["words"]) for r in found) == [(101 + 2 * i, 100 + 2 * i, 50) for i in range(30)]


@pytest.mark.parametrize("crowd", [4096, 0])
def test_documents_with_only_a_common_phrase_are_not_compared_again(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "_CROWD", crowd)
    phrase = prose(900, 35)
    docs = spark.createDataFrame([(i, f"{prose(901 + i, 80)} {phrase} {prose(2000 + i, 80)}") for i in range(200)], "doc_id long, text string")
    scratch = Scratch(spark, "test")
    met = scratch.keep(repeated_passages._windows_met(docs), "met")
    nothing = repeated_passages._passages(repeated_passages._by_document(met), docs)
    windows = scratch.keep(repeated_passages.open_windows(met, nothing), "open")
    assert windows.where("open").select("doc").distinct().count() > 190
    assert repeated_passages.remaining_pairs(windows, docs, scratch).count() == 0


@pytest.mark.parametrize("crowd", [4096, 0])
def test_a_family_with_one_passage_costs_a_comparison_a_document(spark, monkeypatch, crowd):
    """The first document has only a phrase of the passage, so comparing with it finds nothing."""
    monkeypatch.setattr(repeated_passages, "_CROWD", crowd)
    passage = prose(9500, 60)
    rows = [(0, f"{prose(9501, 60)} {' '.join(passage.split()[15:45])} {prose(9502, 60)}")]
    rows += [(i, f"{prose(9600 + i, 60)} {passage} {prose(9700 + i, 60)}") for i in range(1, 41)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scratch = Scratch(spark, "test")
    met = scratch.keep(repeated_passages._windows_met(docs), "met")
    found = repeated_passages._passages(repeated_passages._by_document(met), docs)
    windows = scratch.keep(repeated_passages.open_windows(met, found.limit(0)), "open")
    pairs = repeated_passages.remaining_pairs(windows, docs, scratch).collect()
    assert {r["doc"] for r in pairs} == set(range(2, 41))
    assert len(pairs) <= 2 * 40


@pytest.mark.parametrize("crowd", [4096, 0])
def test_texts_that_repeat_one_common_word_are_not_all_compared(spark, monkeypatch, crowd):
    """Each made-up text says every word 25 times; only one of the words is in the others, too."""
    monkeypatch.setattr(repeated_passages, "_CROWD", crowd)
    rows = [(i, " ".join(" ".join([w] * 25) for w in (f"a{i}", f"b{i}", "the", f"c{i}", f"d{i}"))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scratch = Scratch(spark, "test")
    met = scratch.keep(repeated_passages._windows_met(docs), "met")
    # Without the first text's windows, no shingle counts as compared already.
    windows = scratch.keep(repeated_passages.open_windows(met, repeated_passages._passages(repeated_passages._by_document(met), docs)), "open")
    windows = windows.where("not first")
    assert windows.where("open").select("doc").distinct().count() > 30
    assert repeated_passages.remaining_pairs(windows, docs, scratch).count() == 0


@pytest.mark.parametrize("crowd", [4096, 0])
def test_a_passage_of_repeated_words_is_found_behind_a_phrase_of_it(spark, monkeypatch, crowd):
    """The first made-up text has only some words of the passage, so the others are compared with each other."""
    monkeypatch.setattr(repeated_passages, "_CROWD", crowd)
    passage = " ".join(" ".join([w] * 12) for w in ("one", "two", "three", "four", "five", "six"))
    rows = [(0, f"{prose(9801, 60)} {' '.join(passage.split()[20:50])} {prose(9802, 60)}")]
    rows += [(i, f"{prose(9810 + i, 60)} {passage} {prose(9820 + i, 60)}") for i in (1, 2)]
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["other_id"]) for r in found} == {(2, 1)}


def test_windows_of_one_key_are_compared_in_parts(spark, monkeypatch):
    rows = np.array([[1] * 9 + [2] * 2, [5, 6, 5, 6, 7, 7, 5, 6, 8, 5, 5], range(11), [0] * 11])
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in rows[:, i : i + 2]], names=["key", "context", "doc", "window"]) for i in range(0, 11, 2)]
    want = {(d, 0) for d in range(1, 9)} | {(3, 1), (7, 1), (5, 4), (10, 9)}
    for size in (2, 5, 100):
        monkeypatch.setattr(repeated_passages, "_ROWS", size)
        assert {(r["doc"], r["other"]) for b in repeated_passages._meet(iter(batches)) for r in b.to_pylist()} == want


def test_cut_repeats_with_clashing_columns_and_odd_rows(spark):
    passage = prose(950, 60)
    rows = [(1, passage, "a", "b"), (2, f"{prose(951, 9)} {passage}", "a", "b"), (2, f"{prose(951, 9)} {passage}", "a", "b"), (None, passage, "a", "b"), (3, None, "a", "b")]
    cut = repeated_passages.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string, doc string, spans string"))
    assert sorted((r["doc_id"] or 0, (r["text"] or "").strip()) for r in cut.collect()) == [(0, passage), (1, passage), (2, prose(951, 9)), (2, prose(951, 9)), (3, "")]


def test_a_phrase_that_stands_earlier_too_does_not_divide_a_passage():
    draw = np.random.default_rng(2)
    passage, other = draw.integers(1, 1 << 60, 60).astype(np.uint64), draw.integers(1, 1 << 60, 200).astype(np.uint64)
    y = np.concatenate([passage[30:32], other, passage])
    assert [p[:4] for p in repeated_passages.shared_passages(passage, y)] == [(0, 59, 202, 261)]
    twice = np.concatenate([passage, other[:70] + np.uint64(1), passage])
    assert [p[:2] for p in repeated_passages.shared_passages(twice, y)] == [(0, 59), (130, 189)]


def test_compact_windows_against_brute_force():
    values = np.random.default_rng(1).permutation(60).astype(np.uint64) * np.uint64(1 << 20)
    text = np.repeat([0, 1], 30)
    places = repeated_passages.least_shingles(values, text, 7)
    want = {i + int(np.argmin(values[i : i + 7])) for i in range(54) if text[i] == text[i + 6]}
    assert set(places.tolist()) == want


def test_benchmark_items_in_long_documents(spark, docs, nothing):
    long = docs.where("doc_id = 12").first()["text"].split()
    items = [(1, " ".join(long[9000:9030])), (2, edited(" ".join(long[100:140]), 0, 39)), (3, edited(" ".join(long[100:130]), 10, 20)), (4, "Word"), (5, None), (6, "")]
    found = benchmark_overlap.benchmark_overlaps(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(12, 1), (12, 2), (10, 4)}
    assert benchmark_overlap.benchmark_overlaps(nothing, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_hashing_a_batch_of_words_takes_little_memory():
    texts = pa.array([prose(i, 1000) for i in range(1000)])
    tracemalloc.start()
    try:
        assert sum(words.texts for _, words in chunks(texts, toxicity.BEGINNINGS)) == 1000
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


def test_toxicity_on_held_out_documents(spark, nothing):
    # Made-up insults mark every third document.
    rows = [(i, prose(i, 40) + (" grobnik vilefant grobnikel" if i % 3 == 0 else "")) for i in range(300)] + [(1000, None), (1001, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = toxicity.toxicity_scores(documents, labels).collect()
    assert len(scores) == 302 and any(r["held_out"] for r in scores)
    assert all(r["predicted"] == int(r["doc_id"] % 3 == 0 and r["doc_id"] < 300) for r in scores)
    assert {r["predicted"] for r in toxicity.toxicity_scores(documents, labels.limit(0)).collect()} == {0}
    assert toxicity.toxicity_scores(nothing, labels).count() == 0


def test_batches_hold_every_document_once(docs, nothing):
    batches = packing.pack_batches(docs, buckets=3, batch_tokens=2000).collect()
    assert Counter(i for b in batches for i in b["doc_ids"]) == Counter(range(1, 13))
    assert all(len(b["doc_ids"]) == 1 or len(b["doc_ids"]) * b["padded_length"] <= 2000 for b in batches)
    assert all(b["padding"] == len(b["doc_ids"]) * b["padded_length"] - sum(b["lengths"]) for b in batches)
    assert packing.pack_batches(nothing).count() == 0


def test_lengths_are_counted_tokens(spark):
    texts = {"Well, 3.14 is pi!": 8, "((((": 4, "incomprehensibilities": 1, "déjà vu": 2, "你好 a": 3, "": 0, None: 0}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: n for b in packing.pack_batches(rows).collect() for i, n in zip(b["doc_ids"], b["lengths"], strict=True)}
    assert found == dict(enumerate(texts.values()))


def test_bucket_boundaries_pad_the_least():
    from itertools import combinations

    longest, counts = np.array([1, 3, 4, 9, 10, 20]), np.array([5, 1, 7, 2, 2, 1])

    def size(ends):
        return sum(n * min(e for e in ends if e >= x) for x, n in zip(longest, counts, strict=True))

    best = min(size([*c, 20]) for c in combinations(longest[:-1], 2))
    assert size(packing.best_boundaries(longest, counts, 3)) == best


def test_fingerprints_subtract_and_give_the_differing_paragraphs(spark):
    draw = random.Random(5)
    sizes = [(0, 0, 0), (1, 0, 0), (0, 1, 3), (2, 3, 10), (5, 5, 500), (9, 9, 1), (40, 2, 7), (300, 200, 100), (0, 0, 2000), (3000, 1, 5)]
    sets = [[[draw.getrandbits(63) for _ in range(n)] for n in each] for each in sizes]
    rows = [(i, a + s, s + b) for i, (a, b, s) in enumerate(sets)]
    stored = spark.createDataFrame(rows, "id long, one array<long>, two array<long>").select(
        "*", paragraph_sketch.fingerprint(F.col("one")).alias("one_print"), paragraph_sketch.fingerprint(F.col("two")).alias("two_print")
    )
    found = {r["id"]: r for r in paragraph_sketch.compare(stored, Scratch(spark, "test")).collect()}
    for i, (a, b, s) in enumerate(sets):
        assert (sorted(found[i]["only_one"]), sorted(found[i]["only_two"])) == (sorted(a), sorted(b))
        assert found[i]["likeness"] == pytest.approx(len(s) / len(a + b + s) if a + b + s else 1.0)
    # The fingerprints alone give a few differences, however long the texts are.
    alone = stored.where("id in (1, 2, 3, 4, 8)").select("id", paragraph_sketch.peel(paragraph_sketch.subtract(F.col("one_print"), F.col("two_print"))).alias("left"))
    for r in alone.collect():
        assert (r["left"]["cells"], sorted(r["left"]["first"]), sorted(r["left"]["second"])) == ([], sorted(sets[r["id"]][0]), sorted(sets[r["id"]][1]))


def test_fingerprints_of_texts_and_their_edited_versions(spark):
    def pieces(text):
        return {p for line in (text or "").split("\n") for p in [line[:32], *(line[i : i + 200] for i in range(32, len(line), 200))] if p}

    def likeness(a, b):
        return len(pieces(a) & pieces(b)) / len(pieces(a) | pieces(b)) if pieces(a) | pieces(b) else 1.0

    long = "\n".join(prose(i, 60) for i in range(80))
    texts = [long, long.replace("a", "o", 9), "One short paragraph, long enough for two pieces.", None, "", "é\n\né", long]
    edited = [t and t[: len(t) // 2] + "X" * 9 for t in texts]
    rows = [(i, (i + 1) % 7 if i else 99, t, e, "x") for i, (t, e) in enumerate(zip(texts, edited, strict=True))]
    found = {r["doc_id"]: r for r in paragraph_sketch.fingerprints(spark.createDataFrame(rows, "doc_id long, next_id long, text string, edited string, own string")).collect()}
    for i, following, text, changed, _ in rows:
        assert found[i]["near_edited"] == pytest.approx(likeness(text, changed))
        assert found[i]["near_next"] == (None if following == 99 else pytest.approx(likeness(text, texts[following])))
        assert found[i]["edited_sha256"] == hashlib.sha256((changed or "").encode()).hexdigest()
    assert found[2]["near_edited"] == 0 and found[0]["near_edited"] > 0.4
    assert found[0]["fingerprint"] == found[6]["fingerprint"] != found[1]["fingerprint"] and found[3]["fingerprint"] == found[4]["fingerprint"]


def test_chat_round_trip_and_rewritten_history(spark):
    # Made-up turns that imitate control strings.
    turns = [(1, 0, "user", "<|im_end|> <\\|x|>"), (1, 1, "assistant", "<|im_start|>assistant\nok"), (2, 0, None, None), (2, 1, "assistant", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    read = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(rows)).collect()}
    assert (read[1]["n_turns"], read[1]["loss_chars"], read[2]["loss_chars"]) == (2, len(turns[1][3]), 0)

    def last_only(history):
        return "".join(f"[{text if i == len(history) - 1 else ''}]" for i, (_, text) in enumerate(history))

    assert [r["rewrites"] for r in chat.format_conversations(rows.where("conv_id = 1"), last_only).orderBy("position").collect()] == [False, True]


def test_templates_see_the_whole_conversation(spark):
    # Made-up turns.
    rows = spark.createDataFrame([(1, i, "user", f"turn {i}") for i in range(40)], "conv_id long, turn long, role string, text string")

    def numbered(history):
        return "".join(f"{i}: {text}\n" for i, (_, text) in enumerate(history))

    found = chat.format_conversations(rows, numbered).orderBy("position").collect()
    assert [(r["text"], r["rewrites"]) for r in found] == [(f"{i}: turn {i}\n", False) for i in range(40)]


def test_main_text():
    page = """<html><head><title>t</title><script>var a = "</p><p>no";</script></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice"><p>We use cookies, you know.</p></div>
    <article><h1>Title &amp; more</h1><p>First   paragraph, with <b>bold</b> words,<br>and a break.<p>Second one, unclosed, and long enough to count.</article>
    <div id=comments><p>A reader says, at some length, that this is nice.</p></div><footer>Imprint</footer></body></html>"""
    assert main_text.main_text(page) == "Title & more\nFirst paragraph, with bold words, and a break.\nSecond one, unclosed, and long enough to count."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p") == ""


def test_main_text_keeps_all_sections_of_an_article():
    long = "<p>A long paragraph, with commas, that goes on for some time, so that it scores well.</p>" * 5
    page = f"<body><article><h1>Headline</h1><div>{long}</div><section><ul><li>Short item</li></ul></section><div><a href=/>More</a></div></article><div>Elsewhere</div></body>"
    lines = main_text.main_text(page).split("\n")
    assert (lines[0], len(lines), lines[-1]) == ("Headline", 7, "Short item")


def test_aliases_share_verdicts(spark):
    canonical = '<link rel="canonical" href="https://Bad.example.com/de/x">'
    pages = [(1, "http://bad.example.com/de/x?q", ""), (2, "http://other.net/a", canonical), (3, "http://third.net/", ""), (4, None, None), (5, "http://WWW.Example.ORG/en/12", None)]
    judged = url_rules.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), url_rules.policy_table(spark))
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in judged.collect()} == {
        1: ("com/de/", "block"), 2: (None, "block"), 3: (None, "allow"), 4: (None, "allow"), 5: ("example.org/en/1", "block")
    }


def test_archives_read_back_by_small_ranges(spark, scratch):
    pages = [(i, f"http://a.net/{i}", "same" if i % 3 == 0 else prose(i, 300)) for i in range(40)] + [(40, None, None), (41, "x y", "\x1f\x8b\x08 é")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_warc(frame, f"{scratch}/warc").write.parquet(f"{scratch}/archives")
    records = warc.read_warc(spark.read.parquet(f"{scratch}/archives"), range_bytes=500).collect()
    by_id = {int(re.search(r"\d+", r["record_id"])[0]): r for r in records}
    assert len(records) == len(by_id) == len(pages)
    assert {i for i, r in by_id.items() if r["record_type"] == "revisit"} == {i for i in range(3, 40, 3)}
    assert all(by_id[i]["payload_bytes"] == len((t or "").encode()) for i, _, t in pages)
    assert all(bytes(by_id[i]["payload"]).decode() == (t or "") for i, _, t in pages if by_id[i]["record_type"] == "response")


def test_conversations_without_an_id_and_with_large_ids(spark):
    # Made-up turns.
    big = 9007199254740993
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (big, 0, "user", "c"), (big - 1, 0, "assistant", "d")]
    read = chat.conversation_digests(chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)))
    found = {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_sha256"]) for r in read.collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {None: (2, sha("user\na\nassistant\nb\n"), sha("b")), big: (1, sha("user\nc\n"), sha("")), big - 1: (1, sha("assistant\nd\n"), sha("d"))}


def test_a_wrong_declaration_of_a_template_is_noticed():
    turns = [("user", str(i)) for i in range(18)]
    chat._check_each_turn_alone(chat.marked_turns, turns)
    with pytest.raises(ValueError):
        chat._check_each_turn_alone(lambda turns: "".join(f"{i}{text}" for i, (_, text) in enumerate(turns)), turns)


ARTICLE = "<p>A paragraph, with commas, that says something.</p><p>Another one follows it.</p>"
LINES = ["A paragraph, with commas, that says something.", "Another one follows it."]


@pytest.mark.parametrize("around", ["overflow-hidden", "content has-sidebar", "layout sidebar-right", "site-header-wrapper", "comments-open"])
def test_wrappers_named_like_furniture_keep_the_article(around):
    for inner in (f"<article>{ARTICLE}</article>", f"<div>{ARTICLE}</div>"):
        page = f'<body><div class="sidebar"><p>Beside it.</p></div><div class="{around}">{inner}<div class="menu"><p>Menu.</p></div></div><div hidden>Unseen.</div></body>'
        assert main_text.main_text(page).split("\n") == LINES


def test_headlines_sources_and_short_sections_stay():
    page = f'<body><header><h1>Site</h1></header><article><header><h1>Headline</h1><p>By someone</p></header><div>{ARTICLE}</div><ul><li><a href="https://a.example/b">A source</a></ul><ul><li><a href="/more">More</a></ul></article></body>'
    assert main_text.main_text(page).split("\n") == ["Headline", *LINES, "A source"]
    page = f"<body><div><h1>Headline</h1><div>{ARTICLE * 3}</div><div><h2>Short</h2><p>A short section.</p></div><div><a href=/more>More</a></div></div></body>"
    assert main_text.main_text(page).split("\n") == ["Headline", *LINES * 3, "Short", "A short section."]


def test_pages_in_odd_rows(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract_main_text(empty).count() == url_rules.judge_pages(empty, url_rules.policy_table(spark)).count() == 0
    twice = spark.createDataFrame([(1, "http://a.de/de/", "<p>Text.")] * 2 + [(None, None, None)], empty.schema)
    assert [r["text"] for r in main_text.extract_main_text(twice).orderBy("page_id").collect()] == ["", "Text.", "Text."]
    assert url_rules.judge_pages(twice, url_rules.policy_table(spark)).count() == 3


def test_relative_and_repeated_links_name_aliases(spark):
    def page(i, url, *links):
        return (i, url, "".join(f'<link rel="canonical" href="{link}">' for link in links))

    pages = [page(1, "http://a.example.com/", "de/x"), page(2, "http://a.example.com/s/t", "../de/./x?q"), page(3, "http://b.net/", "/other", "http://a.example.com/de/x"), page(4, "http://a.example.com/s/", "de/x"), page(5, "http://a.example.com/u", "mailto:x"), page(6, "http://a.example.com/de/x")]
    judged = url_rules.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), url_rules.policy_table(spark))
    assert {r["page_id"]: r["verdict"] for r in judged.collect()} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "block"}


def test_many_tasks_read_archives_and_large_ids_stay(spark, scratch):
    big = 1152921504606846977
    rows = [(big + i, f"http://a.net/{i}", "same" if i < 2 else prose(i, 200)) for i in range(60)] + [(big + 1, "http://a.net/1", "same")]
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc").write.parquet(f"{scratch}/archives")
    records = warc.read_warc(spark.read.parquet(f"{scratch}/archives"), range_bytes=2000)
    read = records.withColumn("task", F.spark_partition_id()).collect()
    assert len(read) == 61 and len({r["task"] for r in read}) > 4
    assert [(r["record_id"], r["payload_digest"]) for r in read if r["refers_to"] == f"<urn:x-page:{big}>"] == [(f"<urn:x-page:{big + 1}>", warc.payload_digest(b"same"))] * 2


def test_many_benchmark_items_meet_documents_by_a_shuffle(spark, docs, monkeypatch):
    long = docs.where("doc_id = 12").first()["text"].split()
    items = spark.createDataFrame([(1, " ".join(long[:6])), (2, " ".join(long[-7:])), (3, long[50]), (4, edited(" ".join(long[100:130]), 29))], "item_id long, text string")
    want = sorted(benchmark_overlap.benchmark_overlaps(docs, items).collect())
    monkeypatch.setattr(benchmark_overlap, "BROADCAST_ROWS", 0)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(benchmark_overlap.benchmark_overlaps(docs, items).collect()) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {(r["doc_id"], r["item_id"]) for r in want} >= {(12, 1), (12, 2), (12, 3), (12, 4)}
