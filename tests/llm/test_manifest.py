"""The manifest against trees built in plain Python, on made-up documents."""

import hashlib
import random
from collections import defaultdict

import pytest

from clicklake.llm.manifest import FANOUT, LEAF_COLUMNS, build_manifest, verify_documents
from clicklake.llm.scratch import Scratch

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, rank string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [None if v is None else str(v) for v in row[: len(LEAF_COLUMNS)]]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def grown(nodes):
    """The root, and for each node the digests beside its way up, level by level."""
    beside, place = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        for i, p in enumerate(place):
            beside[i] += "".join(runs[p // FANOUT][: p % FANOUT] + runs[p // FANOUT][p % FANOUT + 1 :])
            place[i] = p // FANOUT
        nodes = [digest(*run) for run in runs]
    return nodes[0], beside


def expected(rows):
    """doc_id -> (leaf, subroot, root, digest of the proof)"""
    trees = defaultdict(list)
    for row in rows:
        trees[row[2]].append(row)
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    made = {lang: grown([leaf(r) for r in sorted(trees[lang])]) for lang in langs}
    root, above = grown([made[lang][0] for lang in langs])
    return {
        r[0]: (leaf(r), made[lang][0], root, digest(beside, top))
        for lang, top in zip(langs, above, strict=True)
        for r, beside in zip(sorted(trees[lang]), made[lang][1], strict=True)
    }


def made_up(sizes):
    draw = random.Random(4)
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    ids = draw.sample(range(-50, 10_000), len(langs))
    return [(i, None if i % 5 == 0 else f"s{i % 3}", lang, i, None if i % 7 == 0 else "Ä text " * (i % 4), "x", "y") for i, lang in zip(ids, langs, strict=True)]


@pytest.mark.parametrize("sizes", [{"en": 75, None: 9, "": 1, "é": 8, "z": 2}, {"en": 1}, {"en": 17}, {f"l{i}": 1 for i in range(20)}])
def test_documents_are_verified_against_the_root(spark, sizes):
    rows = made_up(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    manifest = build_manifest(docs, Scratch(spark, "manifest"))
    delivered = [(*r[:4], (r[4] or "") + "!", *r[5:]) if r[0] % 2 else r for r in rows] + [(-99, "s", "en", 1, "not published", "x", "y")]
    found = {r["doc_id"]: r for r in verify_documents(manifest, spark.createDataFrame(delivered, SCHEMA)).collect()}
    assert len(found) == len(delivered)
    for doc_id, values in expected(rows).items():
        r = found[doc_id]
        assert (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) == values
        assert r["verified"] == (doc_id % 2 == 0) == (r["folded_root"] == r["root"])
    assert found[-99]["leaf"] is None and found[-99]["verified"] is False


def test_odd_rows(spark):
    row = (1, "s", "en", 1, "text", "x", "y")
    docs = spark.createDataFrame([row] * 20 + [(1, "s", "en", 1, "other", "x", "y"), (None,) * 7, (None, "s", "en", 1, "t", "x", "y")], SCHEMA)
    found = verify_documents(build_manifest(docs, Scratch(spark, "manifest")), docs).collect()
    assert len(found) == 23 and all(r["verified"] for r in found)
    nothing = docs.where("false")
    assert verify_documents(build_manifest(nothing, Scratch(spark, "manifest")), nothing).count() == 0
