"""Hard negatives against a comparison of all rows, on made-up vectors."""

import math

import numpy as np

from clicklake.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score string, place string"


def compared(rows, anchors):
    """Every row the plain way: sort all by their score at each anchor."""
    rows = [(i, np.floor(np.float32(e).astype(float) * 256).astype(int), label) for i, e, label in rows if i is not None and e is not None and label is not None and all(x is not None and math.isfinite(x) for x in e)]
    found = []
    for a, vector, label in rows:
        if a not in anchors:
            continue
        near = sorted((-int(vector @ v), i, other) for i, v, other in rows if i != a)
        for score, positive, _ in [n for n in near if n[2] == label][:5]:
            fits = [n for n in near if n[2] != label and 50 * -score <= 100 * -n[0] <= 95 * -score]
            found += [(a, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits[:3], 1)]
    return sorted(found)


def test_equals_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK", 20)  # several blocks
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 6))
    vectors = [(centres[i % 4] + draw.normal(size=6) * draw.choice([0.01, 0.4])).tolist() for i in range(400)]
    rows = [(i - 40, v, int(draw.integers(3))) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0], i % 2) for i in range(60)]  # ties
    rows += [(2000, None, 1), (2001, [math.nan] * 6, 1), (2002, [math.inf] + [0.0] * 5, 1), (2003, [None] + [1.0] * 5, 1), (2004, vectors[1], None), (2005, [0.0] * 6, 1), (None, vectors[0], 1)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(4)
    anchors = {i for i, _, _ in rows if i is not None and i % 9 == 0} | {2000, 2005}
    found = mining.mine_hard_negatives(table, table.where(table["vec_id"].isin(anchors)))
    assert sorted(tuple(r) for r in found.collect()) == compared(rows, anchors)


def test_bounds_leave_out_no_score():
    draw = np.random.default_rng(6)
    vectors = np.floor(draw.normal(size=(50, 5)) * [100, 100, 5, 5, 5])
    order, parent, distance = mining.spanning_tree(vectors)
    assert sorted(order) == list(range(50)) and (parent[1:] < np.arange(1, 50)).all() and parent[0] == -1
    vectors = vectors[order]
    assert np.allclose(distance[1:], np.linalg.norm(vectors[1:] - vectors[parent[1:]], axis=1))
    depth = np.zeros(50, int)
    for i in range(1, 50):
        depth[i] = depth[parent[i]] + 1
    levels = [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]
    block = mining.Anchors(np.arange(50), np.zeros(50), vectors, parent, distance, levels, None, None)
    others = np.floor(draw.normal(size=(300, 5)) * 10)
    exact = vectors @ others.T
    low, high = np.full(50, 2500.0), np.full(50, 3000.0)
    found = mining.scores_in_windows(block, others, low, high)
    known = ~np.isnan(found)
    assert (found[known] == exact[known]).all() and known[(exact >= 2500) & (exact <= 3000)].all() and not known.all()


def test_odd_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 1, "", ""), (1, [1.0, 0.0], 1, "", ""), (2, [1.0], 1, "", ""), (3, [0.75, 0.0, 9.0], 2, "", ""), (3, [0.75, 0.0, 9.0], 2, "", ""), (4, [], 2, "", "")], SCHEMA)
    one = table.where("vec_id = 1")
    assert sorted(tuple(r) for r in mining.mine_hard_negatives(table, one).collect()) == [(1, 2, 1, 3, 65536, 49152), (1, 2, 2, 3, 65536, 49152)]
    assert mining.mine_hard_negatives(table.where("false"), one).count() == 0
    assert mining.mine_hard_negatives(table, one.where("false")).count() == 0
