"""Links between vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from lakeledger.llm import neighbour_graph

SCHEMA = "vec_id bigint, embedding array<float>, label int, node string"


def compared(rows, threshold):
    """Number of links and smallest reachable id of each row."""
    x = np.array([r[1] for r in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (x @ x.T >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    group = np.arange(len(rows))
    while True:
        lower = np.where(near, group, len(rows)).min(1)
        if (np.minimum(group, lower) == group).all():
            return near.sum(1), group
        group = np.minimum(group, lower)


def clusters(seed, sizes, dimensions=16, noise=0.02, singles=300):
    rng = np.random.default_rng(seed)
    found = [*rng.standard_normal((singles, dimensions))]
    for size in sizes:
        centre = rng.standard_normal(dimensions)
        found += [centre + noise * rng.standard_normal(dimensions) * np.sqrt(dimensions) for _ in range(size)]
    order = rng.permutation(len(found))
    return [(i, found[k].astype(np.float32).tolist(), i % 2, "") for i, k in enumerate(order)]


@pytest.mark.parametrize(("cell", "hood"), [(1_000, 64), (40, 12)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, cell, hood):
    monkeypatch.setattr(neighbour_graph, "CELL", cell)
    monkeypatch.setattr(neighbour_graph, "HOOD", hood)
    monkeypatch.setattr(neighbour_graph, "RECALL", 1.0)
    rows = clusters(1, [2] * 40 + [5] * 10 + [30, 90])
    got = neighbour_graph.near_duplicates(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id").collect()
    links, groups = compared(rows, 0.93)
    assert [r.vec_id for r in got] == list(range(len(rows)))
    assert [r.n_links for r in got] == links.tolist()
    assert [r.component_id for r in got] == groups.tolist()
    assert [r.kept for r in got] == (groups == np.arange(len(rows))).tolist()


def test_odd_vectors(spark):
    v = [1.0, 2.0, 3.0]
    rows = [(9, v, 1), (3, v, 1), (3, v, 1), (4, [2.0, 4.0, 6.0], 1), (5, v, 2), (6, v, None), (7, None, 1), (8, [0.0] * 3, 1)]
    rows += [(10, [], 1), (11, [1.0, None, 3.0], 1), (12, [1.0, float("nan"), 3.0], 1), (13, [1.0, float("inf"), 3.0], 1)]
    rows += [(14, [1.0, 2.0], 1), (None, v, 1), (15, [1e-30, 2e-30, 3e-30], 1)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    got = sorted(neighbour_graph.near_duplicates(table).collect(), key=lambda r: r.vec_id or 0)
    alone = [(i, 0, i, True) for i in (5, 6, 7, 8, 10, 11, 12, 13, 14)]
    linked = [(None, 5, None, False), (3, 5, 3, True), (3, 5, 3, True), (4, 5, 3, False), (9, 5, 3, False), (15, 5, 3, False)]
    assert sorted(map(tuple, got), key=lambda r: r[0] or 0) == sorted(alone + linked, key=lambda r: r[0] or 0)
    assert neighbour_graph.near_duplicates(table.limit(0)).count() == 0
