"""Transfer networks agree with a union-find over the same links."""

from __future__ import annotations

import datetime as dt

from conftest import table_dir
from lakeledger.operators.graph import connected_components, first_reached, transfer_rings
from lakeledger.plans import reports


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {x: find(x) for x in list(parent)}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {x: (c, sizes[c]) for x, c in comp.items()}


def test_small_graph_with_odd_links(spark):
    # A chain, a star around a hub, a self-transfer, a repeated link and a
    # reversed link; ids are made up for the test.
    links = [(5, 4), (4, 3), (3, 2), (9, 100), (9, 101), (9, 102), (7, 7), (2, 5), (5, 2), (200, 150)]
    edges = spark.createDataFrame(links, "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    expected = union_find(links)
    assert got == {x: c for x, (c, _) in expected.items()}


def test_long_chain_converges(spark):
    links = [(i + 1, i) for i in range(1, 300)]
    edges = spark.createDataFrame(links, "src bigint, dst bigint")
    got = connected_components(edges)
    assert got.select("component").distinct().collect()[0][0] == 1
    assert got.count() == 300


def test_money_is_followed_in_order_of_time(spark):
    # Accounts and days are made up for the test.
    def day(n):
        return dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)

    origins = [(1, day(2)), (1, day(9)), (8, day(20))]
    # 5 is reached directly on day 12 and, through 2 and 3, on day 5; only then does its transfer of day 6 count.
    moves = [(1, 5, 12), (1, 2, 3), (2, 3, 4), (3, 5, 5), (5, 6, 6), (5, 7, 13), (6, 8, 7), (1, 9, 2), (9, 4, 30), (7, 1, 14), (5, 5, 1)]
    transfers = spark.createDataFrame([(a, b, day(n)) for a, b, n in moves * 2], "source bigint, cible bigint, le timestamp")
    got = first_reached(spark.createDataFrame(origins, "compte_id bigint, le timestamp"), transfers)
    found = {r.compte_id: (r.day, r.origine) for r in got.selectExpr("compte_id", "day(atteint_le) day", "origine").collect()}
    assert found == {1: (2, True), 2: (3, False), 3: (4, False), 5: (5, False), 6: (6, False), 7: (13, False), 8: (7, False)}
    assert first_reached(spark.createDataFrame([], "compte_id bigint, le timestamp"), transfers).count() == 0


def test_transfer_rings_match_union_find(spark):
    path = table_dir("sf0.01")
    from lakeledger.plans.layers import Layers

    virements = Layers(spark, path).clean("virements")
    links = [
        (r[0], r[1])
        for r in virements.select("compte_source_id", "compte_destinataire_id").collect()
        if r[0] is not None and r[1] is not None
    ]
    expected = union_find(links)
    got = {r["compte_id"]: (r["composante"], r["taille"]) for r in reports.transfer_rings(spark, path).collect()}
    assert got == expected
    assert transfer_rings(virements).columns == ["compte_id", "composante", "taille"]
