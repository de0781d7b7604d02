"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from conftest import duck_views, table_dir
from lakeledger.plans import gold, reports


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_daily_active_accounts_within_five_percent(spark, folder):
    path = table_dir(folder)
    exact = dict(
        duck_views(path)
        .sql(
            "SELECT CAST(timezone('UTC', date_transaction) AS DATE), count(DISTINCT compte_id) FROM mouvements "
            "WHERE compte_id IS NOT NULL AND date_transaction IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    got = reports.approx_daily_active_accounts(spark, path).collect()
    assert len(got) == len({r["jour"] for r in got}) == len(exact)
    for r in got:
        assert abs(r["nb_comptes_estime"] - exact[r["jour"]]) <= 0.05 * exact[r["jour"]], r


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amount_quantiles_within_one_percent_of_rank(spark, folder):
    path = table_dir(folder)
    con = duck_views(path)
    amounts: dict = {}
    for canal, montant in con.sql(f"SELECT canal, montant FROM ({gold.FACT_TRANSACTIONS_SQL})").fetchall():
        amounts.setdefault(canal, []).append(montant)
    got = reports.amount_quantiles_by_channel(spark, path).collect()
    assert {r["canal"] for r in got} == set(amounts)
    for r in got:
        values = sorted(v for v in amounts[r["canal"]] if v is not None)
        n = len(values)
        assert r["nb_transactions"] == len(amounts[r["canal"]])
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks, (r["canal"], col)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n, (r["canal"], col)
