"""Churn scores: who is scored and lost by plain SQL, and how well the scores tell them apart."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import duck_views, table_dir

from lakeledger.operators import churn
from lakeledger.plans import activity, gold

ACTIVE_AND_LOST = f"""
WITH f AS (SELECT client_id, timezone('UTC', date_transaction) AS t FROM ({gold.FACT_TRANSACTIONS_SQL}) WHERE client_id IS NOT NULL)
SELECT client_id, count(*) FILTER (WHERE t >= TIMESTAMP '2025-04-01') = 0 AS perdu
FROM f WHERE t >= TIMESTAMP '2025-04-01' - INTERVAL 180 DAY AND t < TIMESTAMP '2025-04-01' + INTERVAL 90 DAY
GROUP BY client_id HAVING count(*) FILTER (WHERE t < TIMESTAMP '2025-04-01') > 0
"""


def auc(rows):
    lost, stay = ([r.score for r in rows if r.perdu == p] for p in (True, False))
    return sum((a > b) + (a == b) / 2 for a in lost for b in stay) / (len(lost) * len(stay))


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_every_active_client_is_scored_once(spark, folder):
    path = table_dir(folder)
    rows = activity.client_churn_scores(spark, path).collect()
    assert sorted((r.client_id, r.perdu) for r in rows) == sorted(duck_views(path).sql(ACTIVE_AND_LOST).fetchall())
    assert all(0 <= r.score <= 1 for r in rows)
    if folder == "sf0.1":
        assert auc(rows) >= 0.65


def test_the_future_changes_no_score_and_little_data_do(spark):
    # Clients and days are made up for the test.
    at = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
    schema = "client_id bigint, montant decimal(15,2), date_transaction timestamp"
    rows = [(c, None, at - dt.timedelta(days=d)) for c in range(1, 9) for d in range(c * c, 700, 5 * c)]
    later = [(c, None, at + dt.timedelta(days=c)) for c in range(0, 9, 2)]
    one, two = (
        {r.client_id: (r.score, r.perdu) for r in churn.churn_scores(spark.createDataFrame(r, schema), at).collect()}
        for r in (rows, rows + later)
    )
    assert {c: s for c, (s, _) in one.items()} == pytest.approx({c: s for c, (s, _) in two.items()})
    assert {c for c, (_, lost) in two.items() if not lost} == {2, 4, 6, 8} and all(lost for _, lost in one.values())
    first = churn.churn_scores(spark.createDataFrame([(1, None, at - dt.timedelta(days=1)), (2, None, at)], schema), at)
    assert [tuple(r) for r in first.collect()] == [(1, 0.5, True)]
