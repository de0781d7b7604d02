"""Streams equal their batch definitions, also when the data arrives in parts
and the stream resumes from its checkpoint between them."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from conftest import duck_views, table_dir
from lakeledger.operators import alerts
from lakeledger.operators import fraud as fraud_model
from lakeledger.plans import fraud
from lakeledger.plans.layers import Layers
from lakeledger.streaming import jobs, transactions
from lakeledger.streaming.state import BatchState


def split_table(src: str, dst: str, table: str, order_col: str, parts: int) -> list[str]:
    """Write a table as ``parts`` arrival files ordered by ``order_col``; return their paths."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    t = t.take(pc.sort_indices(t, sort_keys=[(order_col, "ascending")]))
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst, f"{table}-{i}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def resumed_stream(spark, scratch):
    """The cleaned transaction stream fed in two deliveries, restarted in between."""
    src = table_dir("sf0.01")
    staging = tempfile.mkdtemp(prefix="parts-", dir=scratch)
    arrivals = tempfile.mkdtemp(prefix="arrivals-", dir=scratch)
    pq.write_table(pq.read_table(os.path.join(src, "comptes.parquet")), os.path.join(arrivals, "comptes.parquet"))
    parts = split_table(src, staging, "mouvements", "transaction_id", 4)
    root = tempfile.mkdtemp(prefix="streams-", dir=scratch)
    for first, last in ((0, 2), (2, 4)):
        for p in parts[first:last]:
            os.link(p, os.path.join(arrivals, os.path.basename(p)))
        jobs.run_cleaned_stream(spark, arrivals, root, max_files_per_trigger=1)
    # A run with nothing new changes nothing.
    jobs.run_cleaned_stream(spark, arrivals, root)
    return root


def test_cleaned_stream_equals_fact(spark, resumed_stream):
    got = transactions.cleaned_transactions(spark, resumed_stream)
    assert_same(got, duck_views(table_dir("sf0.01")), transactions.CLEAN_TRANSACTIONS_SQL)


@pytest.mark.parametrize(
    "read,sql",
    [
        (transactions.window_kpis, transactions.WINDOW_KPIS_SQL),
        (transactions.sliding_kpis, transactions.SLIDING_KPIS_SQL),
        (transactions.amount_alerts, transactions.HIGH_AMOUNT_ALERTS_SQL),
        (transactions.burst_alerts, transactions.BURST_ACTIVITY_ALERTS_SQL),
    ],
    ids=["window_kpis", "sliding_kpis", "high_amount_alerts", "burst_alerts"],
)
def test_stream_tables_equal_batch(spark, resumed_stream, read, sql):
    assert_same(read(spark, resumed_stream), duck_views(table_dir("sf0.01")), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unseen_phone_alerts(spark, scratch, folder):
    path = table_dir(folder)
    root = tempfile.mkdtemp(prefix="streams-", dir=scratch)
    assert_same(jobs.stream_unseen_phone_alerts(spark, path, root), duck_views(path), jobs.UNSEEN_PHONE_ALERTS_SQL)


def test_odd_tables_stream_equals_fact(spark, scratch):
    path = table_dir("odd")
    root = tempfile.mkdtemp(prefix="streams-", dir=scratch)
    assert_same(jobs.stream_clean_transactions(spark, path, root), duck_views(path), transactions.CLEAN_TRANSACTIONS_SQL)


def test_batch_state_holds_every_earlier_batch_once(spark, scratch):
    path = tempfile.mkdtemp(prefix="state-", dir=scratch)
    state = BatchState(spark, path, lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    for batch in range(12):
        held = state.before(batch)
        assert (held.first()["n"] if held else 0) == 2**batch - 1
        for _ in range(1 + batch % 2):  # every other batch is run twice
            state.add(spark.createDataFrame([("a", 2**batch)], "k string, n bigint"), batch)


@pytest.fixture(scope="module")
def deliveries(spark, scratch):
    """A function that runs a job on the first third of the transactions, and then on all of them, file by file."""
    src = table_dir("sf0.01")

    def run(job):
        arrivals, root = (tempfile.mkdtemp(prefix=p, dir=scratch) for p in ("arrivals-", "streams-"))
        os.link(shared, os.path.join(arrivals, "comptes.parquet"))
        for part in (parts[:1], parts[1:]):
            for p in part:
                os.link(p, os.path.join(arrivals, os.path.basename(p)))
            found = job(arrivals, root)
        return found

    staging = tempfile.mkdtemp(prefix="parts-", dir=scratch)
    shared = os.path.join(staging, "comptes.parquet")
    pq.write_table(pq.read_table(os.path.join(src, "comptes.parquet")), shared)
    parts = split_table(src, staging, "mouvements", "transaction_id", 3)
    return run


def test_unseen_values_after_restarts(spark, deliveries):
    found = deliveries(lambda source, root: jobs.stream_unseen_value_alerts(spark, source, root, 1))
    assert_same(found, duck_views(table_dir("sf0.01")), transactions.UNSEEN_VALUE_ALERTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unseen_values_of_a_table(spark, folder):
    firsts = alerts.first_values(Layers(spark, table_dir(folder)).fact_transactions())
    assert_same(alerts.unseen_value_alerts(firsts), duck_views(table_dir(folder)), transactions.UNSEEN_VALUE_ALERTS_SQL)


def test_case_and_blanks_make_no_new_value(spark):
    rows = [(1, 7, None), (2, 7, "xof"), (3, 7, " XOF\t"), (4, 7, "EUR "), (5, 7, "eur"), (6, None, "USD")]
    fact = spark.createDataFrame(rows, "transaction_id bigint, client_id bigint, devise string").withColumn(
        "date_transaction", F.lit(None).cast("timestamp")
    )
    found = alerts.unseen_value_alerts(alerts.first_values(fact, {"devise": "X"}), attributes={"devise": "X"})
    assert [(r.transaction_id, r.valeur) for r in found.collect()] == [(4, "EUR ")]


def test_stored_fraud_alerts_have_the_scores_of_the_whole_table(spark, scratch, deliveries):
    path, model_path = table_dir("sf0.01"), os.path.join(tempfile.mkdtemp(prefix="model-", dir=scratch), "m")
    model, held_out = fraud.train_and_store(spark, path, model_path)
    seuil = spark.read.parquet(f"{model_path}-seuil").first()["seuil"]
    fact = Layers(spark, path).fact_transactions()
    training, _ = fraud_model.split(fact)
    ranked = sorted((r.score for r in fraud_model.score(model, training).collect()), reverse=True)
    assert seuil == ranked[-(-len(ranked) // 100) - 1]

    scored = fraud_model.score(model, fraud_model.features(fact)).filter(F.col("score") >= seuil)
    live = fact.filter(F.col("date_transaction") >= F.lit(fraud_model.SPLIT).cast("timestamp"))
    expected = live.join(scored, "transaction_id").select("transaction_id", "compte_id", "client_id", "date_transaction", "score")
    found = deliveries(lambda source, root: fraud.stream_fraud_alerts_table(spark, source, root, model_path, None, 1))
    assert spark_rows(found.drop("seuil"), 12) == spark_rows(expected, 12)
    assert found.count() > 0
