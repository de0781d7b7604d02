"""The fraud model on its held-out period, the quality gate and the validation history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import table_dir
from lakeledger.operators import fraud as fraud_model
from lakeledger.plans import fraud, refresh, reports
from lakeledger.plans.layers import Layers

SPLIT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def brute_force_auc(pairs):
    """Probability that a random suspicious row outscores a random normal one (ties count half)."""
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_held_out_scores(spark):
    path = table_dir("sf0.01")
    scores = fraud.fraud_model_training(spark, path)
    fact = Layers(spark, path).fact_transactions().filter(F.col("est_suspecte").isNotNull())
    held_out = fact.filter(F.col("date_transaction") >= F.lit(SPLIT).cast("timestamp"))
    labels = {r["transaction_id"]: r["est_suspecte"] for r in held_out.select("transaction_id", "est_suspecte").collect()}
    got = scores.collect()
    assert len(got) == len(labels)
    assert len({r["transaction_id"] for r in got}) == len(got)
    assert all(0.0 <= r["score"] <= 1.0 for r in got)
    assert brute_force_auc([(r["score"], labels[r["transaction_id"]]) for r in got]) >= 0.70


def test_features_follow_the_account_and_need_one_shuffle_of_the_transactions(spark):
    # Ids in several ranges, some rows without an account.
    ids = [i * fraud_model.ID_RANGE // 3 + i % 2 for i in range(40)]
    rows = [(t, None if i % 7 == 0 else i % 3, float(i + 1)) for i, t in enumerate(ids)]
    fact = spark.createDataFrame(rows, "transaction_id bigint, compte_id bigint, amount double").select(
        "transaction_id",
        "compte_id",
        F.col("amount").cast("decimal(15,2)").alias("montant"),
        F.lit(None).cast("bigint").alias("client_id"),
        F.lit(SPLIT).alias("date_transaction"),
        F.lit(SPLIT).alias("ingestion_date"),
        F.lit(True).alias("est_suspecte"),
        F.lit("x").alias("description"),
        F.lit(1).alias("frais"),
        *(F.lit("x").alias(c) for c in fraud_model.CATEGORICAL),
    )
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = fraud_model.features(fact)
        assert "hashpartitioning(transaction_id" not in found._jdf.queryExecution().executedPlan().toString()
        got = {r.transaction_id: (r.prior_n, r.prior_mean, r.amount_vs_prior) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert len(got) == len(rows)
    for t, account, amount in rows:
        earlier = [m for u, a, m in rows if a == account and a is not None and u < t]
        mean = sum(earlier) / len(earlier) if earlier else 0
        assert got[t] == (len(earlier), mean, amount / mean if earlier else 1)


def test_threshold_is_exact_after_few_passes(spark):
    scores = spark.range(50_000).select((F.col("id") * 7919 % 50_000 / 50_000).alias("score")).persist()
    ranked = sorted((r.score for r in scores.collect()), reverse=True)
    spark.sparkContext.setJobGroup("threshold", "")
    try:
        for share in (0.01, 0.5, 1.0):
            assert fraud_model.highest_reached(scores, share) == ranked[round(share * 50_000) - 1]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        scores.unpersist()
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("threshold")) < 60
    same = spark.range(100).select(F.lit(0.25).alias("score"))
    assert fraud_model.highest_reached(same, 0.01) == 0.25


def test_quality_gate_withholds_silver(spark):
    path = table_dir("sf0.01")
    gate = {r["table_name"]: r for r in refresh.run_quality_gate(spark, path).collect()}
    suites = reports.run_source_suites(spark, path)
    expected = {
        r["table_name"]: (r["rules"], r["failed"])
        for r in suites.groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("rules"), F.count_if(~F.col("success")).alias("failed"))
        .collect()
    }
    assert {t: (r["rules"], r["failed"]) for t, r in gate.items()} == expected
    assert all(r["passed"] == (r["failed"] == 0) for r in gate.values())
    assert gate["mouvements"]["passed"] is False


def test_validation_history_replaces_a_retried_run(spark):
    path = table_dir("sf0.01")
    history = refresh.run_validation_history(spark, path)
    per_run = {r["run_at"]: r["n"] for r in history.groupBy("run_at").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_rules = reports.run_source_suites(spark, path).count()
    assert sorted(per_run.values()) == [n_rules, n_rules]
    assert history.count() == history.select("run_at", "table_name", "rule", "columns").distinct().count()


def test_closed_gate_keeps_previous_silver(spark):
    from lakeledger.sources.lakehouse import Lakehouse

    path = table_dir("sf0.01")
    lake = Lakehouse.fresh(spark)
    refresh.ingest_bronze(spark, path, lake)
    previous = spark.createDataFrame([(1, "previous run")], "compte_id bigint, note string")
    lake.write(previous, "silver", "comptes")
    gate = refresh.gated_silver(spark, path, lake)
    assert not all(r["passed"] for r in gate.collect())
    assert lake.read("silver", "comptes").collect() == previous.collect()
    assert not lake.exists("silver", "mouvements")
