"""Jobs on one busy account: their cost follows the rows, and no plan ties the account to one task."""

from __future__ import annotations

import datetime as dt
import re
import time

from pyspark.sql import functions as F

from lakeledger.operators import alerts, analytics, ledger
from lakeledger.operators.ranking import global_rank_desc


def busy_day(spark, n):
    # One account's transactions within a day, several at the same instant.
    second = (F.col("id") % 80_000).cast("int")
    return spark.range(n).select(
        F.col("id").alias("transaction_id"),
        (F.col("id") % 1 + 1).alias("compte_id"),
        (F.lit(dt.datetime(2024, 5, 1)) + F.make_dt_interval(secs=second)).alias("date_transaction"),
        F.lit(2).cast("decimal(15,2)").alias("montant"),
    )


def test_velocity_of_a_busy_day(spark):
    started = time.monotonic()
    got = ledger.velocity_features_24h(busy_day(spark, 100_000)).agg(F.max("nb_24h"), F.max("montant_24h")).first()
    assert (got[0], got[1]) == (100_000, 200_000)
    assert time.monotonic() - started < 60


def test_velocity_window_is_half_open(spark):
    at = dt.datetime(2024, 5, 1, 12)
    times = [at, at, at + dt.timedelta(hours=24), at + dt.timedelta(hours=24, microseconds=-1)]
    rows = [(i, 1, t, 1) for i, t in enumerate(times)]
    fact = spark.createDataFrame(rows, "transaction_id bigint, compte_id bigint, date_transaction timestamp, montant int")
    got = {r.transaction_id: r.nb_24h for r in ledger.velocity_features_24h(fact).collect()}
    assert got == {0: 2, 1: 2, 3: 3, 2: 2}


def test_account_partitioning_is_not_reused(spark):
    rows = busy_day(spark, 100)
    owners = spark.range(3).select(F.col("id").alias("compte_id"), F.col("id").alias("client_id"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = rows.join(owners, "compte_id", "left")
        for job in (ledger.velocity_features_24h, alerts.burst_activity_alerts):
            plan = job(fact)._jdf.queryExecution().executedPlan().toString()
            assert re.search(r"hashpartitioning\((struct|k#|_w|named_struct|_groupingexpression)", plan), plan
        plan = analytics.amount_outliers(fact)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("hashpartitioning(__complement") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_ranking_without_values(spark):
    empty = spark.createDataFrame([], "name string, total double")
    assert global_rank_desc(empty, "total").count() == 0
