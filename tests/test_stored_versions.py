"""Stored tables: replacements that are stopped or read meanwhile, writes of single months, histories of loads."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import table_dir
from lakeledger.plans import maintenance
from lakeledger.plans.layers import Layers
from lakeledger.sources.lakehouse import Lakehouse


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 9, n, tzinfo=dt.timezone.utc)


def test_a_stopped_write_leaves_the_old_table(spark):
    lake = Lakehouse.fresh(spark)
    lake.write(spark.range(10), "silver", "t")
    fails = F.when(F.col("id") == 999, F.raise_error(F.lit("executor lost"))).otherwise(F.col("id"))
    with pytest.raises(Exception, match="executor lost"):
        lake.write(spark.range(0, 1000, numPartitions=20).select(fails.cast("bigint").alias("id")), "silver", "t")
    assert lake.read("silver", "t").count() == 10
    lake.stage(spark.range(50), "silver", "t")  # all data is there, but the job ends before it is published
    assert lake.read("silver", "t").count() == 10
    lake.write(spark.range(20).withColumn("more", F.lit(1)), "silver", "t")
    assert lake.read("silver", "t").columns == ["id", "more"]
    assert lake.read("silver", "t").count() == 20


def test_a_reader_ends_on_the_version_it_began_with(spark):
    lake = Lakehouse.fresh(spark)
    lake.write(spark.range(10), "silver", "t")
    before = lake.read("silver", "t")
    lake.write(before.filter("id < 4"), "silver", "t")  # a table may be replaced by rows read from itself
    assert (before.count(), lake.read("silver", "t").count()) == (10, 4)


def test_parts_that_are_not_replaced_keep_their_files(spark):
    lake = Lakehouse.fresh(spark)
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], "name string, n int")
    lake.publish(lake.stage_parts(rows, "gold", "t", F.col("name")))
    files = {r[0]: r[1] for r in lake.read("gold", "t").select("name", F.input_file_name()).collect()}
    for n in (10, 20):  # b changes, c loses its rows, d is new
        changed = spark.createDataFrame([("b", n), ("d", n)], rows.schema)
        lake.publish(lake.stage_parts(changed, "gold", "t", F.col("name"), ["b", "c", "d"]))
        assert spark_rows(lake.read("gold", "t")) == [("a", 1), ("a", 2), ("b", n), ("d", n)]
    now = {r[0]: r[1] for r in lake.read("gold", "t").select("name", F.input_file_name()).collect()}
    assert now["a"] == files["a"]
    lake.publish(lake.stage_parts(rows.limit(0), "gold", "t", F.col("name"), ["a", "b", "d"]))
    assert lake.read("gold", "t").count() == 0


def test_arriving_transactions_touch_only_their_months(spark):
    layers = Layers(spark, table_dir("odd"))
    lake, whole, comptes = Lakehouse.fresh(spark), layers.raw("mouvements"), layers.clean("comptes")
    # Deliveries in a mixed order, so that arriving rows displace stored ones.
    for share in (0, 1, 2):
        arriving = whole.filter(F.pmod(F.hash("transaction_id"), F.lit(3)) == share)
        maintenance.refresh_transaction_facts(spark, lake, arriving, comptes)
        before = lake.current("gold", "fact_transactions")
        assert maintenance.refresh_transaction_facts(spark, lake, arriving, comptes) == []
        assert lake.current("gold", "fact_transactions") == before
    assert spark_rows(lake.read("gold", "fact_transactions")) == spark_rows(layers.fact_transactions())
    assert spark_rows(lake.read("gold", "kpi_revenus_mensuels")) == spark_rows(layers.kpi_revenus_mensuels())


def test_history_equals_runs_of_equal_rows(spark):
    rng = random.Random(2)
    nights = [{k: rng.choice(["x", "y", None]) for k in range(40) if rng.random() < 0.8} for _ in range(6)]
    lake = Lakehouse.fresh(spark)

    def record(n):
        load = spark.createDataFrame([*nights[n].items()] + [*nights[n].items()][:3], "k int, v string")
        return maintenance.record_load(spark, lake, "silver", "t", load, "k", day(n + 1))

    expected = []
    for k in range(40):
        values = [(k in night, night.get(k)) for night in nights]
        start = 0
        for n in range(1, len(values) + 1):
            if n == len(values) or values[n] != values[start]:
                if values[start][0]:
                    expected.append((k, values[start][1], start + 1, n + 1 if n < len(values) else None))
                start = n
    assert all(record(n) for n in range(len(nights)))
    assert record(len(nights) - 1) is False
    with pytest.raises(ValueError, match="later already"):
        record(1)
    found = lake.read("silver", "t").select("k", "v", F.dayofmonth("valide_du"), F.dayofmonth("valide_au"))
    assert {tuple(r) for r in found.collect()} == set(expected)
    assert found.count() == len(expected)
