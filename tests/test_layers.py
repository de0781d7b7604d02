"""The stored layers: bronze, silver and gold hold what the jobs that read the extracts return,
and the cascade removes exactly the dependants of inactive clients."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import SOURCE_TABLES, duck_views, table_dir
from lakeledger.plans import gold, maintenance, refresh, silver
from lakeledger.plans.layers import Layers


def test_build_silver_counts(spark):
    path = table_dir("sf0.01")
    report = {r["table_name"]: r for r in refresh.run_build_silver(spark, path).collect()}
    lay = Layers(spark, path)
    assert set(report) == set(SOURCE_TABLES)
    for t in SOURCE_TABLES:
        r = report[t]
        assert r["status"] == "OK"
        assert r["rows_in"] == lay.raw(t).count()
        assert r["rows_out"] == getattr(silver, f"clean_{t}")(spark, path).count()
        assert r["rows_removed"] == r["rows_in"] - r["rows_out"]


def test_build_gold_counts(spark):
    path = table_dir("sf0.01")
    report = {r["table_name"]: r["nb_lignes"] for r in refresh.run_build_gold(spark, path).collect()}
    expected = {r["t"]: r["n"] for r in gold.table_census(spark, path).collect()}
    expected["dim_dates"] = 2557
    assert report == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cascade_delete_counts(spark, folder):
    path = table_dir(folder)
    got = maintenance.run_cascade_delete_clients(spark, path)
    assert_same(got, duck_views(path), maintenance.CASCADE_DELETE_CLIENTS_SQL)


def test_ingest_bronze_keeps_every_row(spark):
    from lakeledger.sources.lakehouse import Lakehouse

    path = table_dir("odd")
    lake = Lakehouse.fresh(spark)
    report = {r["table_name"]: r for r in refresh.ingest_bronze(spark, path, lake).collect()}
    lay = Layers(spark, path)
    for t in SOURCE_TABLES:
        raw = lay.raw(t)
        bronze = lake.read("bronze", t)
        assert report[t]["status"] == "OK"
        assert report[t]["rows_read"] == report[t]["rows_written"] == raw.count()
        assert bronze.select("ingestion_date").distinct().count() == 1
        assert bronze.drop("ingestion_date").exceptAll(raw).count() == 0
        assert raw.exceptAll(bronze.drop("ingestion_date")).count() == 0


def test_nightly_refresh_rerun_gives_same_tables(spark):
    from lakeledger.sources.lakehouse import Lakehouse

    path = table_dir("sf0.01")
    lake = Lakehouse.fresh(spark)
    first = sorted(tuple(r) for r in refresh.nightly_refresh(spark, path, lake).collect())
    second = sorted(tuple(r) for r in refresh.nightly_refresh(spark, path, lake).collect())
    assert first == second
    layers = [r[0] for r in first]
    assert (layers.count("bronze"), layers.count("silver"), layers.count("gold")) == (12, 12, 9)


def test_quality_gate_matches_sql(spark):
    path = table_dir("sf0.01")
    assert_same(refresh.run_quality_gate(spark, path), duck_views(path), refresh.QUALITY_GATE_SQL)


@pytest.mark.parametrize(
    "job,sql",
    [
        (refresh.run_ingest_bronze, refresh.INGEST_BRONZE_SQL),
        (refresh.run_build_silver, refresh.BUILD_SILVER_SQL),
        (refresh.run_build_gold, refresh.BUILD_GOLD_SQL),
        (refresh.run_nightly_refresh, refresh.NIGHTLY_REFRESH_SQL),
    ],
    ids=["ingest_bronze", "build_silver", "build_gold", "nightly_refresh"],
)
def test_layer_reports_match_sql(spark, job, sql):
    path = table_dir("odd")
    assert_same(job(spark, path), duck_views(path), sql)


def test_channel_landing_counts(spark, scratch):
    import tempfile

    from lakeledger.streaming import jobs

    path = table_dir("odd")
    root = tempfile.mkdtemp(prefix="streams-", dir=scratch)
    assert_same(jobs.stream_land_channel_events(spark, path, root), duck_views(path), jobs.LAND_CHANNEL_EVENTS_SQL)
