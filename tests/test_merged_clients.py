"""Clients recorded more than once are merged, and nothing that they own is lost."""

from __future__ import annotations

import pytest
from compare import assert_same, spark_rows
from conftest import duck_views, table_dir

from lakeledger.plans import maintenance
from lakeledger.sources import read_source
from lakeledger.sources.lakehouse import Lakehouse


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    path = table_dir(folder)
    merged = maintenance.run_merge_duplicate_clients(spark, path)
    assert_same(merged, duck_views(path), maintenance.MERGE_DUPLICATE_CLIENTS_SQL)


def test_merged_tables_are_whole_and_stay_as_they_are(spark):
    path, lake = table_dir("odd"), Lakehouse.fresh(spark)
    tables = ["titulaires", *maintenance.OWNED]
    for table in tables:
        lake.write(read_source(spark, path, table), "bronze", table)
    # Two records of one invented client; the first lacks a town.
    clients = lake.read("bronze", "titulaires")
    one, two = (r.client_id for r in clients.orderBy("client_id").limit(2).collect())
    same = {one: ("a@example.org", None), two: (" A@Example.org\t", "Thiès")}
    rows = [r.asDict() | dict(zip(("email", "ville"), same.get(r.client_id, (r.email, r.ville)))) for r in clients.collect()]
    lake.write(spark.createDataFrame(rows, clients.schema), "bronze", "titulaires")
    before = {t: lake.read("bronze", t) for t in tables}
    owned = {t: before[t].filter(f"client_id IN ({one}, {two})").count() for t in maintenance.OWNED}
    sizes = {t: before[t].count() for t in maintenance.OWNED}

    report = maintenance.merge_duplicate_clients(spark, lake)
    first = report.filter(f"client_id = {one}").first()
    assert (first.email, first.ville, first.nb_fiches) == ("a@example.org", "Thiès", 2)
    assert {t: first[c] for t, c in maintenance.OWNED.items()} == owned
    assert {t: lake.read("bronze", t).count() for t in maintenance.OWNED} == sizes
    assert all(lake.read("bronze", t).filter(f"client_id = {two}").isEmpty() for t in tables)

    stored = {t: lake.current("bronze", t) for t in tables}
    again = maintenance.merge_duplicate_clients(spark, lake)
    assert {t: lake.current("bronze", t) for t in tables} == stored
    assert spark_rows(again.drop("nb_fiches")) == spark_rows(report.drop("nb_fiches"))
