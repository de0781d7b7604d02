"""Period reports, retention, reconciliation and the source profile; gold models that are tested as they are built."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from conftest import duck_views, table_dir
from lakeledger.operators import dashboards
from lakeledger.plans import activity, audits, refresh
from lakeledger.plans.layers import Layers
from lakeledger.sources.lakehouse import Lakehouse


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (activity.star_report, activity.STAR_REPORT_SQL),
        (activity.client_cohort_retention, activity.CLIENT_COHORT_RETENTION_SQL),
        (activity.card_payment_velocity, activity.CARD_PAYMENT_VELOCITY_SQL),
        (activity.beneficiary_first_transfer, activity.BENEFICIARY_FIRST_TRANSFER_SQL),
        (activity.suspicious_funds_trace, activity.SUSPICIOUS_FUNDS_TRACE_SQL),
        (audits.ledger_reconciliation, audits.LEDGER_RECONCILIATION_SQL),
        (refresh.run_build_and_test_gold, refresh.BUILD_AND_TEST_GOLD_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, table_dir(folder)), duck_views(table_dir(folder)), sql)


def test_report_counts_each_transaction_once_per_grain(spark):
    lay = Layers(spark, table_dir("odd"))
    fact = lay.fact_transactions()
    report = dashboards.star_report(fact, lay.dim_comptes(), lay.dim_clients(), ["annee", "jour"], ["ville", "canal"])
    assert report.columns[:4] == ["grain", "periode", "ville", "canal"]
    counts = {r["grain"]: r["n"] for r in report.groupBy("grain").agg(F.sum("nb_transactions").alias("n")).collect()}
    assert counts == dict.fromkeys(["annee", "jour"], fact.count())
    with pytest.raises(ValueError, match="semaine"):
        dashboards.star_report(fact, lay.dim_comptes(), lay.dim_clients(), ["semaine"], [])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_equals_exact_counts(spark, folder):
    con = duck_views(table_dir(folder))
    profile = audits.source_profile(spark, table_dir(folder)).collect()
    for r in profile:
        c, is_text = f'"{r.column_name}"', con.sql(f'SELECT "{r.column_name}" FROM {r.table_name}').types[0] == "VARCHAR"
        empty = f"count(*) FILTER (WHERE {c} = '')" if is_text else "NULL"
        exact = f"SELECT count(*), count(*) - count({c}), {empty}, count(DISTINCT {c}) FROM {r.table_name}"
        *counts, distinct = con.sql(exact).fetchall()[0]
        assert [r.nb_lignes, r.nb_null, r.nb_vides] == counts
        assert abs(r.nb_distincts - distinct) <= max(2, 0.05 * distinct)
    columns = sum(len(con.sql(f"SELECT * FROM {t}").columns) for t in {r.table_name for r in profile})
    assert len(profile) == columns and len({r.table_name for r in profile}) == 12


def test_nothing_is_built_on_a_failed_model(spark):
    lake, path = Lakehouse.fresh(spark), table_dir("odd")
    refresh.ingest_bronze(spark, path, lake, tables=["titulaires", "comptes", "mouvements"])
    refresh.build_silver(spark, lake, tables=["titulaires", "comptes", "mouvements"])
    refresh.build_and_test_gold(spark, lake, ["fact_transactions", "kpi_revenus_mensuels", "dim_clients"])
    untouched = lake.current("gold", "dim_clients")
    before = spark_rows(lake.read("gold", "kpi_revenus_mensuels"))
    silver = lake.read("silver", "mouvements")
    lake.write(silver.unionByName(silver.limit(1)), "silver", "mouvements")  # a transaction id occurs twice
    with pytest.raises(refresh.RefreshFailed, match="unique transaction_id") as failure:
        refresh.build_and_test_gold(spark, lake, ["kpi_revenus_mensuels", "fact_transactions", "dim_comptes", "fact_paiements"])
    report = {r["table_name"]: (r["nb_tests"], r["nb_echecs"], r["statut"]) for r in failure.value.report.collect()}
    assert report == {
        "dim_comptes": (2, 0, "OK"),
        "fact_transactions": (3, 1, "ECHEC"),
        "fact_paiements": (0, None, "ECHEC"),
        "kpi_revenus_mensuels": (0, None, "IGNORE"),
    }
    assert spark_rows(lake.read("gold", "kpi_revenus_mensuels")) == before
    assert lake.current("gold", "dim_clients") == untouched
