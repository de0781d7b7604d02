"""Every row the cleaning removes is quarantined once: kept plus quarantined equals the input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import SOURCE_TABLES, table_dir
from lakeledger.plans import reports, silver
from lakeledger.plans.layers import Layers


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kept_plus_quarantined_is_input(spark, folder):
    path = table_dir(folder)
    lay = Layers(spark, path)
    quarantined = {
        r["table_name"]: r["n"]
        for r in reports.quarantine_rejects(spark, path).groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    for table in SOURCE_TABLES:
        kept = getattr(silver, f"clean_{table}")(spark, path).count()
        assert kept + quarantined.get(table, 0) == lay.raw(table).count(), table


def test_rules_are_named(spark):
    path = table_dir("odd")
    rules = {r["rule"] for r in reports.quarantine_rejects(spark, path).select("rule").distinct().collect()}
    allowed = {
        "email_null", "prenom_null", "nom_null", "duplicate_email", "age_under_18",
        "numero_null", "client_null", "overdraft", "duplicate_numero", "expired",
        "montant_not_positive", "before_2020", "canal_invalid", "duplicate_reference",
        "duplicate_row", "taux_not_positive",
    }
    assert rules and rules <= allowed
