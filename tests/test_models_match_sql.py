"""Silver cleaners and gold models agree with their reference SQL, row for row."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import duck_views
from lakeledger.plans import gold, silver

CASES = [
    (silver.clean_titulaires, silver.CLEAN_TITULAIRES_SQL),
    (silver.clean_comptes, silver.CLEAN_COMPTES_SQL),
    (silver.clean_mouvements, silver.CLEAN_MOUVEMENTS_SQL),
    (silver.clean_cartes, silver.CLEAN_CARTES_SQL),
    (silver.clean_credits, silver.CLEAN_CREDITS_SQL),
    (silver.clean_virements, silver.CLEAN_VIREMENTS_SQL),
    (silver.clean_paiements, silver.CLEAN_PAIEMENTS_SQL),
    (silver.clean_operations_atm, silver.CLEAN_OPERATIONS_ATM_SQL),
    (silver.clean_taux_change, silver.CLEAN_TAUX_CHANGE_SQL),
    (silver.clean_mobile_banking, silver.CLEAN_MOBILE_BANKING_SQL),
    (silver.clean_beneficiaires, silver.CLEAN_BENEFICIAIRES_SQL),
    (silver.clean_alertes_fraude, silver.CLEAN_ALERTES_FRAUDE_SQL),
    (gold.dim_clients, gold.DIM_CLIENTS_SQL),
    (gold.dim_comptes, gold.DIM_COMPTES_SQL),
    (gold.fact_transactions, gold.FACT_TRANSACTIONS_SQL),
    (gold.fact_paiements, gold.FACT_PAIEMENTS_SQL),
    (gold.fact_virements, gold.FACT_VIREMENTS_SQL),
    (gold.kpi_revenus_mensuels, gold.KPI_REVENUS_MENSUELS_SQL),
    (gold.kpi_croissance_clients, gold.KPI_CROISSANCE_CLIENTS_SQL),
    (gold.kpi_alertes_fraude, gold.KPI_ALERTES_FRAUDE_SQL),
    (gold.table_census, gold.TABLE_CENSUS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, folder, job, sql):
    from conftest import table_dir

    path = table_dir(folder)
    assert_same(job(spark, path), duck_views(path), sql)
