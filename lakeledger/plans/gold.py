"""Jobs returning the gold models, read from a source extract directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeledger.operators import models
from lakeledger.plans import silver
from lakeledger.plans.layers import AS_OF, Layers


def dim_clients(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    return Layers(spark, source_dir, as_of).dim_clients()


def dim_comptes(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).dim_comptes()


def dim_dates(spark: SparkSession, source_dir: str | None = None) -> DataFrame:
    return Layers(spark, source_dir or "").dim_dates()


def fact_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).fact_transactions()


def fact_paiements(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).fact_paiements()


def fact_virements(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).fact_virements()


def kpi_revenus_mensuels(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).kpi_revenus_mensuels()


def kpi_croissance_clients(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    return Layers(spark, source_dir, as_of).kpi_croissance_clients()


def kpi_alertes_fraude(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).kpi_alertes_fraude()


CENSUS_TABLES = (
    "dim_clients",
    "dim_comptes",
    "fact_transactions",
    "fact_paiements",
    "fact_virements",
    "kpi_alertes_fraude",
    "kpi_croissance_clients",
    "kpi_revenus_mensuels",
)


def table_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the eight gold tables other than the calendar."""
    models_by_name = Layers(spark, source_dir).gold()
    return models.table_census({t: models_by_name[t] for t in CENSUS_TABLES})


# Reference SQL (DuckDB dialect) for the gold models, built on the cleaners'
# reference statements.  Tests compare the Spark models with these.

DIM_CLIENTS_SQL = f"""
SELECT * EXCLUDE (age) FROM ({silver.CLEAN_TITULAIRES_SQL})
"""

DIM_COMPTES_SQL = silver.CLEAN_COMPTES_SQL

FACT_TRANSACTIONS_SQL = f"""
WITH t AS ({silver.CLEAN_MOUVEMENTS_SQL}), c AS ({silver.CLEAN_COMPTES_SQL})
SELECT t.transaction_id, t.compte_id, c.client_id, t.type_transaction, t.montant, t.devise,
       t.date_transaction, CAST(timezone('UTC', t.date_transaction) AS DATE) AS date_key,
       t.description, t.canal, t.statut, t.reference, t.est_suspecte, t.frais,
       t.date_creation AS ingestion_date
FROM t LEFT JOIN c ON t.compte_id = c.compte_id
"""

FACT_PAIEMENTS_SQL = f"""
SELECT paiement_id, carte_id, beneficiaire, montant, devise, reference_paiement, date_paiement,
       CAST(timezone('UTC', date_paiement) AS DATE) AS date_key, statut, type_paiement, date_creation
FROM ({silver.CLEAN_PAIEMENTS_SQL})
"""

FACT_VIREMENTS_SQL = f"""
SELECT virement_id, compte_source_id, compte_destinataire_id, montant, devise, reference_virement,
       motif, date_virement, CAST(timezone('UTC', date_virement) AS DATE) AS date_key, statut, frais,
       est_international, date_creation
FROM ({silver.CLEAN_VIREMENTS_SQL})
"""

KPI_REVENUS_MENSUELS_SQL = f"""
SELECT timezone('UTC', date_trunc('month', timezone('UTC', date_transaction))) AS mois,
       count(*) AS nb_transactions,
       sum(montant) AS total_revenus,
       CAST(round(avg(montant), 6) AS DECIMAL(19, 6)) AS montant_moyen
FROM ({FACT_TRANSACTIONS_SQL})
WHERE type_transaction = 'CREDIT' AND statut = 'COMPLETEE'
GROUP BY 1
ORDER BY 1 DESC
"""

KPI_CROISSANCE_CLIENTS_SQL = f"""
SELECT timezone('UTC', date_trunc('month', timezone('UTC', date_inscription))) AS mois,
       count(*) AS nb_nouveaux_clients
FROM ({DIM_CLIENTS_SQL})
GROUP BY 1
ORDER BY 1 DESC NULLS LAST
"""

KPI_ALERTES_FRAUDE_SQL = f"""
SELECT type_alerte, niveau_risque, count(*) AS nb_alertes,
       CAST(timezone('UTC', date_alerte) AS DATE) AS jour
FROM ({silver.CLEAN_ALERTES_FRAUDE_SQL})
GROUP BY type_alerte, niveau_risque, jour
"""

TABLE_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS t, count(*) AS n FROM ({sql})"
    for t, sql in (
        ("dim_clients", DIM_CLIENTS_SQL),
        ("dim_comptes", DIM_COMPTES_SQL),
        ("fact_transactions", FACT_TRANSACTIONS_SQL),
        ("fact_paiements", FACT_PAIEMENTS_SQL),
        ("fact_virements", FACT_VIREMENTS_SQL),
        ("kpi_alertes_fraude", KPI_ALERTES_FRAUDE_SQL),
        ("kpi_croissance_clients", KPI_CROISSANCE_CLIENTS_SQL),
        ("kpi_revenus_mensuels", KPI_REVENUS_MENSUELS_SQL),
    )
)
