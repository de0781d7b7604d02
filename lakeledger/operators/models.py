"""Staging views and the gold star schema: dimensions, facts and indicators.

Every model is a function of DataFrames; dependencies are arguments, so one
lazy plan can run from source extracts to an indicator and Catalyst sees it
whole (filters and column pruning reach the Parquet scans).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions.columns import month_start, utc_date
from lakeledger.schemas import spec

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)


# ---------------------------------------------------------------- staging


def staging(silver: DataFrame, table: str) -> DataFrame:
    """A silver table's declared source columns in order, then ``silver_date``."""
    cols = [c.name for c in spec(table).extract_columns if c.name in silver.columns]
    if "silver_date" in silver.columns:
        cols.append("silver_date")
    return silver.select(*cols)


def _source_columns(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[c.name for c in spec(table).extract_columns])


# ---------------------------------------------------------------- dimensions


def dim_clients(clients: DataFrame) -> DataFrame:
    """The cleaned clients with their 15 source columns; inactive clients stay."""
    return _source_columns(clients, "titulaires")


def dim_comptes(comptes: DataFrame) -> DataFrame:
    """The cleaned accounts with their 13 source columns."""
    return _source_columns(comptes, "comptes")


def dim_dates(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar parts.

    Month and day names are English; Sunday is day 1 and Saturday day 7, both
    weekend days; ``semaine`` is the ISO week.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("interval 1 day"))).alias("d")
    )
    d = F.col("d")
    return days.select(
        d.alias("date_key"),
        d.alias("date"),
        F.year(d).alias("annee"),
        F.month(d).alias("mois"),
        F.dayofmonth(d).alias("jour"),
        F.quarter(d).alias("trimestre"),
        F.weekofyear(d).alias("semaine"),
        F.date_format(d, "MMMM").alias("nom_mois"),
        F.date_format(d, "EEEE").alias("nom_jour"),
        F.dayofweek(d).alias("jour_semaine"),
        F.dayofweek(d).isin(1, 7).alias("est_weekend"),
    )


# ---------------------------------------------------------------- facts


def attach_owner(transactions: DataFrame, comptes: DataFrame) -> DataFrame:
    """Left join of transactions to their account's owner on ``compte_id``.

    A transaction whose account was cleaned away, is an orphan or has no
    account keeps a NULL ``client_id``.  Only two account columns enter the
    join; the join strategy is left to adaptive execution, since accounts grow
    with the data.
    """
    owners = comptes.select("compte_id", F.col("client_id").alias("__owner"))
    return transactions.join(owners, "compte_id", "left")


def fact_transactions(transactions: DataFrame, comptes: DataFrame) -> DataFrame:
    """Cleaned transactions with ``client_id`` and the calendar key ``date_key``."""
    t = attach_owner(transactions, comptes)
    return t.select(
        "transaction_id",
        "compte_id",
        F.col("__owner").alias("client_id"),
        "type_transaction",
        "montant",
        "devise",
        "date_transaction",
        utc_date("date_transaction").alias("date_key"),
        "description",
        "canal",
        "statut",
        "reference",
        "est_suspecte",
        "frais",
        F.col("date_creation").alias("ingestion_date"),
    )


def fact_paiements(paiements: DataFrame) -> DataFrame:
    return paiements.select(
        "paiement_id",
        "carte_id",
        "beneficiaire",
        "montant",
        "devise",
        "reference_paiement",
        "date_paiement",
        utc_date("date_paiement").alias("date_key"),
        "statut",
        "type_paiement",
        "date_creation",
    )


def fact_virements(virements: DataFrame) -> DataFrame:
    return virements.select(
        "virement_id",
        "compte_source_id",
        "compte_destinataire_id",
        "montant",
        "devise",
        "reference_virement",
        "motif",
        "date_virement",
        utc_date("date_virement").alias("date_key"),
        "statut",
        "frais",
        "est_international",
        "date_creation",
    )


# ---------------------------------------------------------------- indicators


def completed_credits(df: DataFrame) -> DataFrame:
    return df.filter((F.col("type_transaction") == "CREDIT") & (F.col("statut") == "COMPLETEE"))


def newest_first(df: DataFrame, col: str = "mois") -> DataFrame:
    return df.orderBy(F.col(col).desc_nulls_last())


def kpi_revenus_mensuels(fact: DataFrame) -> DataFrame:
    """Count, total and mean of completed credit inflows per month, newest first."""
    agg = (
        completed_credits(fact)
        .groupBy(month_start("date_transaction").alias("mois"))
        .agg(
            F.count(F.lit(1)).alias("nb_transactions"),
            F.sum("montant").alias("total_revenus"),
            F.avg("montant").alias("montant_moyen"),
        )
    )
    agg = agg.withColumn("montant_moyen", F.round("montant_moyen", 6).cast("decimal(19,6)"))
    return newest_first(agg)


def kpi_croissance_clients(clients: DataFrame) -> DataFrame:
    """New clients per month of registration; not cumulative, newest first."""
    agg = clients.groupBy(month_start("date_inscription").alias("mois")).agg(
        F.count(F.lit(1)).alias("nb_nouveaux_clients")
    )
    return newest_first(agg)


def kpi_alertes_fraude(alertes: DataFrame) -> DataFrame:
    """Alerts of any status per type, risk level and day, values as stored."""
    return (
        alertes.groupBy("type_alerte", "niveau_risque", utc_date("date_alerte").alias("jour"))
        .agg(F.count(F.lit(1)).alias("nb_alertes"))
        .select("type_alerte", "niveau_risque", "nb_alertes", "jour")
    )


def table_census(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row per table: ``t`` its name and ``n`` its row count.

    Each count is a global aggregate with a map-side partial count, so only
    one number per partition crosses the network whatever the table size.
    """
    rows = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), F.col("n").cast("bigint"))
        for name, df in tables.items()
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
