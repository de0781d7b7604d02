"""Reports on what clients do: activity by period, how long clients stay active, and signs of misuse."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators import churn, dashboards, graph
from lakeledger.operators.dedup import dedup_by_key
from lakeledger.operators.ledger import velocity_features_24h
from lakeledger.plans import gold, silver
from lakeledger.plans.layers import Layers


def star_report(
    spark: SparkSession,
    source_dir: str,
    grains: Sequence[str] = ("jour", "mois", "trimestre", "annee"),
    attributes: Sequence[str] = ("devise", "type_compte", "est_premium"),
) -> DataFrame:
    """Transactions per day, month, quarter and year by currency, account type and premium client."""
    lay = Layers(spark, source_dir)
    return dashboards.star_report(lay.fact_transactions(), lay.dim_comptes(), lay.dim_clients(), grains, attributes)


# Reference SQL (DuckDB): the fact with its dimensions, grouped once for each grain.
STAR_REPORT_SQL = f"""
WITH rows AS (
    SELECT f.date_key, f.montant, f.devise, a.type_compte, c.est_premium
    FROM ({gold.FACT_TRANSACTIONS_SQL}) f
    LEFT JOIN ({gold.DIM_COMPTES_SQL}) a ON f.compte_id = a.compte_id
    LEFT JOIN ({gold.DIM_CLIENTS_SQL}) c ON f.client_id = c.client_id
),
periods AS (
    SELECT 'jour' AS grain, date_key AS periode, INTERVAL 1 DAY AS step, * FROM rows
    UNION ALL SELECT 'mois', CAST(date_trunc('month', date_key) AS DATE), INTERVAL 1 MONTH, * FROM rows
    UNION ALL SELECT 'trimestre', CAST(date_trunc('quarter', date_key) AS DATE), INTERVAL 3 MONTH, * FROM rows
    UNION ALL SELECT 'annee', CAST(date_trunc('year', date_key) AS DATE), INTERVAL 1 YEAR, * FROM rows
),
totals AS (
    SELECT grain, periode, any_value(step) AS step, devise, type_compte, est_premium, count(*) AS nb_transactions,
           CAST(sum(montant) AS DECIMAL(25, 2)) AS montant_total
    FROM periods GROUP BY grain, periode, devise, type_compte, est_premium
)
SELECT t.grain, t.periode, t.devise, t.type_compte, t.est_premium, t.nb_transactions, t.montant_total,
       b.montant_total AS montant_precedent
FROM totals t LEFT JOIN totals b
  ON t.grain = b.grain AND b.periode = CAST(t.periode - t.step AS DATE) AND t.devise IS NOT DISTINCT FROM b.devise
 AND t.type_compte IS NOT DISTINCT FROM b.type_compte AND t.est_premium IS NOT DISTINCT FROM b.est_premium
"""


def client_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the clients registered in a month that make transactions in each month from then on."""
    lay = Layers(spark, source_dir)
    return dashboards.cohort_retention(lay.dim_clients(), lay.fact_transactions())


CLIENT_COHORT_RETENTION_SQL = f"""
WITH clients AS (
    SELECT client_id, date_trunc('month', timezone('UTC', date_inscription)) AS cohorte
    FROM ({gold.DIM_CLIENTS_SQL}) WHERE date_inscription IS NOT NULL
),
active AS (
    SELECT DISTINCT client_id, date_trunc('month', timezone('UTC', date_transaction)) AS mois
    FROM ({gold.FACT_TRANSACTIONS_SQL})
),
sizes AS (SELECT cohorte, count(*) AS nb_clients FROM clients GROUP BY cohorte)
SELECT timezone('UTC', cohorte) AS cohorte, CAST(datediff('month', cohorte, mois) AS INTEGER) AS mois_ecoules,
       any_value(nb_clients) AS nb_clients, count(*) AS nb_actifs, count(*) / any_value(nb_clients) AS taux_retention
FROM clients JOIN active USING (client_id) JOIN sizes USING (cohorte)
WHERE mois >= cohorte
GROUP BY cohorte, mois
"""


def card_payment_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per card payment, the number and amount of the card's payments in the 24 hours up to it."""
    return velocity_features_24h(Layers(spark, source_dir).fact_paiements(), "paiement_id", "carte_id", "date_paiement")


CARD_PAYMENT_VELOCITY_SQL = f"""
SELECT paiement_id, carte_id, date_paiement, count(*) OVER day AS nb_24h,
       CAST(sum(montant) OVER day AS DECIMAL(25, 2)) AS montant_24h
FROM ({gold.FACT_PAIEMENTS_SQL})
WHERE carte_id IS NOT NULL AND date_paiement IS NOT NULL
WINDOW day AS (PARTITION BY carte_id ORDER BY date_paiement
               RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW)
"""


def beneficiary_first_transfer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers by which an account pays another account for the first time, as mule accounts are paid."""
    ends = ["compte_source_id", "compte_destinataire_id"]
    transfers = Layers(spark, source_dir).clean("virements").dropna(subset=[*ends, "date_virement"])
    columns = ["virement_id", *ends, "montant", "devise", "date_virement", "statut"]
    return dedup_by_key(transfers.select(columns), ends, ["date_virement", "virement_id"])


BENEFICIARY_FIRST_TRANSFER_SQL = f"""
SELECT virement_id, compte_source_id, compte_destinataire_id, montant, devise, date_virement, statut
FROM ({silver.CLEAN_VIREMENTS_SQL})
WHERE compte_source_id IS NOT NULL AND compte_destinataire_id IS NOT NULL AND date_virement IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY compte_source_id, compte_destinataire_id ORDER BY date_virement, virement_id) = 1
"""


def client_churn_scores(
    spark: SparkSession, source_dir: str, at: dt.datetime = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Chance that each client active at a time makes no transaction in the next three months, and whether it was so."""
    return churn.churn_scores(Layers(spark, source_dir).fact_transactions(), at)


def suspicious_funds_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that money of suspicious transactions could have reached through completed transfers, and since when."""
    lay = Layers(spark, source_dir)
    suspicious = lay.raw("mouvements").filter("est_suspecte").select("compte_id", F.col("date_transaction").alias("le"))
    transfers = lay.clean("virements").filter(F.col("statut") == "COMPLETEE").select(
        F.col("compte_source_id").alias("source"),
        F.col("compte_destinataire_id").alias("cible"),
        F.col("date_virement").alias("le"),
    )
    return graph.first_reached(suspicious.dropna(), transfers.dropna())


SUSPICIOUS_FUNDS_TRACE_SQL = f"""
WITH RECURSIVE own AS (
    SELECT compte_id, min(date_transaction) AS le FROM mouvements
    WHERE est_suspecte AND compte_id IS NOT NULL AND date_transaction IS NOT NULL GROUP BY compte_id
),
transfers AS (
    SELECT DISTINCT compte_source_id AS source, compte_destinataire_id AS cible, date_virement AS le
    FROM ({silver.CLEAN_VIREMENTS_SQL}) WHERE statut = 'COMPLETEE'
),
reached AS (
    SELECT compte_id, le FROM own
    UNION SELECT t.cible, t.le FROM reached r JOIN transfers t ON t.source = r.compte_id AND t.le > r.le
    WHERE t.cible IS NOT NULL
)
SELECT compte_id, min(r.le) AS atteint_le, coalesce(min(r.le) = any_value(own.le), false) AS origine
FROM reached r LEFT JOIN own USING (compte_id) GROUP BY compte_id
"""
