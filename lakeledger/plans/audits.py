"""Audits of the source tables: a profile of every column, and both sides of the transaction ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeledger.operators import banking, quality
from lakeledger.plans import reports
from lakeledger.plans.layers import Layers
from lakeledger.schemas import SOURCE_TABLES


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, missing values, empty texts and distinct values of every source column."""
    lay = Layers(spark, source_dir)
    return quality.source_profile({t: lay.raw(t) for t in SOURCE_TABLES})


def ledger_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each transfer, card payment, ATM and mobile operation against the account transaction it names."""
    lay = Layers(spark, source_dir)
    channels = [lay.distinct(t) for t in ("paiements", "virements", "operations_atm", "mobile_banking")]
    return banking.ledger_reconciliation(banking.identified_postings(*channels, lay.raw("cartes")), lay.raw("mouvements"))


# Reference SQL (DuckDB): postings find their transaction through the operation's own table.
LEDGER_RECONCILIATION_SQL = f"""
WITH named AS (
    SELECT DISTINCT 'virements' AS source_table, virement_id AS source_id, transaction_id FROM virements
    UNION ALL SELECT DISTINCT 'paiements', paiement_id, transaction_id FROM paiements
    UNION ALL SELECT DISTINCT 'operations_atm', operation_atm_id, transaction_id FROM operations_atm
    UNION ALL SELECT DISTINCT 'mobile_banking', mobile_id, transaction_id FROM mobile_banking
),
postings AS (SELECT * FROM ({reports.LEDGER_POSTINGS_SQL}) JOIN named USING (source_table, source_id)),
ledger AS (SELECT DISTINCT * FROM mouvements),
claims AS (SELECT transaction_id, count(*) AS n FROM postings GROUP BY transaction_id)
SELECT p.source_table, p.source_id, p.transaction_id, m.transaction_id IS NOT NULL AS trouve,
       CASE WHEN trouve THEN m.compte_id IS NOT DISTINCT FROM p.compte_id END AS compte_egal,
       CASE WHEN trouve THEN m.type_transaction IS NOT DISTINCT FROM p.type_transaction END AS type_egal,
       CASE WHEN trouve THEN m.montant IS NOT DISTINCT FROM p.montant END AS montant_egal,
       CASE WHEN trouve THEN m.date_transaction IS NOT DISTINCT FROM p.date_transaction END AS date_egale,
       CASE WHEN trouve THEN m.statut IS NOT DISTINCT FROM p.statut END AS statut_egal, c.n AS nb_operations
FROM postings p LEFT JOIN ledger m ON p.transaction_id = m.transaction_id
LEFT JOIN claims c ON p.transaction_id = c.transaction_id
"""
