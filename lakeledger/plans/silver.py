"""Jobs returning one cleaned (silver) table each, read from a source extract directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeledger.plans.layers import AS_OF, Layers


def _clean(table: str):
    def job(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
        return Layers(spark, source_dir, as_of).clean(table)

    job.__name__ = f"clean_{table}"
    job.__doc__ = f"The {table} extract cleaned by its silver rules."
    return job


clean_titulaires = _clean("titulaires")
clean_comptes = _clean("comptes")
clean_cartes = _clean("cartes")
clean_mouvements = _clean("mouvements")
clean_credits = _clean("credits")
clean_virements = _clean("virements")
clean_paiements = _clean("paiements")
clean_operations_atm = _clean("operations_atm")
clean_taux_change = _clean("taux_change")
clean_mobile_banking = _clean("mobile_banking")
clean_beneficiaires = _clean("beneficiaires")
clean_alertes_fraude = _clean("alertes_fraude")


# Reference SQL (DuckDB dialect) for each cleaner, over the raw extracts
# registered as views under their table names.  Tests compare the Spark
# cleaners with these statements.

CLEAN_TITULAIRES_SQL = """
WITH named AS (
    SELECT * FROM titulaires
    WHERE email IS NOT NULL AND prenom IS NOT NULL AND nom IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY client_id) = 1
), aged AS (
    SELECT *, CAST(date_sub('month', date_naissance, DATE '2025-09-01') // 12 AS BIGINT) AS age
    FROM named
)
SELECT * FROM aged WHERE age >= 18
"""

CLEAN_COMPTES_SQL = """
SELECT * FROM comptes
WHERE numero_compte IS NOT NULL AND client_id IS NOT NULL AND solde >= -decouvert_autorise
QUALIFY row_number() OVER (PARTITION BY numero_compte ORDER BY compte_id) = 1
"""

CLEAN_MOUVEMENTS_SQL = """
SELECT * FROM mouvements
WHERE montant > 0
  AND date_transaction >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
  AND canal IN ('ATM', 'MOBILE', 'WEB', 'AGENCE', 'VIREMENT')
QUALIFY row_number() OVER (PARTITION BY reference ORDER BY transaction_id) = 1
"""

CLEAN_CARTES_SQL = """
SELECT * FROM cartes
WHERE date_expiration >= DATE '2025-09-01' AND numero_carte IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY numero_carte ORDER BY carte_id) = 1
"""

CLEAN_CREDITS_SQL = "SELECT DISTINCT * FROM credits WHERE montant > 0"
CLEAN_VIREMENTS_SQL = "SELECT DISTINCT * FROM virements WHERE montant > 0"
CLEAN_PAIEMENTS_SQL = "SELECT DISTINCT * FROM paiements WHERE montant > 0"
CLEAN_OPERATIONS_ATM_SQL = "SELECT DISTINCT * FROM operations_atm WHERE montant > 0"
CLEAN_TAUX_CHANGE_SQL = "SELECT DISTINCT * FROM taux_change WHERE taux > 0"
CLEAN_MOBILE_BANKING_SQL = "SELECT DISTINCT * FROM mobile_banking"
CLEAN_BENEFICIAIRES_SQL = "SELECT DISTINCT * FROM beneficiaires"
CLEAN_ALERTES_FRAUDE_SQL = "SELECT DISTINCT * FROM alertes_fraude"
