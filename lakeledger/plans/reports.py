"""Report and indicator jobs: each reads a source extract directory and returns one frame.

Every job builds one lazy plan from the raw extracts through the silver
cleaners and gold models it needs, so filters and column pruning reach the
Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeledger.operators import analytics, banking, dashboards, fx, graph, integrity, ledger, quality
from lakeledger.plans import gold as gold_sql
from lakeledger.plans import silver
from lakeledger.plans.layers import AS_OF, Layers
from lakeledger.schemas import SOURCE_TABLES

AS_OF_TS = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- dashboards


def client_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.client_summary(Layers(spark, source_dir).dim_clients())


# Reference SQL (DuckDB) for the client headline figures.
CLIENT_SUMMARY_SQL = f"""
SELECT count(*) AS nb_clients, count(*) FILTER (WHERE est_actif) AS nb_actifs,
       count(*) FILTER (WHERE est_premium) AS nb_premium
FROM ({gold_sql.DIM_CLIENTS_SQL})
"""


def account_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.account_mix(Layers(spark, source_dir).dim_comptes())


# Reference SQL (DuckDB) for accounts per type and currency.
ACCOUNT_MIX_SQL = f"""
SELECT type_compte, devise, count(*) AS nb_comptes, CAST(sum(solde) AS DECIMAL(25, 2)) AS solde_total
FROM ({gold_sql.DIM_COMPTES_SQL})
GROUP BY 1, 2
"""


def transaction_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.transaction_trend(Layers(spark, source_dir).fact_transactions())


# Reference SQL (DuckDB) for the monthly trend per currency.
TRANSACTION_TREND_SQL = f"""
WITH g AS (
    SELECT date_trunc('month', timezone('UTC', date_transaction)) AS m0, devise,
           count(*) AS n, sum(montant) AS total
    FROM ({gold_sql.FACT_TRANSACTIONS_SQL})
    GROUP BY 1, 2
)
SELECT timezone('UTC', g.m0) AS mois, g.devise, g.n AS nb_transactions,
       CAST(g.total AS DECIMAL(25, 2)) AS montant_total,
       p.n AS nb_precedent, CAST(p.total AS DECIMAL(25, 2)) AS montant_precedent,
       CAST(g.total - p.total AS DECIMAL(26, 2)) AS variation_montant
FROM g LEFT JOIN g p ON p.devise IS NOT DISTINCT FROM g.devise AND p.m0 = g.m0 - INTERVAL 1 MONTH
"""


def payment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.payment_summary(Layers(spark, source_dir).fact_paiements())


# Reference SQL (DuckDB) for monthly card payment totals.
PAYMENT_SUMMARY_SQL = f"""
SELECT timezone('UTC', date_trunc('month', timezone('UTC', date_paiement))) AS mois, type_paiement, statut, devise,
       count(*) AS nb_paiements, CAST(sum(montant) AS DECIMAL(25, 2)) AS montant_total
FROM ({gold_sql.FACT_PAIEMENTS_SQL})
GROUP BY 1, 2, 3, 4
"""


def transfer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.transfer_summary(Layers(spark, source_dir).fact_virements())


# Reference SQL (DuckDB) for monthly transfer totals.
TRANSFER_SUMMARY_SQL = f"""
SELECT timezone('UTC', date_trunc('month', timezone('UTC', date_virement))) AS mois, statut, devise, est_international,
       count(*) AS nb_virements, CAST(sum(montant) AS DECIMAL(25, 2)) AS montant_total,
       CAST(sum(frais) AS DECIMAL(20, 2)) AS frais_total
FROM ({gold_sql.FACT_VIREMENTS_SQL})
GROUP BY 1, 2, 3, 4
"""


def star_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = Layers(spark, source_dir)
    return dashboards.star_query(lay.fact_transactions(), lay.dim_clients(), lay.dim_dates())


# Reference SQL (DuckDB) for the star-schema transaction measures.
STAR_TRANSACTIONS_SQL = f"""
SELECT CASE WHEN f.date_key BETWEEN DATE '2020-01-01' AND DATE '2026-12-31' THEN CAST(year(f.date_key) AS INTEGER) END
           AS annee,
       CASE WHEN f.date_key BETWEEN DATE '2020-01-01' AND DATE '2026-12-31' THEN CAST(quarter(f.date_key) AS INTEGER) END
           AS trimestre,
       c.ville, c.est_premium, count(*) AS nb_transactions,
       CAST(sum(f.montant) AS DECIMAL(25, 2)) AS montant_total
FROM ({gold_sql.FACT_TRANSACTIONS_SQL}) f
LEFT JOIN ({gold_sql.DIM_CLIENTS_SQL}) c ON f.client_id = c.client_id
GROUP BY 1, 2, 3, 4
"""


# ---------------------------------------------------------------- analytics


def top_clients_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_clients_monthly(Layers(spark, source_dir).fact_transactions())


# Reference SQL (DuckDB) for each month's ten largest clients.
TOP_CLIENTS_MONTHLY_SQL = f"""
WITH per_client AS (
    SELECT timezone('UTC', date_trunc('month', timezone('UTC', date_transaction))) AS mois, client_id, sum(montant) AS montant_total
    FROM ({gold_sql.FACT_TRANSACTIONS_SQL})
    WHERE client_id IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY mois ORDER BY montant_total DESC, client_id) AS rang
    FROM per_client
)
SELECT mois, CAST(rang AS INTEGER) AS rang, client_id, CAST(montant_total AS DECIMAL(25, 2)) AS montant_total
FROM ranked WHERE rang <= 10
"""


def merchant_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.merchant_ranking(Layers(spark, source_dir).fact_paiements())


# Reference SQL (DuckDB) for the merchant ranking.
MERCHANT_RANKING_SQL = rf"""
WITH p AS (
    SELECT lower(regexp_replace(regexp_replace(beneficiaire, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS marchand,
           montant, carte_id
    FROM ({gold_sql.FACT_PAIEMENTS_SQL}) WHERE statut = 'COMPLETEE'
), per_merchant AS (
    SELECT marchand, count(*) AS nb_paiements, sum(montant) AS montant_total,
           count(DISTINCT carte_id) AS nb_cartes
    FROM p GROUP BY marchand
)
SELECT marchand, nb_paiements, CAST(montant_total AS DECIMAL(25, 2)) AS montant_total, nb_cartes,
       CAST(rank() OVER (ORDER BY montant_total DESC) AS INTEGER) AS rang
FROM per_merchant
"""


def transfer_latency_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.transfer_latency_stats(Layers(spark, source_dir).clean("virements"))


# Reference SQL (DuckDB) for monthly transfer execution delays, in hours.
TRANSFER_LATENCY_STATS_SQL = f"""
WITH executed AS (
    SELECT timezone('UTC', date_trunc('month', timezone('UTC', date_virement))) AS mois, est_international,
           (epoch_us(date_execution) - epoch_us(date_virement)) / 3600e6 AS heures
    FROM ({silver.CLEAN_VIREMENTS_SQL})
    WHERE date_execution IS NOT NULL
)
SELECT mois, est_international, count(*) AS nb_virements,
       avg(heures) AS delai_moyen_heures, max(heures) AS delai_max_heures
FROM executed GROUP BY 1, 2
"""


def alert_resolution_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.alert_resolution_times(Layers(spark, source_dir).clean("alertes_fraude"))


# Reference SQL (DuckDB) for fraud alert closing times, in hours.
ALERT_RESOLUTION_TIMES_SQL = f"""
WITH closed AS (
    SELECT type_alerte, niveau_risque, statut,
           (epoch_us(date_resolution) - epoch_us(date_alerte)) / 3600e6 AS heures
    FROM ({silver.CLEAN_ALERTES_FRAUDE_SQL})
    WHERE statut IN ('RESOLUE', 'IGNOREE') AND date_resolution IS NOT NULL
)
SELECT type_alerte, niveau_risque, statut, count(*) AS nb_alertes,
       avg(heures) AS heures_moyennes, max(heures) AS heures_max
FROM closed GROUP BY 1, 2, 3
"""


def alert_transaction_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = Layers(spark, source_dir)
    return analytics.alert_transaction_reconciliation(lay.clean("alertes_fraude"), lay.raw("mouvements"))


# Reference SQL (DuckDB) for the alert and suspicion-flag reconciliation.
ALERT_TRANSACTION_RECONCILIATION_SQL = f"""
WITH a AS ({silver.CLEAN_ALERTES_FRAUDE_SQL}),
flags AS (
    SELECT transaction_id, coalesce(bool_or(est_suspecte), false) AS susp
    FROM (SELECT DISTINCT * FROM mouvements) WHERE transaction_id IS NOT NULL GROUP BY transaction_id
),
matched AS (
    SELECT f.transaction_id IS NOT NULL AS known, coalesce(f.susp, false) AS susp
    FROM a LEFT JOIN flags f ON a.transaction_id = f.transaction_id
)
SELECT 'alerte_sans_transaction' AS categorie, count(*) FILTER (WHERE NOT known) AS nb FROM matched
UNION ALL
SELECT 'alerte_transaction_suspecte', count(*) FILTER (WHERE known AND susp) FROM matched
UNION ALL
SELECT 'alerte_transaction_non_suspecte', count(*) FILTER (WHERE known AND NOT susp) FROM matched
UNION ALL
SELECT 'suspecte_sans_alerte', count(*) FROM flags f
WHERE f.susp AND NOT EXISTS (SELECT 1 FROM a WHERE a.transaction_id = f.transaction_id)
"""


def atm_terminal_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.atm_terminal_activity(Layers(spark, source_dir).distinct("operations_atm"))


# Reference SQL (DuckDB) for monthly ATM terminal activity.
ATM_TERMINAL_ACTIVITY_SQL = """
SELECT code_atm, timezone('UTC', date_trunc('month', timezone('UTC', date_operation))) AS mois,
       count(*) AS nb_operations,
       count(*) FILTER (WHERE type_operation = 'RETRAIT') AS nb_retraits,
       count(*) FILTER (WHERE type_operation = 'DEPOT') AS nb_depots,
       count(*) FILTER (WHERE type_operation = 'CONSULTATION') AS nb_consultations,
       CAST(coalesce(sum(montant) FILTER (WHERE type_operation = 'RETRAIT'), 0) AS DECIMAL(25, 2)) AS montant_retraits
FROM (SELECT DISTINCT * FROM operations_atm)
GROUP BY 1, 2
"""


def mobile_usage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.mobile_usage_summary(Layers(spark, source_dir).clean("mobile_banking"))


# Reference SQL (DuckDB) for monthly mobile banking usage.
MOBILE_USAGE_SUMMARY_SQL = f"""
SELECT timezone('UTC', date_trunc('month', timezone('UTC', date_operation))) AS mois, type_operation, statut,
       count(*) AS nb_operations, count(DISTINCT client_id) AS nb_clients,
       CAST(sum(montant) AS DECIMAL(25, 2)) AS montant_total
FROM ({silver.CLEAN_MOBILE_BANKING_SQL})
GROUP BY 1, 2, 3
"""


def amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.amount_outliers(Layers(spark, source_dir).fact_transactions())


# Reference SQL (DuckDB) for per-account three-sigma outliers.
AMOUNT_OUTLIERS_SQL = f"""
WITH f AS (SELECT * FROM ({gold_sql.FACT_TRANSACTIONS_SQL}) WHERE compte_id IS NOT NULL),
stats AS (
    SELECT compte_id, count(*) AS n, avg(montant) AS moyenne, stddev_pop(montant) AS ecart_type
    FROM f GROUP BY compte_id
)
SELECT f.transaction_id, f.compte_id, f.montant, s.moyenne, s.ecart_type,
       (f.montant - s.moyenne) / s.ecart_type AS z
FROM f JOIN stats s ON f.compte_id = s.compte_id
WHERE s.n >= 10 AND s.ecart_type > 0 AND abs(f.montant - s.moyenne) > 3 * s.ecart_type
"""


def transfer_counterparties(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.transfer_counterparties(Layers(spark, source_dir).clean("virements"))


# Reference SQL (DuckDB) for per-account completed transfer flows.
TRANSFER_COUNTERPARTIES_SQL = f"""
WITH v AS (SELECT * FROM ({silver.CLEAN_VIREMENTS_SQL}) WHERE statut = 'COMPLETEE'),
out_flow AS (
    SELECT compte_source_id AS compte_id, count(*) AS n, sum(montant) AS m
    FROM v WHERE compte_source_id IS NOT NULL GROUP BY 1
), in_flow AS (
    SELECT compte_destinataire_id AS compte_id, count(*) AS n, sum(montant) AS m
    FROM v WHERE compte_destinataire_id IS NOT NULL GROUP BY 1
)
SELECT compte_id,
       coalesce(o.n, 0) AS nb_sortants,
       CAST(coalesce(o.m, 0) AS DECIMAL(25, 2)) AS montant_sortant,
       coalesce(i.n, 0) AS nb_entrants,
       CAST(coalesce(i.m, 0) AS DECIMAL(25, 2)) AS montant_entrant,
       CAST(coalesce(i.m, 0) - coalesce(o.m, 0) AS DECIMAL(26, 2)) AS solde_net
FROM out_flow o FULL JOIN in_flow i USING (compte_id)
"""


def approx_daily_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_daily_active_accounts(Layers(spark, source_dir).raw("mouvements"))


def amount_quantiles_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.amount_quantiles_by_channel(Layers(spark, source_dir).fact_transactions())


def transfer_rings(spark: SparkSession, source_dir: str) -> DataFrame:
    return graph.transfer_rings(Layers(spark, source_dir).clean("virements"))


def fx_to_xof(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = Layers(spark, source_dir)
    return fx.fx_to_xof(lay.fact_transactions(), lay.clean("taux_change"))


# Reference SQL (DuckDB) for the XOF conversion, with an as-of join on the
# best rate of each (currency, day).
FX_TO_XOF_SQL = f"""
WITH f AS (
    SELECT transaction_id, devise, montant, upper(trim(devise)) AS code,
           CAST(timezone('UTC', date_transaction) AS DATE) AS jour
    FROM ({gold_sql.FACT_TRANSACTIONS_SQL})
), rates AS (
    SELECT devise_source AS code, date_taux, taux,
           row_number() OVER (PARTITION BY devise_source, date_taux
                              ORDER BY CASE source WHEN 'BCEAO' THEN 0 WHEN 'MARCHE' THEN 1 ELSE 2 END,
                                       taux_change_id) AS pref
    FROM ({silver.CLEAN_TAUX_CHANGE_SQL})
    WHERE devise_cible = 'XOF' AND devise_source <> 'XOF' AND date_taux IS NOT NULL
), best AS (SELECT code, date_taux, taux FROM rates WHERE pref = 1),
converted AS (
    SELECT f.transaction_id, f.devise, f.code, f.montant, b.taux, b.date_taux
    FROM f ASOF LEFT JOIN best b ON f.code = b.code AND f.jour >= b.date_taux
)
SELECT transaction_id, devise,
       CAST(CASE WHEN code = 'XOF' THEN 1 ELSE taux END AS DECIMAL(15, 6)) AS taux,
       CASE WHEN code = 'XOF' THEN NULL ELSE date_taux END AS date_taux,
       CAST(CASE WHEN code = 'XOF' THEN montant ELSE round_even(montant * taux, 2) END AS DECIMAL(22, 2)) AS montant_xof
FROM converted
"""


def account_running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.account_running_balance(Layers(spark, source_dir).raw("mouvements"))


# Reference SQL (DuckDB) for running ledger balances.
ACCOUNT_RUNNING_BALANCE_SQL = """
SELECT transaction_id, compte_id, date_transaction, montant,
       CAST(sum(montant) OVER (PARTITION BY compte_id ORDER BY date_transaction, transaction_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25, 2)) AS solde_cumule
FROM (SELECT DISTINCT transaction_id, compte_id, date_transaction, montant FROM mouvements
      WHERE statut = 'COMPLETEE' AND compte_id IS NOT NULL AND date_transaction IS NOT NULL)
"""


def monthly_account_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.monthly_account_statement(Layers(spark, source_dir).raw("mouvements"))


# Reference SQL (DuckDB) for monthly account statements.
MONTHLY_ACCOUNT_STATEMENT_SQL = """
WITH posted AS (
    SELECT compte_id, timezone('UTC', date_trunc('month', timezone('UTC', date_transaction))) AS mois, montant
    FROM (SELECT DISTINCT * FROM mouvements)
    WHERE statut = 'COMPLETEE' AND compte_id IS NOT NULL AND date_transaction IS NOT NULL
), months AS (
    SELECT compte_id, mois,
           coalesce(sum(montant) FILTER (WHERE montant > 0), 0) AS credits,
           coalesce(sum(montant) FILTER (WHERE montant < 0), 0) AS debits,
           coalesce(sum(montant), 0) AS net,
           count(*) AS n
    FROM posted GROUP BY 1, 2
), opened AS (
    SELECT *, coalesce(sum(net) OVER (PARTITION BY compte_id ORDER BY mois
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ouverture
    FROM months
)
SELECT compte_id, mois,
       CAST(ouverture AS DECIMAL(25, 2)) AS solde_ouverture,
       CAST(credits AS DECIMAL(25, 2)) AS total_credits,
       CAST(debits AS DECIMAL(25, 2)) AS total_debits,
       CAST(ouverture + credits + debits AS DECIMAL(25, 2)) AS solde_cloture,
       n AS nb_mouvements
FROM opened
"""


def velocity_features_24h(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.velocity_features_24h(Layers(spark, source_dir).fact_transactions())


# Reference SQL (DuckDB) for 24-hour velocity, as a brute-force self-join.
VELOCITY_FEATURES_24H_SQL = f"""
WITH f AS (
    SELECT row_number() OVER () AS rid, transaction_id, compte_id, date_transaction, montant
    FROM ({gold_sql.FACT_TRANSACTIONS_SQL}) WHERE compte_id IS NOT NULL
)
SELECT a.transaction_id, a.compte_id, a.date_transaction, count(*) AS nb_24h,
       CAST(sum(b.montant) AS DECIMAL(25, 2)) AS montant_24h
FROM f a JOIN f b
  ON a.compte_id = b.compte_id
 AND b.date_transaction > a.date_transaction - INTERVAL 24 HOURS
 AND b.date_transaction <= a.date_transaction
GROUP BY a.rid, a.transaction_id, a.compte_id, a.date_transaction
"""


def client_360(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = Layers(spark, source_dir)
    return analytics.client_360(
        lay.dim_clients(),
        lay.dim_comptes(),
        lay.clean("cartes"),
        lay.fact_transactions(),
        lay.clean("credits"),
        lay.clean("alertes_fraude"),
    )


# Reference SQL (DuckDB) for the client profile.
CLIENT_360_SQL = f"""
WITH co AS ({silver.CLEAN_COMPTES_SQL}),
accounts AS (SELECT client_id, count(*) AS n, sum(solde) AS s FROM co GROUP BY client_id),
cards AS (
    SELECT co.client_id, count(*) AS n
    FROM ({silver.CLEAN_CARTES_SQL}) ca JOIN co ON ca.compte_id = co.compte_id GROUP BY co.client_id
),
tx AS (SELECT client_id, count(*) AS n, sum(montant) AS s FROM ({gold_sql.FACT_TRANSACTIONS_SQL}) GROUP BY client_id),
loans AS (SELECT client_id, count(*) AS n, sum(solde_restant) AS s FROM ({silver.CLEAN_CREDITS_SQL}) GROUP BY client_id),
alerts AS (SELECT client_id, count(*) AS n FROM ({silver.CLEAN_ALERTES_FRAUDE_SQL}) GROUP BY client_id)
SELECT c.client_id,
       coalesce(accounts.n, 0) AS nb_comptes,
       CAST(coalesce(accounts.s, 0) AS DECIMAL(25, 2)) AS solde_total,
       coalesce(cards.n, 0) AS nb_cartes,
       coalesce(tx.n, 0) AS nb_transactions,
       CAST(coalesce(tx.s, 0) AS DECIMAL(25, 2)) AS montant_transactions,
       coalesce(loans.n, 0) AS nb_credits,
       CAST(coalesce(loans.s, 0) AS DECIMAL(25, 2)) AS encours_credits,
       coalesce(alerts.n, 0) AS nb_alertes
FROM ({gold_sql.DIM_CLIENTS_SQL}) c
LEFT JOIN accounts ON c.client_id = accounts.client_id
LEFT JOIN cards ON c.client_id = cards.client_id
LEFT JOIN tx ON c.client_id = tx.client_id
LEFT JOIN loans ON c.client_id = loans.client_id
LEFT JOIN alerts ON c.client_id = alerts.client_id
"""


def card_limit_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = Layers(spark, source_dir)
    return analytics.card_limit_breaches(lay.distinct("paiements"), lay.distinct("operations_atm"), lay.raw("cartes"))


# Reference SQL (DuckDB) for the card-day spending check.
CARD_LIMIT_BREACHES_SQL = """
WITH spend AS (
    SELECT carte_id, CAST(timezone('UTC', date_paiement) AS DATE) AS jour, montant
    FROM (SELECT DISTINCT * FROM paiements)
    WHERE statut = 'COMPLETEE' AND carte_id IS NOT NULL
    UNION ALL
    SELECT carte_id, CAST(timezone('UTC', date_operation) AS DATE) AS jour, montant
    FROM (SELECT DISTINCT * FROM operations_atm)
    WHERE statut = 'COMPLETEE' AND carte_id IS NOT NULL AND type_operation = 'RETRAIT'
), per_day AS (
    SELECT carte_id, jour, sum(montant) AS montant_jour FROM spend GROUP BY carte_id, jour
)
SELECT d.carte_id, d.jour, CAST(d.montant_jour AS DECIMAL(25, 2)) AS montant_jour, c.limite_quotidienne
FROM per_day d JOIN cartes c ON d.carte_id = c.carte_id
WHERE c.limite_quotidienne IS NOT NULL AND d.montant_jour > c.limite_quotidienne
"""


def overdraft_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.overdraft_breaches(Layers(spark, source_dir).raw("comptes"))


# Reference SQL (DuckDB) for the overdraft check.
OVERDRAFT_BREACHES_SQL = """
SELECT compte_id, client_id, solde, decouvert_autorise,
       CAST(-decouvert_autorise - solde AS DECIMAL(16, 2)) AS depassement
FROM comptes
WHERE solde IS NOT NULL AND decouvert_autorise IS NOT NULL AND solde < -decouvert_autorise
"""


def dormant_accounts(spark: SparkSession, source_dir: str, as_of=AS_OF_TS) -> DataFrame:
    lay = Layers(spark, source_dir)
    return analytics.dormant_accounts(lay.dim_comptes(), lay.raw("mouvements"), as_of)


# Reference SQL (DuckDB) for dormant accounts at the default reference date.
DORMANT_ACCOUNTS_SQL = f"""
WITH latest AS (
    SELECT compte_id, max(date_transaction) AS derniere_operation
    FROM mouvements WHERE date_transaction IS NOT NULL GROUP BY compte_id
)
SELECT d.compte_id, d.client_id, l.derniere_operation
FROM ({silver.CLEAN_COMPTES_SQL}) d LEFT JOIN latest l ON d.compte_id = l.compte_id
WHERE d.est_actif
  AND (l.derniere_operation IS NULL
       OR l.derniere_operation < TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 180 DAY)
"""


def client_identity_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.client_identity_duplicates(Layers(spark, source_dir).raw("titulaires"))


# Reference SQL (DuckDB) for clients sharing a normalised e-mail.
CLIENT_IDENTITY_DUPLICATES_SQL = r"""
WITH e AS (
    SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm, client_id
    FROM titulaires WHERE client_id IS NOT NULL
)
SELECT email_norm, list_sort(list(client_id)) AS client_ids, count(*) AS nb_clients
FROM e WHERE email_norm IS NOT NULL AND email_norm <> ''
GROUP BY email_norm HAVING count(*) >= 2
"""


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.late_arrival_report(Layers(spark, source_dir).distinct("mouvements"))


# Reference SQL (DuckDB) for arrival lateness per arrival day.
LATE_ARRIVAL_REPORT_SQL = """
WITH m AS (
    SELECT CAST(timezone('UTC', date_creation) AS DATE) AS arrival_date,
           (epoch_us(date_creation) - epoch_us(date_transaction)) / 3600e6 AS retard
    FROM (SELECT DISTINCT * FROM mouvements) WHERE date_transaction IS NOT NULL AND date_creation IS NOT NULL
)
SELECT arrival_date, count(*) AS nb_lignes, count(*) FILTER (WHERE retard > 24) AS nb_late,
       max(retard) AS max_retard_heures
FROM m GROUP BY arrival_date
"""


# ---------------------------------------------------------------- loans and cards


def loan_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return banking.loan_terms(Layers(spark, source_dir).clean("credits"))


def loan_position(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    return banking.loan_position(Layers(spark, source_dir).clean("credits"), as_of)


# Reference SQL (DuckDB) for loan positions at the default reference date.
LOAN_POSITION_SQL = f"""
WITH c AS (
    SELECT *, greatest(1, CAST(ceil((DATE '2025-09-01' - date_debut) / 30.0) AS BIGINT)) AS next_k
    FROM ({silver.CLEAN_CREDITS_SQL})
)
SELECT credit_id, statut, montant,
       CAST(CASE WHEN statut = 'REMBOURSE' THEN 0 ELSE solde_restant END AS DECIMAL(15, 2)) AS solde_restant,
       CAST(CASE WHEN statut = 'REMBOURSE' THEN montant ELSE montant - solde_restant END AS DECIMAL(15, 2)) AS montant_paye,
       CASE WHEN statut = 'ACTIF' AND next_k <= duree_mois THEN date_debut + CAST(30 * next_k AS INTEGER) END
           AS date_prochain_paiement
FROM c
"""


def loan_amortization_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    return banking.loan_amortization_schedule(Layers(spark, source_dir).clean("credits"))


def loan_portfolio_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return banking.loan_portfolio_summary(Layers(spark, source_dir).clean("credits"))


# Reference SQL (DuckDB) for the loan book summary.
LOAN_PORTFOLIO_SUMMARY_SQL = f"""
SELECT type_credit, statut, count(*) AS nb_credits,
       CAST(sum(montant) AS DECIMAL(25, 2)) AS montant_total,
       CAST(sum(solde_restant) AS DECIMAL(25, 2)) AS encours_total,
       CAST(round(avg(taux_interet), 6) AS DECIMAL(9, 6)) AS taux_moyen
FROM ({silver.CLEAN_CREDITS_SQL})
GROUP BY type_credit, statut
"""


def card_holders(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = Layers(spark, source_dir)
    return banking.card_holders(lay.raw("cartes"), lay.raw("comptes"), lay.raw("titulaires"))


# Reference SQL (DuckDB) for card holder resolution.
CARD_HOLDERS_SQL = """
WITH named AS (
    SELECT ca.carte_id, ca.compte_id, co.client_id,
           CASE WHEN t.client_id IS NULL OR (t.prenom IS NULL AND t.nom IS NULL) THEN NULL
                ELSE concat_ws(' ', t.prenom, t.nom) END AS nom_client,
           ca.nom_porteur
    FROM cartes ca
    LEFT JOIN comptes co ON ca.compte_id = co.compte_id
    LEFT JOIN titulaires t ON co.client_id = t.client_id
)
SELECT *, coalesce(upper(trim(nom_client)) = upper(trim(nom_porteur)), false) AS concordant FROM named
"""


def ledger_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = Layers(spark, source_dir)
    return banking.ledger_postings(
        lay.distinct("paiements"),
        lay.distinct("virements"),
        lay.distinct("operations_atm"),
        lay.distinct("mobile_banking"),
        lay.raw("cartes"),
    )


# Reference SQL (DuckDB) for signed ledger postings of the channel operations.
LEDGER_POSTINGS_SQL = """
SELECT 'virements' AS source_table, virement_id AS source_id, compte_source_id AS compte_id,
       'TRANSFERT' AS type_transaction, CAST(-montant AS DECIMAL(15, 2)) AS montant,
       date_virement AS date_transaction, statut
FROM (SELECT DISTINCT * FROM virements)
UNION ALL
SELECT 'paiements', p.paiement_id, c.compte_id, 'PAIEMENT', CAST(-p.montant AS DECIMAL(15, 2)),
       p.date_paiement, p.statut
FROM (SELECT DISTINCT * FROM paiements) p LEFT JOIN cartes c ON p.carte_id = c.carte_id
UNION ALL
SELECT 'operations_atm', a.operation_atm_id, c.compte_id,
       CASE a.type_operation WHEN 'RETRAIT' THEN 'RETRAIT' WHEN 'DEPOT' THEN 'CREDIT'
                             WHEN 'CONSULTATION' THEN 'CONSULTATION' END,
       CAST(CASE a.type_operation WHEN 'RETRAIT' THEN -a.montant WHEN 'DEPOT' THEN a.montant
                                  WHEN 'CONSULTATION' THEN 0 END AS DECIMAL(15, 2)),
       a.date_operation, a.statut
FROM (SELECT DISTINCT * FROM operations_atm) a LEFT JOIN cartes c ON a.carte_id = c.carte_id
UNION ALL
SELECT 'mobile_banking', mobile_id, compte_id,
       CASE WHEN type_operation IN ('PAIEMENT', 'VIREMENT') THEN 'DEBIT'
            WHEN type_operation IN ('RECHARGE', 'CONSULTATION') THEN 'CREDIT' END,
       CAST(CASE WHEN type_operation IN ('PAIEMENT', 'VIREMENT') THEN -montant
                 WHEN type_operation IN ('RECHARGE', 'CONSULTATION') THEN montant END AS DECIMAL(15, 2)),
       date_operation, statut
FROM (SELECT DISTINCT * FROM mobile_banking)
"""


def masked_card_export(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    from lakeledger.operators.exports import masked_cards

    return masked_cards(Layers(spark, source_dir, as_of).clean("cartes"))


# Reference SQL (DuckDB) for the masked card export.
MASKED_CARD_EXPORT_SQL = f"""
SELECT carte_id, compte_id,
       repeat('*', greatest(length(numero_carte) - 4, 0)) || right(numero_carte, 4) AS numero_carte,
       type_carte, nom_porteur, date_expiration, est_active, limite_quotidienne, limite_mensuelle,
       est_internationale, date_creation, date_modification
FROM ({silver.CLEAN_CARTES_SQL})
"""


# ---------------------------------------------------------------- quality and integrity


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    lay = Layers(spark, source_dir)
    return {t: lay.raw(t) for t in SOURCE_TABLES}


def run_source_suites(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.run_suites(_raw_tables(spark, source_dir))


# The source quality rules as (table, rule, columns, mostly); an allowed-value
# rule also names its values.  Reference SQL (DuckDB) below evaluates them.
SOURCE_RULES = (
    ("titulaires", "expect_not_null", "client_id", 1.0),
    ("titulaires", "expect_not_null", "email", 1.0),
    ("titulaires", "expect_not_null", "prenom", 1.0),
    ("titulaires", "expect_not_null", "nom", 1.0),
    ("titulaires", "expect_unique", "client_id", 1.0),
    ("titulaires", "expect_unique", "email", 1.0),
    ("comptes", "expect_not_null", "compte_id", 1.0),
    ("comptes", "expect_not_null", "numero_compte", 1.0),
    ("comptes", "expect_not_null", "client_id", 1.0),
    ("comptes", "expect_not_null", "solde", 1.0),
    ("comptes", "expect_not_null", "decouvert_autorise", 1.0),
    ("comptes", "expect_unique", "compte_id", 1.0),
    ("comptes", "expect_unique", "numero_compte", 1.0),
    ("cartes", "expect_not_null", "carte_id", 1.0),
    ("cartes", "expect_not_null", "numero_carte", 1.0),
    ("cartes", "expect_not_null", "date_expiration", 1.0),
    ("cartes", "expect_unique", "carte_id", 1.0),
    ("cartes", "expect_unique", "numero_carte", 1.0),
    ("mouvements", "expect_not_null", "transaction_id", 1.0),
    ("mouvements", "expect_unique", "transaction_id", 1.0),
    ("mouvements", "expect_unique", "reference", 0.99),
    ("mouvements", "expect_between", "montant", 1.0),
    ("mouvements", "expect_in_set", "canal", 0.9, ("ATM", "MOBILE", "WEB", "AGENCE", "VIREMENT")),
    ("paiements", "expect_not_null", "paiement_id", 1.0),
    ("paiements", "expect_unique", "reference_paiement", 0.99),
    ("paiements", "expect_between", "montant", 1.0),
    ("virements", "expect_not_null", "virement_id", 1.0),
    ("virements", "expect_unique", "reference_virement", 0.99),
    ("virements", "expect_between", "montant", 1.0),
    ("credits", "expect_not_null", "credit_id", 1.0),
    ("credits", "expect_not_null", "client_id", 1.0),
    ("credits", "expect_between", "montant", 1.0),
    ("operations_atm", "expect_not_null", "operation_atm_id", 1.0),
    ("operations_atm", "expect_between", "montant", 0.95),
    ("mobile_banking", "expect_not_null", "mobile_id", 1.0),
    ("mobile_banking", "expect_unique", "reference_operation", 0.99),
    ("taux_change", "expect_not_null", "taux_change_id", 1.0),
    ("taux_change", "expect_compound_unique", "devise_source,devise_cible,date_taux", 1.0),
    ("taux_change", "expect_between", "taux", 1.0),
    ("beneficiaires", "expect_not_null", "beneficiaire_id", 1.0),
    ("beneficiaires", "expect_not_null", "numero_compte", 1.0),
    ("beneficiaires", "expect_not_null", "client_id", 1.0),
    ("alertes_fraude", "expect_not_null", "alerte_id", 1.0),
    ("alertes_fraude", "expect_in_set", "niveau_risque", 1.0, ("FAIBLE", "MOYEN", "ELEVE", "CRITIQUE")),
)


def _rule_sql(table: str, rule: str, columns: str, mostly: float, values=()) -> str:
    head = f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{columns}' AS columns"
    if rule == "expect_not_null":
        return f"{head}, count(*) AS evaluated, count(*) FILTER (WHERE {columns} IS NULL) AS unexpected, {mostly} AS mostly FROM {table}"
    if rule in ("expect_unique", "expect_compound_unique"):
        cols = columns.split(",")
        present = " OR ".join(f"{c} IS NOT NULL" for c in cols)
        return (
            f"{head}, count(*) AS evaluated, count(*) FILTER (WHERE n > 1) AS unexpected, {mostly} AS mostly "
            f"FROM (SELECT count(*) OVER (PARTITION BY {columns}) AS n FROM {table} WHERE {present})"
        )
    bad = f"{columns} <= 0" if rule == "expect_between" else f"{columns} NOT IN ({', '.join(repr(v) for v in values)})"
    return (
        f"{head}, count({columns}) AS evaluated, count(*) FILTER (WHERE {bad}) AS unexpected, {mostly} AS mostly "
        f"FROM {table}"
    )


RUN_SOURCE_SUITES_SQL = (
    "SELECT table_name, rule, columns, evaluated, unexpected, CAST(mostly AS DOUBLE) AS mostly, "
    "evaluated = 0 OR (evaluated - unexpected) / evaluated >= mostly AS success FROM ("
    + "\nUNION ALL\n".join(_rule_sql(*r) for r in SOURCE_RULES)
    + ")"
)


def quality_gate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quality_gate(run_source_suites(spark, source_dir))


def gold_model_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = Layers(spark, source_dir)
    models = {
        "dim_clients": lay.dim_clients(),
        "dim_comptes": lay.dim_comptes(),
        "fact_transactions": lay.fact_transactions(),
    }
    return quality.gold_model_tests(models)


# Reference SQL (DuckDB) for the eight gold model tests.
GOLD_MODEL_TESTS_SQL = f"""
WITH dc AS ({gold_sql.DIM_CLIENTS_SQL}), dco AS ({gold_sql.DIM_COMPTES_SQL}), ft AS ({gold_sql.FACT_TRANSACTIONS_SQL}),
results AS (
    SELECT 'unique' AS test, 'dim_clients' AS model, 'client_id' AS "column",
           (SELECT count(*) FROM (SELECT client_id FROM dc WHERE client_id IS NOT NULL
                                  GROUP BY client_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'not_null', 'dim_clients', 'client_id', (SELECT count(*) FROM dc WHERE client_id IS NULL)
    UNION ALL SELECT 'unique', 'dim_clients', 'email',
           (SELECT count(*) FROM (SELECT email FROM dc WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1))
    UNION ALL SELECT 'unique', 'dim_comptes', 'compte_id',
           (SELECT count(*) FROM (SELECT compte_id FROM dco WHERE compte_id IS NOT NULL
                                  GROUP BY compte_id HAVING count(*) > 1))
    UNION ALL SELECT 'not_null', 'dim_comptes', 'compte_id', (SELECT count(*) FROM dco WHERE compte_id IS NULL)
    UNION ALL SELECT 'unique', 'fact_transactions', 'transaction_id',
           (SELECT count(*) FROM (SELECT transaction_id FROM ft WHERE transaction_id IS NOT NULL
                                  GROUP BY transaction_id HAVING count(*) > 1))
    UNION ALL SELECT 'not_null', 'fact_transactions', 'transaction_id',
           (SELECT count(*) FROM ft WHERE transaction_id IS NULL)
    UNION ALL SELECT 'not_null', 'fact_transactions', 'montant', (SELECT count(*) FROM ft WHERE montant IS NULL)
)
SELECT test, model, "column", failures, failures = 0 AS success FROM results
"""


def constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.constraint_audit(_raw_tables(spark, source_dir))


def orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.orphan_report(_raw_tables(spark, source_dir))


# The source's foreign keys as (child table, column, parent table, parent key).
SOURCE_FOREIGN_KEYS = (
    ("comptes", "client_id", "titulaires", "client_id"),
    ("cartes", "compte_id", "comptes", "compte_id"),
    ("mouvements", "compte_id", "comptes", "compte_id"),
    ("paiements", "transaction_id", "mouvements", "transaction_id"),
    ("paiements", "carte_id", "cartes", "carte_id"),
    ("virements", "compte_source_id", "comptes", "compte_id"),
    ("virements", "compte_destinataire_id", "comptes", "compte_id"),
    ("virements", "transaction_id", "mouvements", "transaction_id"),
    ("credits", "client_id", "titulaires", "client_id"),
    ("operations_atm", "carte_id", "cartes", "carte_id"),
    ("operations_atm", "transaction_id", "mouvements", "transaction_id"),
    ("mobile_banking", "client_id", "titulaires", "client_id"),
    ("mobile_banking", "compte_id", "comptes", "compte_id"),
    ("mobile_banking", "transaction_id", "mouvements", "transaction_id"),
    ("beneficiaires", "client_id", "titulaires", "client_id"),
    ("alertes_fraude", "transaction_id", "mouvements", "transaction_id"),
    ("alertes_fraude", "client_id", "titulaires", "client_id"),
)

# Reference SQL (DuckDB) for the orphan summary, one statement per foreign key.
ORPHAN_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{col}' AS fk_column, '{parent}' AS parent_table, "
    f"count(c.{col}) AS non_null_rows, "
    f"count(*) FILTER (WHERE c.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{key} = c.{col})) AS orphan_rows "
    f"FROM {child} c"
    for child, col, parent, key in SOURCE_FOREIGN_KEYS
)


def schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.schema_check(_raw_tables(spark, source_dir))


def apply_source_defaults(spark: SparkSession, source_dir: str, table: str = "credits", at=None) -> DataFrame:
    from lakeledger.schemas import spec

    return integrity.apply_defaults(Layers(spark, source_dir).raw(table), spec(table), at)


# Reference SQL (DuckDB) for the credits extract completed to its declared
# schema: the four absent columns take their declared defaults.
APPLY_SOURCE_DEFAULTS_SQL = """
SELECT credit_id, client_id, type_credit, montant, taux_interet, duree_mois,
       CAST(NULL AS DECIMAL(15, 2)) AS mensualite, solde_restant, statut, date_debut,
       CAST(NULL AS DATE) AS date_fin, CAST(NULL AS DATE) AS date_prochain_paiement,
       CAST(0 AS DECIMAL(15, 2)) AS montant_paye, date_creation, date_modification
FROM credits
"""


def quarantine_rejects(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    from lakeledger.operators.cleaning import cleaners

    lay = Layers(spark, source_dir, as_of)
    out = None
    for table, cleaner in cleaners(as_of).items():
        q = cleaner.quarantine(lay.raw(table))
        out = q if out is None else out.unionByName(q)
    return out


def rejection_drift(spark: SparkSession, source_dir: str, n: int = 7, threshold: float = 0.05) -> DataFrame:
    from lakeledger.operators.drift import rejection_drift as drift

    return drift(Layers(spark, source_dir).raw("mouvements"), n, threshold)


# Reference SQL (DuckDB) for reject-rate drift with n = 7 and threshold 0.05.
REJECTION_DRIFT_SQL = """
WITH loads AS (
    SELECT CAST(timezone('UTC', date_creation) AS DATE) AS load_date, count(*) AS n_rows,
           count(*) FILTER (WHERE NOT (coalesce(montant > 0, false)
                                       AND coalesce(date_transaction >= TIMESTAMPTZ '2020-01-01 00:00:00+00', false)
                                       AND coalesce(canal IN ('ATM', 'MOBILE', 'WEB', 'AGENCE', 'VIREMENT'), false)))
               AS rejected
    FROM mouvements WHERE date_creation IS NOT NULL GROUP BY 1
), rated AS (
    SELECT *, rejected / n_rows AS reject_rate FROM loads
), based AS (
    SELECT *, avg(reject_rate) OVER (ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
    FROM rated
)
SELECT load_date, n_rows AS "rows", rejected, reject_rate, baseline,
       coalesce(abs(reject_rate - baseline) > 0.05, false) AS flagged
FROM based
"""


# ---------------------------------------------------------------- alerts


def burst_activity_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeledger.operators.alerts import burst_activity_alerts as bursts

    return bursts(Layers(spark, source_dir).fact_transactions())


def high_amount_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeledger.operators.alerts import high_amount_alerts as high

    return high(Layers(spark, source_dir).fact_transactions())
