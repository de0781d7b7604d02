"""Analytical reports over the cleaned and gold tables.

Design rules followed throughout:

* aggregate before joining, so a join sees one row per key;
* windows run over aggregates, or over (key, time bucket) partitions, never
  over all rows of one account: the busiest account holds a large share of
  the transactions;
* top-k uses ``row_number() <= k``, which Spark trims per map task
  (``WindowGroupLimit``) before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.columns import hours_between, month_start, normalise_spaces, utc_date
from lakeledger.operators.graph import join_hot
from lakeledger.operators.ranking import global_rank_desc


def _count() -> Column:
    return F.count(F.lit(1))


def _sum0(c: str | Column, dtype: str = "decimal(25,2)") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast(dtype)


# ---------------------------------------------------------------- rankings


def top_clients_monthly(fact: DataFrame, k: int = 10) -> DataFrame:
    """Each month's ``k`` clients with the largest transaction volume."""
    per_client = (
        fact.filter(F.col("client_id").isNotNull())
        .groupBy(month_start("date_transaction").alias("mois"), "client_id")
        .agg(F.sum("montant").alias("montant_total"))
    )
    w = Window.partitionBy("mois").orderBy(F.col("montant_total").desc(), F.col("client_id").asc())
    ranked = per_client.withColumn("rang", F.row_number().over(w)).filter(F.col("rang") <= k)
    return ranked.select("mois", F.col("rang").cast("int"), "client_id", "montant_total")


def merchant_key(name: str | Column) -> Column:
    """Merchant name with case and blanks removed from the comparison."""
    return F.lower(normalise_spaces(name))


def merchant_ranking(fact_paiements: DataFrame) -> DataFrame:
    """Merchants by completed card-payment volume; ties share a rank."""
    per_merchant = (
        fact_paiements.filter(F.col("statut") == "COMPLETEE")
        .groupBy(merchant_key("beneficiaire").alias("marchand"))
        .agg(
            _count().alias("nb_paiements"),
            F.sum("montant").alias("montant_total"),
            F.count_distinct("carte_id").alias("nb_cartes"),
        )
    )
    return global_rank_desc(per_merchant, "montant_total", "rang")


# ---------------------------------------------------------------- durations


def transfer_latency_stats(virements: DataFrame) -> DataFrame:
    delay = hours_between("date_execution", "date_virement")
    return (
        virements.filter(F.col("date_execution").isNotNull())
        .groupBy(month_start("date_virement").alias("mois"), "est_international")
        .agg(
            _count().alias("nb_virements"),
            F.avg(delay).alias("delai_moyen_heures"),
            F.max(delay).alias("delai_max_heures"),
        )
    )


def alert_resolution_times(alertes: DataFrame) -> DataFrame:
    hours = hours_between("date_resolution", "date_alerte")
    return (
        alertes.filter(F.col("statut").isin("RESOLUE", "IGNOREE") & F.col("date_resolution").isNotNull())
        .groupBy("type_alerte", "niveau_risque", "statut")
        .agg(
            _count().alias("nb_alertes"),
            F.avg(hours).alias("heures_moyennes"),
            F.max(hours).alias("heures_max"),
        )
    )


def late_arrival_report(mouvements: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per arrival day: rows, rows later than ``late_hours`` and the largest lateness."""
    lateness = hours_between("date_creation", "date_transaction")
    late_micros = int(late_hours * 3_600_000_000)
    late = (F.unix_micros("date_creation") - F.unix_micros("date_transaction")) > F.lit(late_micros)
    return (
        mouvements.filter(F.col("date_transaction").isNotNull() & F.col("date_creation").isNotNull())
        .groupBy(utc_date("date_creation").alias("arrival_date"))
        .agg(
            _count().alias("nb_lignes"),
            F.count_if(late).alias("nb_late"),
            F.max(lateness).alias("max_retard_heures"),
        )
    )


# ---------------------------------------------------------------- reconciliation


def alert_transaction_reconciliation(alertes: DataFrame, mouvements: DataFrame) -> DataFrame:
    """Alerts against the transactions' own suspicion flag, both ways.

    Transactions are reduced to one flag per id (repeats are whole-row
    copies) and alerts to one count per transaction id before the full join,
    so both sides hold one row per key.
    """
    flags = (
        mouvements.groupBy("transaction_id")
        .agg(F.max(F.col("est_suspecte").cast("int")).alias("susp"))
        .withColumn("known", F.lit(True))
    )
    per_tx = alertes.groupBy("transaction_id").agg(_count().alias("n_alertes"))
    j = per_tx.join(flags, "transaction_id", "full")
    n = F.coalesce(F.col("n_alertes"), F.lit(0))
    known = F.coalesce(F.col("known"), F.lit(False)) & F.col("transaction_id").isNotNull()
    susp = F.coalesce(F.col("susp"), F.lit(0)) == 1
    row = j.agg(
        F.sum(F.when(~known, n).otherwise(0)).alias("alerte_sans_transaction"),
        F.sum(F.when(known & susp, n).otherwise(0)).alias("alerte_transaction_suspecte"),
        F.sum(F.when(known & ~susp, n).otherwise(0)).alias("alerte_transaction_non_suspecte"),
        F.count_if(known & susp & (n == 0)).alias("suspecte_sans_alerte"),
    )
    names = [
        "alerte_sans_transaction",
        "alerte_transaction_suspecte",
        "alerte_transaction_non_suspecte",
        "suspecte_sans_alerte",
    ]
    stack = "stack(4, " + ", ".join(f"'{c}', cast({c} as bigint)" for c in names) + ") as (categorie, nb)"
    return row.select(F.expr(stack))


# ---------------------------------------------------------------- channels


def atm_terminal_activity(atm: DataFrame) -> DataFrame:
    t = F.col("type_operation")
    return atm.groupBy("code_atm", month_start("date_operation").alias("mois")).agg(
        _count().alias("nb_operations"),
        F.count_if(t == "RETRAIT").alias("nb_retraits"),
        F.count_if(t == "DEPOT").alias("nb_depots"),
        F.count_if(t == "CONSULTATION").alias("nb_consultations"),
        _sum0(F.when(t == "RETRAIT", F.col("montant"))).alias("montant_retraits"),
    )


def mobile_usage_summary(mobile: DataFrame) -> DataFrame:
    return mobile.groupBy(month_start("date_operation").alias("mois"), "type_operation", "statut").agg(
        _count().alias("nb_operations"),
        F.count_distinct("client_id").alias("nb_clients"),
        F.sum("montant").cast("decimal(25,2)").alias("montant_total"),
    )


# ---------------------------------------------------------------- accounts


def amount_outliers(fact: DataFrame, min_rows: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Transactions more than ``sigmas`` population standard deviations from their account's mean.

    Account statistics come from a map-side-combined aggregate.  The join back
    to the rows shuffles on its own key, so adaptive execution may split an
    account that dominates.
    """
    rows = fact.filter(F.col("compte_id").isNotNull()).select("transaction_id", "compte_id", "montant")
    amount = F.col("montant").cast("double")
    stats = (
        rows.groupBy("compte_id")
        .agg(_count().alias("n"), F.avg(amount).alias("moyenne"), F.stddev_pop(amount).alias("ecart_type"))
        .filter((F.col("n") >= min_rows) & (F.col("ecart_type") > 0))
        .drop("n")
    )
    j = join_hot(rows, stats, "compte_id")
    z = (amount - F.col("moyenne")) / F.col("ecart_type")
    return j.filter(F.abs(amount - F.col("moyenne")) > F.lit(sigmas) * F.col("ecart_type")).select(
        "transaction_id", "compte_id", "montant", "moyenne", "ecart_type", z.alias("z")
    )


def transfer_counterparties(virements: DataFrame) -> DataFrame:
    """Completed transfer flows out and in per account, and the net position."""
    done = virements.filter(F.col("statut") == "COMPLETEE")
    out = (
        done.filter(F.col("compte_source_id").isNotNull())
        .groupBy(F.col("compte_source_id").alias("compte_id"))
        .agg(_count().alias("nb_sortants"), F.sum("montant").alias("montant_sortant"))
    )
    inc = (
        done.filter(F.col("compte_destinataire_id").isNotNull())
        .groupBy(F.col("compte_destinataire_id").alias("compte_id"))
        .agg(_count().alias("nb_entrants"), F.sum("montant").alias("montant_entrant"))
    )
    j = out.join(inc, "compte_id", "full")
    sortant = F.coalesce(F.col("montant_sortant"), F.lit(0)).cast("decimal(25,2)")
    entrant = F.coalesce(F.col("montant_entrant"), F.lit(0)).cast("decimal(25,2)")
    return j.select(
        "compte_id",
        F.coalesce("nb_sortants", F.lit(0)).cast("bigint").alias("nb_sortants"),
        sortant.alias("montant_sortant"),
        F.coalesce("nb_entrants", F.lit(0)).cast("bigint").alias("nb_entrants"),
        entrant.alias("montant_entrant"),
        (entrant - sortant).cast("decimal(26,2)").alias("solde_net"),
    )


def overdraft_breaches(comptes: DataFrame) -> DataFrame:
    breach = F.col("solde") < -F.col("decouvert_autorise")
    return comptes.filter(breach).select(
        "compte_id",
        "client_id",
        "solde",
        "decouvert_autorise",
        (-F.col("decouvert_autorise") - F.col("solde")).cast("decimal(16,2)").alias("depassement"),
    )


def dormant_accounts(dim_comptes: DataFrame, mouvements: DataFrame, as_of=dt.datetime(2025, 9, 1), days: int = 180) -> DataFrame:
    """Active accounts whose latest transaction is older than ``days`` before ``as_of``."""
    latest = (
        mouvements.filter(F.col("date_transaction").isNotNull() & F.col("compte_id").isNotNull())
        .groupBy("compte_id")
        .agg(F.max("date_transaction").alias("derniere_operation"))
    )
    limit = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {days} DAYS")
    active = dim_comptes.filter(F.col("est_actif")).select("compte_id", "client_id")
    j = active.join(latest, "compte_id", "left")
    return j.filter(F.col("derniere_operation").isNull() | (F.col("derniere_operation") < limit)).select(
        "compte_id", "client_id", "derniere_operation"
    )


def client_identity_duplicates(titulaires: DataFrame) -> DataFrame:
    """Clients sharing an e-mail once case and surrounding blanks are ignored."""
    norm = F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))
    ids = (
        titulaires.select(norm.alias("email_norm"), "client_id")
        .filter(F.col("email_norm").isNotNull() & (F.col("email_norm") != ""))
        .distinct()
    )
    grouped = ids.groupBy("email_norm").agg(
        F.sort_array(F.collect_list("client_id")).alias("client_ids"), _count().alias("nb_clients")
    )
    return grouped.filter(F.col("nb_clients") >= 2)


def card_limit_breaches(paiements: DataFrame, atm: DataFrame, cartes: DataFrame) -> DataFrame:
    """Card-days whose completed spending exceeds the card's daily limit."""
    pay = (
        paiements.filter((F.col("statut") == "COMPLETEE") & F.col("carte_id").isNotNull())
        .select("carte_id", utc_date("date_paiement").alias("jour"), "montant")
    )
    cash = (
        atm.filter(
            (F.col("statut") == "COMPLETEE") & F.col("carte_id").isNotNull() & (F.col("type_operation") == "RETRAIT")
        ).select("carte_id", utc_date("date_operation").alias("jour"), "montant")
    )
    spend = (
        pay.unionByName(cash)
        .filter(F.col("montant").isNotNull())
        .groupBy("carte_id", "jour")
        .agg(F.sum("montant").cast("decimal(25,2)").alias("montant_jour"))
    )
    limits = cartes.filter(F.col("limite_quotidienne").isNotNull()).select("carte_id", "limite_quotidienne")
    return (
        spend.join(limits, "carte_id")
        .filter(F.col("montant_jour") > F.col("limite_quotidienne"))
        .select("carte_id", "jour", "montant_jour", "limite_quotidienne")
    )


def client_360(
    dim_clients: DataFrame,
    dim_comptes: DataFrame,
    cartes: DataFrame,
    fact: DataFrame,
    credits: DataFrame,
    alertes: DataFrame,
) -> DataFrame:
    """One profile row per client; every side is aggregated to one row per client first."""
    accounts = dim_comptes.select("compte_id", "client_id")
    acc = dim_comptes.groupBy("client_id").agg(_count().alias("nb_comptes"), F.sum("solde").alias("solde_total"))
    cards_per_account = cartes.filter(F.col("compte_id").isNotNull()).groupBy("compte_id").agg(_count().alias("n"))
    cards = cards_per_account.join(accounts, "compte_id").groupBy("client_id").agg(F.sum("n").alias("nb_cartes"))
    tx = fact.filter(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        _count().alias("nb_transactions"), F.sum("montant").alias("montant_transactions")
    )
    loans = credits.groupBy("client_id").agg(_count().alias("nb_credits"), F.sum("solde_restant").alias("encours_credits"))
    alerts = alertes.groupBy("client_id").agg(_count().alias("nb_alertes"))
    j = dim_clients.select("client_id")
    for side in (acc, cards, tx, loans, alerts):
        j = j.join(side, "client_id", "left")

    def cnt(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    def amt(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("decimal(25,2)").alias(c)

    return j.select(
        "client_id",
        cnt("nb_comptes"),
        amt("solde_total"),
        cnt("nb_cartes"),
        cnt("nb_transactions"),
        amt("montant_transactions"),
        cnt("nb_credits"),
        amt("encours_credits"),
        cnt("nb_alertes"),
    )


# ---------------------------------------------------------------- sketches


def approx_daily_active_accounts(mouvements: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HLL sketch estimate of distinct accounts per day; mergeable partial sketches.

    The sketch keeps a list of hash coupons while a day is small, so small
    counts come out exact, and switches to 2^14 registers (about 0.8 % relative
    standard error) for large days.  Partial sketches merge map-side, so only
    one fixed-size sketch per day and task is shuffled.
    """
    return (
        mouvements.filter(F.col("compte_id").isNotNull() & F.col("date_transaction").isNotNull())
        .groupBy(utc_date("date_transaction").alias("jour"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("compte_id", lg_config_k)).cast("double").alias("nb_comptes_estime"))
    )


def amount_quantiles_by_channel(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of amounts per channel (Greenwald-Khanna sketches)."""
    q = F.percentile_approx("montant", [0.5, 0.95, 0.99], accuracy)
    return (
        fact.groupBy("canal")
        .agg(_count().alias("nb_transactions"), q.alias("__q"))
        .select(
            "canal",
            "nb_transactions",
            F.col("__q")[0].cast("decimal(15,2)").alias("p50"),
            F.col("__q")[1].cast("decimal(15,2)").alias("p95"),
            F.col("__q")[2].cast("decimal(15,2)").alias("p99"),
        )
    )
