"""Dashboard indicators over the gold star schema.

Each is a grouped aggregate (partial aggregation happens map-side) or a
window over an already aggregated frame, so no raw-row group is gathered in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.columns import month_start


def _count():
    return F.count(F.lit(1))


def client_summary(dim_clients: DataFrame) -> DataFrame:
    """Total, active and premium clients; NULL flags count in the total only."""
    return dim_clients.agg(
        _count().alias("nb_clients"),
        F.count_if(F.col("est_actif")).alias("nb_actifs"),
        F.count_if(F.col("est_premium")).alias("nb_premium"),
    )


def account_mix(dim_comptes: DataFrame) -> DataFrame:
    """Accounts and total balance per type and currency, values grouped as stored."""
    return dim_comptes.groupBy("type_compte", "devise").agg(
        _count().alias("nb_comptes"), F.sum("solde").alias("solde_total")
    )


def transaction_trend(fact: DataFrame) -> DataFrame:
    """Monthly count and amount per currency with the previous calendar month's figures."""
    monthly = fact.groupBy(month_start("date_transaction").alias("mois"), "devise").agg(
        _count().alias("nb_transactions"), F.sum("montant").alias("montant_total")
    )
    # The window runs over one row per (month, currency), never over raw rows.
    w = Window.partitionBy("devise").orderBy("mois")
    out = (
        monthly.withColumn("__prev_mois", F.lag("mois").over(w))
        .withColumn("__prev_nb", F.lag("nb_transactions").over(w))
        .withColumn("__prev_amt", F.lag("montant_total").over(w))
    )
    is_prev = F.col("__prev_mois") == F.add_months(F.col("mois"), -1).cast("timestamp")
    return out.select(
        "mois",
        "devise",
        "nb_transactions",
        "montant_total",
        F.when(is_prev, F.col("__prev_nb")).alias("nb_precedent"),
        F.when(is_prev, F.col("__prev_amt")).alias("montant_precedent"),
        F.when(is_prev, F.col("montant_total") - F.col("__prev_amt")).alias("variation_montant"),
    )


def payment_summary(fact_paiements: DataFrame) -> DataFrame:
    return fact_paiements.groupBy(
        month_start("date_paiement").alias("mois"), "type_paiement", "statut", "devise"
    ).agg(_count().alias("nb_paiements"), F.sum("montant").alias("montant_total"))


def transfer_summary(fact_virements: DataFrame) -> DataFrame:
    return fact_virements.groupBy(
        month_start("date_virement").alias("mois"), "statut", "devise", "est_international"
    ).agg(
        _count().alias("nb_virements"),
        F.sum("montant").alias("montant_total"),
        F.sum("frais").alias("frais_total"),
    )


def star_query(fact: DataFrame, dim_clients: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Transaction measures by calendar quarter, client city and premium flag.

    The fact is first reduced to one row per (date_key, client_id), so the
    joins see an aggregate, not raw rows.  Both dimensions have one row per
    key, so every fact row counts once.
    """
    per_day_client = fact.groupBy("date_key", "client_id").agg(
        _count().alias("n"), F.sum("montant").alias("m")
    )
    dates = dim_dates.select("date_key", "annee", "trimestre")
    clients = dim_clients.select("client_id", "ville", "est_premium")
    joined = per_day_client.join(dates, "date_key", "left").join(clients, "client_id", "left")
    return joined.groupBy("annee", "trimestre", "ville", "est_premium").agg(
        F.sum("n").alias("nb_transactions"),
        F.sum("m").cast("decimal(25,2)").alias("montant_total"),
    )


# ---------------------------------------------------------------- reports by period

#: Calendar periods of a report: the name by which Spark truncates dates, and their months; a day has none.
GRAINS = {"jour": ("day", 0), "mois": ("month", 1), "trimestre": ("quarter", 3), "annee": ("year", 12)}


def _period_before(grain: str) -> Column:
    months = GRAINS[grain][1]
    return F.add_months("periode", -months) if months else F.date_sub("periode", 1)


def star_report(
    fact: DataFrame, dim_comptes: DataFrame, dim_clients: DataFrame, grains: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Transactions per calendar period and combination of attributes, with the total of the period before.

    An attribute is a column of the fact, or else of the transaction's account
    or client.  The fact is first reduced to a row per day, account and
    client, and then to one per day and combination; only those rows are
    counted once for each grain.
    """
    own = [a for a in attributes if a in fact.columns]
    dimensions = []
    for key, dimension in (("compte_id", dim_comptes), ("client_id", dim_clients)):
        found = [a for a in attributes if a in dimension.columns and a not in own and not any(a in d[1] for d in dimensions)]
        if found:
            dimensions.append((key, found, dimension))
    unknown = {*attributes} - {*own}.union(*(d[1] for d in dimensions))
    if unknown or {*grains} - {*GRAINS}:
        raise ValueError(f"no such attributes or grains: {sorted(unknown | ({*grains} - {*GRAINS}))}")
    keys = [key for key, _, _ in dimensions if key not in own]
    rows = fact.groupBy("date_key", *own, *keys).agg(_count().alias("n"), F.sum("montant").alias("m"))
    for key, found, dimension in dimensions:
        rows = rows.join(dimension.select(F.col(key).alias("__key"), *found), F.col(key) == F.col("__key"), "left").drop("__key")
    days = rows.groupBy("date_key", *attributes).agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    periods = F.array(
        *(F.struct(F.lit(g).alias("grain"), F.date_trunc(GRAINS[g][0], "date_key").cast("date").alias("periode")) for g in grains)
    )
    totals = (
        days.select("n", "m", *attributes, F.inline(periods))
        .groupBy("grain", "periode", *attributes)
        .agg(F.sum("n").alias("nb_transactions"), F.sum("m").cast("decimal(25,2)").alias("montant_total"))
    )
    # One combination's periods: at most a row a day.
    earlier = Window.partitionBy("grain", *attributes).orderBy("periode")
    due = F.coalesce(*(F.when(F.col("grain") == g, _period_before(g)) for g in grains))
    before = F.when(F.lag("periode").over(earlier) == due, F.lag("montant_total").over(earlier))
    return totals.withColumn("montant_precedent", before).select(
        "grain", "periode", *attributes, "nb_transactions", "montant_total", "montant_precedent"
    )


def cohort_retention(dim_clients: DataFrame, fact: DataFrame) -> DataFrame:
    """Of the clients registered in a month, how many make transactions in that month and each later one."""
    clients = dim_clients.filter(F.col("date_inscription").isNotNull()).select(
        "client_id", month_start("date_inscription").alias("cohorte")
    )
    active = fact.select("client_id", month_start("date_transaction").alias("mois")).distinct()

    def month_number(c: str) -> Column:
        return F.year(c) * 12 + F.month(c)

    elapsed = (month_number("mois") - month_number("cohorte")).alias("mois_ecoules")
    actives = active.join(clients, "client_id").select("cohorte", elapsed).filter("mois_ecoules >= 0")
    actives = actives.groupBy("cohorte", "mois_ecoules").agg(_count().alias("nb_actifs"))
    sizes = clients.groupBy("cohorte").agg(_count().alias("nb_clients"))
    return actives.join(sizes, "cohorte").select(
        "cohorte", "mois_ecoules", "nb_clients", "nb_actifs", (F.col("nb_actifs") / F.col("nb_clients")).alias("taux_retention")
    )
