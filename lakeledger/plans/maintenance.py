"""Maintenance jobs on stored tables: cascading deletes, keyed updates, incremental merges, histories.

Each job reads the current version of its tables and stores the next one
beside it (see :mod:`lakeledger.sources.lakehouse`), so a stopped job loses
nothing and is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.operators import history, identity, integrity, models
from lakeledger.operators.cleaning import mouvements_cleaner
from lakeledger.operators.dedup import dedup_by_key
from lakeledger.schemas import SOURCE_TABLES, TITULAIRES
from lakeledger.session import configure
from lakeledger.sources.files import read_source
from lakeledger.sources.lakehouse import Lakehouse, Version, settle

CASCADE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("rows_deleted", T.LongType()),
        T.StructField("rows_after", T.LongType()),
    ]
)


# ---------------------------------------------------------------- cascade delete


def cascade_delete_clients(spark: SparkSession, lake: Lakehouse, layer: str = "bronze") -> DataFrame:
    """Delete inactive clients and everything that depends on them from a stored layer.

    Roots are clients with ``est_actif`` false (NULL is not false).  Every
    pruned table is written back; the report counts rows before and after.
    """
    configure(spark)
    names = [t for t in SOURCE_TABLES if t != "taux_change" and lake.exists(layer, t)]
    tables = {t: lake.read(layer, t) for t in names}
    roots = {"titulaires": tables["titulaires"].filter(F.col("est_actif") == F.lit(False))}
    pruned, _ = integrity.cascade_delete(tables, roots)
    before = {t: tables[t].count() for t in names}
    rows = []
    for t in names:
        lake.write(pruned[t], layer, t)
        after = lake.read(layer, t).count()
        rows.append((t, before[t], before[t] - after, after))
    return spark.createDataFrame(rows, CASCADE_SCHEMA)


def run_cascade_delete_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the source extracts to a new lakehouse, then cascade-delete inactive clients there."""
    lake = Lakehouse.fresh(spark)
    for t in SOURCE_TABLES:
        if t != "taux_change":
            lake.write(read_source(spark, source_dir, t), "bronze", t)
    return cascade_delete_clients(spark, lake)


# Reference SQL (DuckDB) for the cascade's counts.  The source's foreign keys
# form no cycle, so the deleted key sets follow them parent before child.
CASCADE_DELETE_CLIENTS_SQL = """
WITH
del_t AS (SELECT client_id FROM titulaires WHERE est_actif = false),
del_co AS (SELECT compte_id FROM comptes WHERE client_id IN (SELECT client_id FROM del_t)),
del_ca AS (SELECT carte_id FROM cartes WHERE compte_id IN (SELECT compte_id FROM del_co)),
del_mv AS (SELECT transaction_id FROM mouvements WHERE compte_id IN (SELECT compte_id FROM del_co)),
deleted AS (
    SELECT 'titulaires' AS t, count(*) FILTER (WHERE est_actif = false) AS d, count(*) AS b FROM titulaires
    UNION ALL SELECT 'comptes', count(*) FILTER (WHERE client_id IN (SELECT client_id FROM del_t)), count(*)
    FROM comptes
    UNION ALL SELECT 'cartes', count(*) FILTER (WHERE compte_id IN (SELECT compte_id FROM del_co)), count(*) FROM cartes
    UNION ALL SELECT 'mouvements', count(*) FILTER (WHERE compte_id IN (SELECT compte_id FROM del_co)), count(*)
    FROM mouvements
    UNION ALL SELECT 'paiements', count(*) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM del_mv)
                                                   OR carte_id IN (SELECT carte_id FROM del_ca)), count(*)
    FROM paiements
    UNION ALL SELECT 'virements', count(*) FILTER (WHERE compte_source_id IN (SELECT compte_id FROM del_co)
                                                   OR compte_destinataire_id IN (SELECT compte_id FROM del_co)
                                                   OR transaction_id IN (SELECT transaction_id FROM del_mv)), count(*)
    FROM virements
    UNION ALL SELECT 'credits', count(*) FILTER (WHERE client_id IN (SELECT client_id FROM del_t)), count(*) FROM credits
    UNION ALL SELECT 'operations_atm', count(*) FILTER (WHERE carte_id IN (SELECT carte_id FROM del_ca)
                                                        OR transaction_id IN (SELECT transaction_id FROM del_mv)),
           count(*)
    FROM operations_atm
    UNION ALL SELECT 'mobile_banking', count(*) FILTER (WHERE client_id IN (SELECT client_id FROM del_t)
                                                        OR compte_id IN (SELECT compte_id FROM del_co)
                                                        OR transaction_id IN (SELECT transaction_id FROM del_mv)),
           count(*)
    FROM mobile_banking
    UNION ALL SELECT 'beneficiaires', count(*) FILTER (WHERE client_id IN (SELECT client_id FROM del_t)), count(*)
    FROM beneficiaires
    UNION ALL SELECT 'alertes_fraude', count(*) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM del_mv)
                                                        OR client_id IN (SELECT client_id FROM del_t)), count(*)
    FROM alertes_fraude
)
SELECT t AS table_name, b AS rows_before, d AS rows_deleted, b - d AS rows_after FROM deleted
"""


# ---------------------------------------------------------------- clients recorded twice

#: Tables whose rows belong to a client, and the column that counts them.
OWNED = {
    "comptes": "nb_comptes",
    "credits": "nb_credits",
    "mobile_banking": "nb_operations_mobiles",
    "beneficiaires": "nb_beneficiaires",
    "alertes_fraude": "nb_alertes",
}


def merge_duplicate_clients(spark: SparkSession, lake: Lakehouse, layer: str = "bronze") -> DataFrame:
    """Merge stored clients with the same e-mail and move what they own to the one that stays.

    Returns the merged clients with the number of rows that each stands for
    and owns.  The clients are written last: a job that was stopped before
    finds the same clients to merge when it is run again.  Tables are left
    alone if no client is recorded twice.
    """
    configure(spark)
    clients = lake.read(layer, "titulaires")
    merged = settle(identity.merged_clients(clients), "merged-clients")
    renamed = settle(identity.renamed_clients(clients, merged), "renamed-clients")
    if not renamed.isEmpty():
        for table in OWNED:
            lake.write(identity.moved_to_merged(lake.read(layer, table), renamed), layer, table)
        lake.write(merged.select(clients.columns), layer, "titulaires")
    report = merged
    for table, name in OWNED.items():
        owned = lake.read(layer, table).groupBy("client_id").agg(F.count(F.lit(1)).alias(name))
        report = report.join(owned, "client_id", "left")
    return report.select(*merged.columns, *(F.coalesce(n, F.lit(0)).alias(n) for n in OWNED.values()))


def run_merge_duplicate_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the tables of clients to a new lakehouse and merge the clients there."""
    lake = Lakehouse.fresh(spark)
    for table in ("titulaires", *OWNED):
        lake.write(read_source(spark, source_dir, table), "bronze", table)
    return merge_duplicate_clients(spark, lake)


_FIRST_VALUES = ", ".join(f"arg_min({c.name}, client_id) AS {c.name}" for c in TITULAIRES.extract_columns[1:])
_OWNED_COUNTS = ", ".join(
    f"(SELECT count(*) FROM {t} o JOIN named n ON o.client_id = n.client_id WHERE n.reste_id = m.client_id) AS {c}"
    for t, c in OWNED.items()
)
# Reference SQL (DuckDB): clients grouped by e-mail, and what the clients of each group own.
MERGE_DUPLICATE_CLIENTS_SQL = rf"""
WITH keyed AS (SELECT *, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS k FROM titulaires),
named AS (SELECT *, CASE WHEN k IS NULL THEN client_id ELSE min(client_id) OVER (PARTITION BY k) END AS reste_id FROM keyed),
merged AS (SELECT reste_id AS client_id, {_FIRST_VALUES}, count(*) AS nb_fiches FROM named GROUP BY reste_id)
SELECT m.*, {_OWNED_COUNTS} FROM merged m
"""


# ---------------------------------------------------------------- keyed updates


def update_stored(
    spark: SparkSession, lake: Lakehouse, layer: str, table: str, changes: DataFrame, key: str, at
) -> DataFrame:
    """Apply a change batch to a stored table by key."""
    configure(spark)
    lake.write(integrity.apply_updates(lake.read(layer, table), changes, key, at), layer, table)
    return lake.read(layer, table)


# ---------------------------------------------------------------- incremental transactions


def stage_arrivals(lake: Lakehouse, layer: str, table: str, arriving: DataFrame) -> tuple[Version, list[str]] | None:
    """Stage the merge of arriving cleaned transactions into a table that is stored by month.

    One row per reference stays among stored and arriving rows, that with the
    lowest ``transaction_id``, so an arriving row may displace a stored one.
    Returns the staged version and the months in which rows are added or
    removed, or None if there are none.  Of the other months only references
    and ids are read.
    """
    month = F.date_format("date_transaction", "yyyy-MM")
    arriving = settle(dedup_by_key(arriving, ["reference"], ["transaction_id"]), "arrivals")
    if not lake.exists(layer, table):
        staged = lake.stage_parts(arriving, layer, table, month)
        return staged, sorted(staged.folders)

    def keys(rows: DataFrame, arrives: bool) -> DataFrame:
        return rows.select("reference", "transaction_id", month.alias("month"), F.lit(arrives).alias("arrives"))

    asked = arriving.select(F.col("reference").alias("asked"))
    rivals = keys(lake.read(layer, table), False).join(asked, F.col("reference").eqNullSafe(F.col("asked")), "left_semi")
    order = Window.partitionBy("reference").orderBy("transaction_id", "arrives")
    wins = F.row_number().over(order) == 1
    # Arriving rows that win are added, stored ones that lose are removed.
    changes = keys(arriving, True).unionByName(rivals).withColumn("wins", wins).filter(F.col("wins") == F.col("arrives"))
    changes = settle(changes, "changes")
    months = sorted(r["month"] for r in changes.select("month").distinct().collect())
    if not months:
        return None
    removed, added = (changes.filter(F.col("arrives") == a).select("transaction_id") for a in (False, True))
    kept = lake.read(layer, table, months).join(removed, "transaction_id", "left_anti")
    rows = kept.unionByName(arriving.join(added, "transaction_id", "left_semi")).select(arriving.columns)
    return lake.stage_parts(rows, layer, table, month, months), months


def merge_into_silver(spark: SparkSession, lake: Lakehouse, arriving: DataFrame, table: str = "mouvements") -> DataFrame:
    """Clean arriving transactions and merge them into ``silver.<table>``, rewriting only the months they touch."""
    configure(spark)
    merged = stage_arrivals(lake, "silver", table, mouvements_cleaner().clean(arriving))
    if merged:
        lake.publish(merged[0])
    return lake.read("silver", table)


def refresh_transaction_facts(spark: SparkSession, lake: Lakehouse, arriving: DataFrame, comptes: DataFrame) -> list[str]:
    """Bring the gold transaction fact and monthly revenue up to date with arriving source transactions.

    ``comptes`` are the cleaned accounts.  Returns the months (``2025-06``)
    that were written; a delivery that was merged before writes nothing.
    """
    configure(spark)
    merged = stage_arrivals(lake, "gold", "fact_transactions", models.fact_transactions(mouvements_cleaner().clean(arriving), comptes))
    if not merged:
        return []
    staged, months = merged
    revenue = models.kpi_revenus_mensuels(lake.read_version(staged, months))
    if lake.exists("gold", "kpi_revenus_mensuels"):
        others = lake.read("gold", "kpi_revenus_mensuels").filter(~F.date_format("mois", "yyyy-MM").isin(months))
        revenue = models.newest_first(others.unionByName(revenue))
    # The fact comes last: after a stop before it, the next run finds the same months to do.
    lake.write(revenue, "gold", "kpi_revenus_mensuels")
    lake.publish(staged)
    return months


# ---------------------------------------------------------------- histories


def record_load(spark: SparkSession, lake: Lakehouse, layer: str, table: str, load: DataFrame, key: str, at: dt.datetime) -> bool:
    """Extend a table's history by a full load, and say whether it changed anything.

    The stored table has the load's columns and the period ``valide_du`` to
    ``valide_au`` in which the row was so; see :func:`history.next_versions`.
    Current versions form one part, and those that ended with a load another,
    so ended versions are never written again.  Recording the latest load
    again changes nothing; another load for its time, or an older one, is an
    error.
    """
    configure(spark)
    name = f"{at.astimezone(dt.timezone.utc):%Y%m%dT%H%M%S}"
    part = F.when(F.col("valide_au").isNull(), "current").otherwise(name)
    if not lake.exists(layer, table):
        lake.publish(lake.stage_parts(history.first_versions(load, at), layer, table, part))
        return True
    current = lake.read(layer, table, ["current"])
    seen = Observation()
    latest = F.max(F.when(~F.col("changed"), F.unix_micros("valide_du"))).alias("latest")
    versions = history.next_versions(current, load, key, at).observe(seen, F.count_if("changed").alias("n"), latest)
    staged = lake.stage_parts(versions.drop("changed"), layer, table, part, ["current", name])
    if not seen.get["n"]:
        return False
    ended = [p for p in lake.current(layer, table).folders if p != "current"]
    if name <= max(ended, default="") or (seen.get["latest"] or 0) >= at.timestamp() * 1_000_000:
        raise ValueError(f"{layer}.{table} holds a load of {at} or later already")
    lake.publish(staged)
    return True
