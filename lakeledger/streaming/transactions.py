"""The cleaned transaction stream and the indicators and alerts fed by it.

One ``foreachBatch`` processor does, per micro-batch:

1. the silver filters on the arriving rows;
2. one row per reference over the whole stream: inside the batch the lowest
   ``transaction_id`` wins, and references already landed by earlier batches
   are removed with an anti-join against the landed table;
3. the account owner from the static cleaned accounts (stream-static join);
4. the batch's rows are appended to the silver stream table, and its partial
   window aggregates to the gold stream tables;
5. further steps, such as alerts that need what earlier batches showed, get
   the same rows under the same batch number.

Window indicators are stored as per-batch partial aggregates and summed when
read, so a late row always counts in its window, no watermark ever drops it,
and a replayed batch overwrites its own partials.  Every write goes to a
``batch_id=<n>`` folder, which makes each batch idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators import models
from lakeledger.operators.alerts import (
    burst_windows,
    earliest_values,
    first_values,
    high_amount_alerts,
    unseen_value_alerts,
)
from lakeledger.operators.cleaning import Require, mouvements_cleaner
from lakeledger.operators.dedup import dedup_by_key
from lakeledger.plans import gold as gold_sql
from lakeledger.session import configure
from lakeledger.sources.lakehouse import path_exists
from lakeledger.streaming.landing import BATCH_COL, read_events, read_landed, write_batch
from lakeledger.streaming.state import BatchState

SILVER = "silver_mouvements"
HOURLY = "kpi_hourly"
SLIDING = "kpi_sliding"
BURSTS = "burst_partials"
ALERTS = "alertes_montant"
NEW_VALUES = "alertes_valeur"

Step = Callable[[DataFrame, int], None]


def stream_filters() -> list:
    return [s for s in mouvements_cleaner().steps if isinstance(s, Require)]


def _filtered(batch: DataFrame) -> DataFrame:
    for step in stream_filters():
        batch = batch.filter(step.predicate())
    return batch


def hourly_partials(rows: DataFrame, size: str = "1 hour", slide: str | None = None, by=()) -> DataFrame:
    w = F.window("date_transaction", size, slide) if slide else F.window("date_transaction", size)
    return rows.groupBy(w.alias("w"), *by).agg(
        F.count(F.lit(1)).alias("nb_transactions"), F.sum("montant").alias("montant_total")
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *by, "nb_transactions", "montant_total"
    )


def unseen_values(spark: SparkSession, root: str) -> Step:
    """A step that stores an alert for each value that is new for its client."""
    profiles = BatchState(spark, f"{root}/_state/valeurs", earliest_values)

    def process(cleaned: DataFrame, batch_id: int) -> None:
        firsts = first_values(cleaned).persist()
        write_batch(unseen_value_alerts(firsts, profiles.before(batch_id)), f"{root}/{NEW_VALUES}", batch_id)
        profiles.add(firsts, batch_id)
        firsts.unpersist()

    return process


def transaction_batch(root: str, comptes: DataFrame, then: Sequence[Step] = ()) -> Step:
    """The per-batch processor writing under ``root``, and further steps on the cleaned rows."""
    owners = comptes.select("compte_id", "client_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = dedup_by_key(_filtered(batch), ["reference"], ["transaction_id"])
        silver_path = f"{root}/{SILVER}"
        if path_exists(spark, silver_path):
            earlier = spark.read.parquet(silver_path).filter(F.col(BATCH_COL) < batch_id).select("reference")
            fresh = fresh.join(earlier, fresh["reference"].eqNullSafe(earlier["reference"]), "left_anti")
        cleaned = models.fact_transactions(fresh, owners).persist()
        write_batch(cleaned, silver_path, batch_id)
        write_batch(hourly_partials(cleaned), f"{root}/{HOURLY}", batch_id)
        write_batch(hourly_partials(cleaned, "1 hour", "15 minutes", by=("canal",)), f"{root}/{SLIDING}", batch_id)
        write_batch(burst_windows(cleaned), f"{root}/{BURSTS}", batch_id)
        write_batch(high_amount_alerts(cleaned), f"{root}/{ALERTS}", batch_id)
        for step in then:
            step(cleaned, batch_id)
        cleaned.unpersist()

    return process


def run_transaction_stream(
    spark: SparkSession,
    source_dir: str,
    comptes: DataFrame,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    then: Sequence[Step] = (),
):
    """Start the cleaned-transaction stream; returns the streaming query."""
    configure(spark)
    events = read_events(spark, source_dir, "mouvements", max_files_per_trigger)
    writer = events.writeStream.foreachBatch(transaction_batch(root, comptes, then))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName("clean_transactions").start()


# ---------------------------------------------------------------- reading the stream tables


def cleaned_transactions(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, f"{root}/{SILVER}")


def window_kpis(spark: SparkSession, root: str) -> DataFrame:
    parts = read_landed(spark, f"{root}/{HOURLY}")
    return parts.groupBy("window_start", "window_end").agg(
        F.sum("nb_transactions").alias("nb_transactions"), F.sum("montant_total").cast("decimal(25,2)").alias("montant_total")
    )


def sliding_kpis(spark: SparkSession, root: str) -> DataFrame:
    parts = read_landed(spark, f"{root}/{SLIDING}")
    return parts.groupBy("window_start", "window_end", "canal").agg(
        F.sum("nb_transactions").alias("nb_transactions"), F.sum("montant_total").cast("decimal(25,2)").alias("montant_total")
    )


def burst_alerts(spark: SparkSession, root: str, minimum: int = 5) -> DataFrame:
    parts = read_landed(spark, f"{root}/{BURSTS}")
    total = parts.groupBy("compte_id", "window_start", "window_end").agg(
        F.sum("nb_transactions").alias("nb_transactions"), F.sum("montant_total").cast("decimal(25,2)").alias("montant_total")
    )
    return total.filter(F.col("nb_transactions") >= minimum)


def amount_alerts(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, f"{root}/{ALERTS}")


def value_alerts(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, f"{root}/{NEW_VALUES}")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The final stream tables equal these batch statements over the same rows.

CLEAN_TRANSACTIONS_SQL = gold_sql.FACT_TRANSACTIONS_SQL

WINDOW_KPIS_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', date_transaction))) AS window_start,
       timezone('UTC', date_trunc('hour', timezone('UTC', date_transaction)) + INTERVAL 1 HOUR) AS window_end,
       count(*) AS nb_transactions, CAST(sum(montant) AS DECIMAL(25, 2)) AS montant_total
FROM ({gold_sql.FACT_TRANSACTIONS_SQL})
GROUP BY 1, 2
"""

SLIDING_KPIS_SQL = f"""
WITH starts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', date_transaction)) - k * INTERVAL 15 MINUTE AS s,
           canal, montant
    FROM ({gold_sql.FACT_TRANSACTIONS_SQL}), range(0, 4) AS r(k)
)
SELECT timezone('UTC', s) AS window_start, timezone('UTC', s + INTERVAL 1 HOUR) AS window_end, canal,
       count(*) AS nb_transactions, CAST(sum(montant) AS DECIMAL(25, 2)) AS montant_total
FROM starts GROUP BY 1, 2, 3
"""

HIGH_AMOUNT_ALERTS_SQL = f"""
SELECT transaction_id, compte_id, client_id, 'MONTANT_ELEVE' AS type_alerte,
       CASE WHEN montant >= 490000 THEN 'CRITIQUE' WHEN montant >= 450000 THEN 'ELEVE'
            WHEN montant >= 400000 THEN 'MOYEN' ELSE 'FAIBLE' END AS niveau_risque,
       montant, date_transaction AS date_alerte, 'OUVERTE' AS statut
FROM ({gold_sql.FACT_TRANSACTIONS_SQL})
WHERE montant >= 300000
"""

BURST_ACTIVITY_ALERTS_SQL = f"""
SELECT compte_id,
       timezone('UTC', time_bucket(INTERVAL 10 MINUTE, timezone('UTC', date_transaction))) AS window_start,
       timezone('UTC', time_bucket(INTERVAL 10 MINUTE, timezone('UTC', date_transaction)) + INTERVAL 10 MINUTE)
           AS window_end,
       count(*) AS nb_transactions, CAST(sum(montant) AS DECIMAL(25, 2)) AS montant_total
FROM ({gold_sql.FACT_TRANSACTIONS_SQL})
WHERE compte_id IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) >= 5
"""

UNSEEN_VALUE_ALERTS_SQL = f"""
WITH fact AS ({gold_sql.FACT_TRANSACTIONS_SQL}),
shown AS (
    SELECT transaction_id, client_id, date_transaction, 'devise' AS attribut, devise AS valeur,
           'PAYS_ANORMAL' AS type_alerte FROM fact
    UNION ALL SELECT transaction_id, client_id, date_transaction, 'canal', canal, 'CONNEXION_SUSPECTE' FROM fact
),
placed AS (
    SELECT *, min(transaction_id) OVER (PARTITION BY client_id, attribut) AS start,
           min(transaction_id) OVER (PARTITION BY client_id, attribut, upper(trim(valeur))) AS first
    FROM shown WHERE client_id IS NOT NULL AND valeur IS NOT NULL
)
SELECT transaction_id, attribut, client_id, valeur, type_alerte, date_transaction AS date_alerte, 'OUVERTE' AS statut
FROM placed WHERE transaction_id = first AND first > start
"""
