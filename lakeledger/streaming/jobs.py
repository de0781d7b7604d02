"""Streaming entry points.

Each job takes a SparkSession and the folder the extracts arrive in, runs its
streams with ``availableNow`` (process everything that has arrived, then
stop) and returns the resulting stream table as a batch frame.  The stream
state, checkpoints and tables live in a new folder under the session's shared
checkpoint folder.  Started with ``available_now=False`` the same streams
run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.operators import alerts
from lakeledger.operators.cleaning import clean_comptes
from lakeledger.session import configure
from lakeledger.sources.files import read_source
from lakeledger.sources.lakehouse import fresh_folder, path_exists
from lakeledger.streaming import landing, transactions
from lakeledger.streaming.landing import read_events, read_landed, write_batch

CHANNEL_STREAMS = ("paiements", "virements", "operations_atm", "mobile_banking", "alertes_fraude")


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def land_table(spark: SparkSession, source_dir: str, table: str, root: str, max_files_per_trigger=None) -> DataFrame:
    """Land one table's stream under ``root``; running it again resumes from its checkpoint."""
    q = landing.land_stream(
        spark,
        source_dir,
        table,
        target=f"{root}/bronze/{table}",
        quarantine=f"{root}/quarantine/{table}",
        checkpoint=f"{root}/_checkpoints/land_{table}",
        max_files_per_trigger=max_files_per_trigger,
    )
    _await(q)
    return read_landed(spark, f"{root}/bronze/{table}")


def stream_land_transactions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    configure(spark)
    root = root or fresh_folder(spark, "streams")
    return land_table(spark, source_dir, "mouvements", root)


def stream_land_channel_events(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land the five channel streams, each with its own checkpoint; report landed rows."""
    configure(spark)
    root = root or fresh_folder(spark, "streams")
    queries = [
        landing.land_stream(
            spark, source_dir, t, f"{root}/bronze/{t}", f"{root}/quarantine/{t}", f"{root}/_checkpoints/land_{t}"
        )
        for t in CHANNEL_STREAMS
    ]
    for q in queries:
        _await(q)
    out = None
    for t in CHANNEL_STREAMS:
        row = read_landed(spark, f"{root}/bronze/{t}").agg(F.count(F.lit(1)).alias("nb_lignes")).select(
            F.lit(t).alias("table_name"), "nb_lignes"
        )
        out = row if out is None else out.unionByName(row)
    return out


def run_cleaned_stream(spark: SparkSession, source_dir: str, root: str, max_files_per_trigger=None, then=()) -> str:
    comptes = clean_comptes(read_source(spark, source_dir, "comptes"))
    q = transactions.run_transaction_stream(
        spark, source_dir, comptes, root, f"{root}/_checkpoints/clean_transactions", max_files_per_trigger, then=then
    )
    _await(q)
    return root


def stream_clean_transactions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    configure(spark)
    root = run_cleaned_stream(spark, source_dir, root or fresh_folder(spark, "streams"))
    return transactions.cleaned_transactions(spark, root)


def stream_window_kpis(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    configure(spark)
    root = run_cleaned_stream(spark, source_dir, root or fresh_folder(spark, "streams"))
    return transactions.window_kpis(spark, root)


def stream_sliding_kpis(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    configure(spark)
    root = run_cleaned_stream(spark, source_dir, root or fresh_folder(spark, "streams"))
    return transactions.sliding_kpis(spark, root)


def stream_burst_alerts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    configure(spark)
    root = run_cleaned_stream(spark, source_dir, root or fresh_folder(spark, "streams"))
    return transactions.burst_alerts(spark, root)


def stream_high_amount_alerts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    configure(spark)
    root = run_cleaned_stream(spark, source_dir, root or fresh_folder(spark, "streams"))
    return transactions.amount_alerts(spark, root)


def stream_unseen_value_alerts(
    spark: SparkSession, source_dir: str, root: str | None = None, max_files_per_trigger=None
) -> DataFrame:
    """Alerts for currencies and channels that a client's transactions show for the first time."""
    configure(spark)
    root = root or fresh_folder(spark, "streams")
    run_cleaned_stream(spark, source_dir, root, max_files_per_trigger, [transactions.unseen_values(spark, root)])
    return transactions.value_alerts(spark, root)


# ---------------------------------------------------------------- mobile phone alerts

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("mobile_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("num_telephone", T.StringType()),
        T.StructField("type_alerte", T.StringType()),
        T.StructField("date_alerte", T.TimestampType()),
        T.StructField("statut", T.StringType()),
    ]
)


def stream_unseen_phone_alerts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Suspicious-connection alerts from the mobile stream against the static client profile.

    Repeated operations are whole-row copies sharing ``mobile_id``; the
    stream keeps one per id (state keyed by id) before the stream-static join.
    """
    configure(spark)
    root = root or fresh_folder(spark, "streams")
    clients = read_source(spark, source_dir, "titulaires").select("client_id", "telephone")
    events = read_events(spark, source_dir, "mobile_banking").dropDuplicates(["mobile_id"])
    raised = alerts.unseen_phone_alerts(events, clients)
    target = f"{root}/alerts/connexion_suspecte"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    q = (
        raised.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/_checkpoints/unseen_phone")
        .trigger(availableNow=True)
        .start()
    )
    _await(q)
    if path_exists(spark, target):
        return read_landed(spark, target)
    return spark.createDataFrame([], ALERT_SCHEMA)


# Reference SQL (DuckDB) for the suspicious-connection alerts.
UNSEEN_PHONE_ALERTS_SQL = """
SELECT m.mobile_id, m.client_id, m.num_telephone, 'CONNEXION_SUSPECTE' AS type_alerte,
       m.date_operation AS date_alerte, 'OUVERTE' AS statut
FROM (SELECT DISTINCT * FROM mobile_banking) m
JOIN titulaires t ON m.client_id = t.client_id
WHERE t.telephone IS NOT NULL
  AND regexp_replace(t.telephone, '[^0-9]', '', 'g') <> regexp_replace(m.num_telephone, '[^0-9]', '', 'g')
"""


# Reference SQL (DuckDB) for the channel landing report: every delivered row lands once.
LAND_CHANNEL_EVENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS nb_lignes FROM {t}" for t in CHANNEL_STREAMS
)
