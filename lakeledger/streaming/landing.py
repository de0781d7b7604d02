"""Landing event streams in bronze, exactly once.

A stream reads arriving Parquet files with the table's declared schema (no
inference).  Each micro-batch is written by ``foreachBatch`` into its own
folder ``<table>/batch_id=<n>``, replacing that folder.  Spark replays an
unfinished batch with the same id after a restart from the checkpoint, so a
replay overwrites its own partial output: nothing is lost and nothing lands
twice.  Rows that break the declared NOT NULL columns go to a quarantine
table instead of bronze.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.schemas import spec
from lakeledger.session import configure
from lakeledger.sources.files import source_path
from lakeledger.sources.lakehouse import is_folder

BATCH_COL = "batch_id"


def read_events(
    spark: SparkSession,
    source_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """A typed stream of a table's arriving files in ``source_dir``.

    Files arrive in the folder ``<table>.parquet`` if there is one, else
    beside those of other tables, where ``file_pattern`` selects them (by
    default ``<table>.parquet`` and ``<table>-*.parquet``).
    """
    configure(spark)
    reader = spark.readStream.schema(spec(table).extract_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    own = source_path(source_dir, table)
    if file_pattern is None and is_folder(spark, own):
        return reader.parquet(own)
    reader = reader.option("pathGlobFilter", file_pattern or f"{{{table}.parquet,{table}-*.parquet}}")
    return reader.parquet(source_dir)


def schema_violation(table: str) -> Column:
    """True for a row missing a declared NOT NULL value."""
    bad = F.lit(False)
    for c in spec(table).extract_columns:
        if c.not_null:
            bad = bad | F.col(c.name).isNull()
    return bad


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """A landed stream table, without its batch partition column."""
    df = spark.read.parquet(path)
    return df.drop(BATCH_COL) if BATCH_COL in df.columns else df


def landing_batch(table: str, target: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    def process(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("ingestion_date", F.current_timestamp())
        stamped = stamped.withColumn("__bad", schema_violation(table)).persist()
        write_batch(stamped.filter(~F.col("__bad")).drop("__bad"), target, batch_id)
        write_batch(stamped.filter(F.col("__bad")).drop("__bad"), quarantine, batch_id)
        stamped.unpersist()

    return process


def land_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start landing ``table``'s stream into ``target``; returns the streaming query."""
    events = read_events(spark, source_dir, table, max_files_per_trigger)
    writer = events.writeStream.foreachBatch(landing_batch(table, target, quarantine)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.queryName(f"land_{table}").start()
