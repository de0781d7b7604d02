"""The bronze, silver and gold layers as Parquet tables under one root.

A :class:`Lakehouse` names a root folder on shared storage.  Each layer is a
sub-folder and each table a folder in it, so any Spark session that sees the
storage can read the tables.

A table is replaced by writing the new rows beside the old ones and then
publishing a *version*: a small file that names the folders in use.  Readers
see the old rows until it is there, and a stopped write leaves the old table
as it was.  Folders are used in turn, so what a stopped write left behind is
overwritten by the next one, and a reader may finish on the version that it
began with while one replacement goes on.  A table may be stored in *parts*,
such as months, of which a write replaces only some.  One job at a time may
write to a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold")
#: Whether Spark removes the shuffle files of a query when it ends, and not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Jobs that cut lineage or keep stream state need storage every executor
    sees.  The session's ``spark.checkpoint.dir`` is used; only when it is
    unset does the job fall back to a folder in the session's warehouse
    (``spark.sql.warehouse.dir``, itself shared storage on a cluster) and
    register it as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _located(spark: SparkSession, path: str):
    """The file system (any that Hadoop knows) that holds ``path``, and the path in it."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the storage it names."""
    files, hpath = _located(spark, path)
    return bool(files.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, such as an extract in several part files."""
    files, hpath = _located(spark, path)
    return bool(files.exists(hpath) and files.getFileStatus(hpath).isDirectory())


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    files, hpath = _located(spark, folder)
    return [f.getPath().getName() for f in files.listStatus(hpath)] if files.exists(hpath) else []


def _read_text(spark: SparkSession, path: str) -> str:
    files, hpath = _located(spark, path)
    stream = files.open(hpath)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small file that appears under its name only when it is complete."""
    files, draft = _located(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    stream = files.create(draft, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not files.rename(draft, _located(spark, f"{folder}/{name}")[1]):
        raise RuntimeError(f"{folder}/{name} was published by another job")


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder under the session's shared root."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def settle(df: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Store a frame in a new folder under the shared root and read it back.

    Cuts the lineage: what follows reads the stored files, which every
    executor sees, and never runs the work behind them again, so its shuffle
    files go at once.  ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, prefix)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Version:
    """A complete state of a table: the folder of each part; a table stored whole is the part ``""``."""

    layer: str
    table: str
    number: int
    folders: dict[str, str]
    schema: T.StructType


class Lakehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "lakehouse") -> "Lakehouse":
        return cls(spark, fresh_folder(spark, prefix))

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def current(self, layer: str, table: str) -> Version | None:
        """The version that readers get now."""
        folder = f"{self.path(layer, table)}/_versions"
        number = max((int(n) for n in names_in(self.spark, folder) if n.isdigit()), default=None)
        if number is None:
            return None
        stored = json.loads(_read_text(self.spark, f"{folder}/{number}"))
        return Version(layer, table, number, stored["folders"], T.StructType.fromJson(stored["schema"]))

    def stage(self, df: DataFrame, layer: str, table: str) -> Version:
        """Store a frame as the table's next version without publishing it."""
        now = self.current(layer, table)
        folder = "whole-1" if now and now.folders.get("") == "whole-0" else "whole-0"
        df.write.mode("overwrite").parquet(f"{self.path(layer, table)}/{folder}")
        return Version(layer, table, now.number + 1 if now else 1, {"": folder}, df.schema)

    def stage_parts(
        self, df: DataFrame, layer: str, table: str, part: Column, replaced: Iterable[str] = ()
    ) -> Version:
        """Store the next version of a table in parts, without publishing it.

        ``part`` names the part of each row.  Of a table that exists, ``df``
        holds all rows of the parts ``replaced``, and the others keep their
        files; a part that gets no row is gone.
        """
        now = self.current(layer, table)
        folders = dict(now.folders) if now else {}
        places: dict[str, list[str]] = {}
        for name in sorted(replaced, key=lambda n: n not in folders):
            # A new part joins the first of the others, so that one job writes them.
            taken = folders.get(name)
            free = next(iter(places), "parts-0") if taken is None else "parts-1" if taken.startswith("parts-0/") else "parts-0"
            places.setdefault(free, []).append(name)
        if now is None:
            places = {"parts-0": []}
        for name in replaced:
            folders.pop(name, None)
        for place, names in places.items():
            rows = df.withColumn("part", part)
            if names:
                rows = rows.filter(F.col("part").isin(names))
            written = Observation()
            rows = rows.hint("rebalance", "part").observe(written, F.collect_set("part").alias("parts"))
            target = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part")
            target.parquet(f"{self.path(layer, table)}/{place}")
            folders |= {name: f"{place}/part={name}" for name in written.get["parts"]}
        return Version(layer, table, now.number + 1 if now else 1, folders, df.schema)

    def publish(self, version: Version) -> None:
        """Make a staged version the one that readers get."""
        stored = json.dumps({"folders": version.folders, "schema": version.schema.jsonValue()})
        _publish_text(self.spark, f"{self.path(version.layer, version.table)}/_versions", str(version.number), stored)

    def write(self, df: DataFrame, layer: str, table: str) -> None:
        """Store a frame as ``<layer>.<table>``, replacing data and schema; ``df`` may read the table itself."""
        self.publish(self.stage(df, layer, table))

    def read_version(self, version: Version, parts: Iterable[str] | None = None) -> DataFrame:
        """A version's rows, or those of some parts; parts that it doesn't have are empty."""
        wanted = version.folders if parts is None else [p for p in parts if p in version.folders]
        if not wanted:
            return self.spark.createDataFrame([], version.schema)
        folder = self.path(version.layer, version.table)
        return self.spark.read.schema(version.schema).parquet(*(f"{folder}/{version.folders[p]}" for p in wanted))

    def read(self, layer: str, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        version = self.current(layer, table)
        if version is None:
            raise FileNotFoundError(f"{layer}.{table} isn't stored in {self.root}")
        return self.read_version(version, parts)

    def exists(self, layer: str, table: str) -> bool:
        return self.current(layer, table) is not None

    def publish_view(self, df: DataFrame, name: str) -> None:
        """Publish a model without storing it, as a session view."""
        df.createOrReplaceTempView(name)
