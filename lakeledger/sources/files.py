"""Reading the nightly source extracts.

An extract directory holds one Parquet dataset per source table,
``<dir>/<table>.parquet``.  Reads go through ``spark.read`` so that column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeledger.schemas import SOURCE_TABLES, compare_schema, spec


class SchemaMismatch(ValueError):
    """A source whose columns or types differ from its declaration."""


def source_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one source extract as delivered (schema taken from the files)."""
    return spark.read.parquet(source_path(source_dir, table))


def read_declared(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one extract and insist on its declared schema.

    The file schema is compared with the declared extract columns; a missing,
    extra or retyped column raises :class:`SchemaMismatch`.  Integer keys
    stored as ``int`` are widened to ``bigint``.
    """
    s = spec(table)
    df = read_source(spark, source_dir, table)
    diff = compare_schema(df.schema, s.extract_columns)
    if not diff.ok:
        raise SchemaMismatch(
            f"{table}: missing={diff.missing} extra={diff.extra} wrong_type={diff.wrong_type}"
        )
    return df.select([df[c.name].cast(c.dtype).alias(c.name) for c in s.extract_columns])


def read_sources(spark: SparkSession, source_dir: str, tables=None) -> dict[str, DataFrame]:
    """Lazily read several extracts, keyed by table name."""
    names = list(tables) if tables is not None else list(SOURCE_TABLES)
    return {t: read_source(spark, source_dir, t) for t in names}


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a whole operational table over JDBC.

    With a partition column and bounds the read is split into
    ``num_partitions`` range scans on the primary key, so a large table is not
    pulled through a single connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()
