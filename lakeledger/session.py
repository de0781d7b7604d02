"""Session settings the banking data relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession


# Runtime re-planning the jobs rely on at scale, applied only where the
# session leaves them unset: adaptive execution coalesces small shuffle
# partitions and splits a skewed join partition (one account or terminal can
# carry a large share of all rows) into several tasks.
ADAPTIVE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
#: Partitions that a shuffle has at least before small ones are joined, so that what a task sorts doesn't grow with the input.
FIRST_PARTITIONS = 200


def configure(spark: SparkSession) -> SparkSession:
    """Fix the session time zone to UTC and enable adaptive execution where unset.

    Months, days and hours are UTC calendar units.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in ADAPTIVE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if spark.conf.get(first, None) is None and int(spark.conf.get("spark.sql.shuffle.partitions")) < FIRST_PARTITIONS:
        spark.conf.set(first, str(FIRST_PARTITIONS))
    return spark


def local_session(app: str = "lakeledger", partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development: UTC, adaptive execution, no web UI."""
    builder = (
        SparkSession.builder.master("local[8]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
