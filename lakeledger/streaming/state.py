"""What a stream has learned from its batches, kept as small tables of aggregates.

Each batch adds one table of its own aggregates.  As in a binary counter, some
tables also take in those just before them, so the tables that together hold
all earlier batches number no more than the digits of the batch number, and
a row is copied as often at most.  Every table belongs to one batch, and a
batch that is run again writes the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from lakeledger.sources.lakehouse import path_exists


def _tables(end: int, start: int = 0) -> Iterator[int]:
    """Numbers of the tables that together hold the batches from ``start`` to ``end - 1``."""
    while end > start:
        yield end
        end &= end - 1


class BatchState:
    """Aggregates of all batches before a given one.

    ``merge`` turns aggregates of several batches into one row per key.
    """

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.merge = spark, path, merge

    def _read(self, numbers: Iterator[int]) -> DataFrame | None:
        paths = [p for n in numbers if path_exists(self.spark, p := f"{self.path}/{n}")]
        return self.spark.read.parquet(*paths) if paths else None

    def before(self, batch_id: int) -> DataFrame | None:
        """The merged aggregates of earlier batches, or None for the first one."""
        rows = self._read(_tables(batch_id))
        return None if rows is None else self.merge(rows)

    def add(self, aggregates: DataFrame, batch_id: int) -> None:
        """Store a batch's aggregates."""
        end = batch_id + 1
        earlier = self._read(_tables(batch_id, end & (end - 1)))
        rows = aggregates if earlier is None else aggregates.unionByName(earlier)
        self.merge(rows).write.mode("overwrite").parquet(f"{self.path}/{end}")
