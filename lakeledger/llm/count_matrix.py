"""Counts of terms in documents as sparse matrices of compressed rows (CSR), cut into shards.

A shard is a row of a table.  It holds the ``terms`` of its documents once, and
for document ``i`` the cells ``starts[i]`` to ``starts[i + 1]``: ``columns``
are positions in ``terms``, and ``counts`` say how often each occurs.  What is
known of a term from the whole corpus is joined once for each shard and term
rather than for each occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text in a shard; a longer text has a shard of its own.
SHARD_BYTES = 8_000_000
#: How shards are stored.  Writers and readers hold a group of rows in memory, by default 100 rows at least, so groups end by size after any row.
SHARD_FILES = {"parquet.block.size": str(16 << 20), "parquet.page.size.row.check.min": "1"}


def shard_type(documents: T.StructType, term: T.DataType) -> T.StructType:
    """Columns of a table of shards, whose ``docs`` say what is known of each document."""
    fields = [("shard", T.LongType()), ("docs", T.ArrayType(documents))]
    fields += [(name, T.ArrayType(T.IntegerType())) for name in ("starts", "columns", "counts")]
    return T.StructType([T.StructField(*field) for field in [*fields, ("terms", T.ArrayType(term))]])


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[int, pa.RecordBatch, list[bytes]]]:
    """A number for each shard, unique in its table, with its documents and their texts; null counts as empty."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        texts = [t or b"" for t in batch.column(text).cast(pa.binary()).to_pylist()]
        shard = np.cumsum([len(t) for t in texts]) // SHARD_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                yield number, batch.slice(a, b - a), texts[a:b]
                number += 1


def shard_row(number: int, docs: pa.StructArray, row: np.ndarray, column: np.ndarray, terms: pa.Array) -> pa.RecordBatch:
    """The shard in which each occurrence of a term lies in a ``row`` and has its term's position as ``column``."""
    cells, counts = np.unique(row * np.int64(max(len(terms), 1)) + column, return_counts=True)
    rows, columns = np.divmod(cells, max(len(terms), 1))
    starts = np.searchsorted(rows, np.arange(len(docs) + 1))
    arrays = [docs, *(pa.array(x.astype(np.int32)) for x in (starts, columns, counts)), terms]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in arrays]
    return pa.RecordBatch.from_arrays(
        [pa.array([number], pa.int64()), *lists], ["shard", "docs", "starts", "columns", "counts", "terms"]
    )


def with_facts(shards: DataFrame, facts: DataFrame, names: list[str]) -> DataFrame:
    """The shards with arrays of facts, in the order of their terms.

    ``facts`` is a stored table with one row for each ``term`` and the columns ``names``.
    """
    places = shards.select("shard", F.posexplode("terms").alias("place", "term"))
    found = places.join(facts, "term").groupBy("shard").agg(
        F.array_sort(F.collect_list(F.struct("place", *names))).alias("facts")
    )
    return shards.join(found, "shard", "left").select(
        *shards.columns, *(F.coalesce(F.col("facts")[name], F.array()).alias(name) for name in names)
    )


def row_sums(starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of the values of each row."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]
