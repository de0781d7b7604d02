"""Deduplication.

``dedup_by_key`` keeps the row with the lowest ordering value per key.  It is
written as ``row_number() == 1`` so that Spark plans a partial
``WindowGroupLimit`` before the shuffle: each map task keeps one row per key,
so a key that holds a large share of the table never reaches the reducer
whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def dedup_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; NULL equals NULL.  Aggregates map-side before shuffling."""
    return df.distinct()


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """One row per key, the first by ``order_by``; NULL keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*_as_cols(order_by))
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def first_per_key_flag(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Add ``__first``: true for exactly one row per key, the one with the lowest ``id_col``.

    Meant for quarantine reports, which keep every row.  The winning id per key
    comes from a map-side-combined aggregate and is joined back on the id, so
    neither step gathers a hot key's rows in one task.  Exact copies of the
    winner (same id) are told apart by a window over the id, whose groups hold
    only the copies.
    """
    winners = (
        df.groupBy(*keys)
        .agg(F.min(id_col).alias("__win_id"))
        .select("__win_id", *[F.col(k).alias(f"__win_{k}") for k in keys])
    )
    cond = F.col(id_col) == F.col("__win_id")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__win_{k}"))
    joined = df.join(winners, cond, "left")
    copy_rank = F.row_number().over(Window.partitionBy(id_col).orderBy(F.col(id_col)))
    flagged = joined.withColumn(
        "__first", F.col("__win_id").isNotNull() & (copy_rank == 1)
    )
    return flagged.drop("__win_id", *[f"__win_{k}" for k in keys])


def first_copy_flag(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``__first``: true for one row of each group of whole-row copies."""
    w = Window.partitionBy(*cols).orderBy(F.lit(1))
    return df.withColumn("__first", F.row_number().over(w) == 1)
