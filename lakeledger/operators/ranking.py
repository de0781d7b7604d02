"""Global ranking without a single-partition window.

``rank() over (order by v desc)`` with no partition runs in one task.  Here
the distinct values are cut into value ranges at approximate quantiles; each
range is ranked on its own task and offset by the number of rows in the
ranges above it, which is a window over one row per range.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_rank_desc(df: DataFrame, value_col: str, rank_col: str = "rang", ranges: int = 256) -> DataFrame:
    """Add ``rank_col`` = 1 + the number of rows whose ``value_col`` is strictly larger.

    NULL values get a NULL rank.
    """
    values = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn("__v", F.col(value_col).cast("double"))
    )
    probs = [i / ranges for i in range(1, ranges)]
    cuts = values.agg(F.percentile_approx("__v", probs, 10_000).alias("q")).first()["q"] or [0.0]
    splits = [float("-inf"), *sorted(set(float(c) for c in cuts)), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="__v", outputCol="__b").transform(values)

    per_range = bucketed.groupBy("__b").agg(F.sum("__n").alias("__range_n"))
    # One row per value range: a bounded, single-task window.
    above = per_range.withColumn(
        "__above",
        F.coalesce(
            F.sum("__range_n").over(Window.orderBy(F.col("__b").desc()).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__b", "__above")
    within = Window.partitionBy("__b").orderBy(F.col(value_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        bucketed.withColumn("__before", F.coalesce(F.sum("__n").over(within), F.lit(0)))
        .join(F.broadcast(above), "__b")
        .select(
            F.col(value_col).alias("__rv"),
            (F.lit(1) + F.col("__above") + F.col("__before")).cast("int").alias(rank_col),
        )
    )
    joined = df.join(ranked, F.col(value_col).eqNullSafe(F.col("__rv")), "left")
    return joined.select(*df.columns, rank_col)
