"""Reject-rate drift of nightly transaction loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.columns import not_true, utc_date
from lakeledger.operators.cleaning import CHANNELS, TRANSACTION_CUTOFF


def transaction_rejected():
    """True when a transaction fails any of the silver filters (deduplication aside)."""
    keep = (
        (F.col("montant") > 0)
        & (F.col("date_transaction") >= F.lit(TRANSACTION_CUTOFF).cast("timestamp"))
        & F.col("canal").isin(list(CHANNELS))
    )
    return not_true(keep)


def rejection_drift(mouvements: DataFrame, n: int = 7, threshold: float = 0.05) -> DataFrame:
    """Per load date: reject rate against the mean of the previous ``n`` loads.

    The window runs over one row per load date, a calendar-bounded frame.
    A row without a creation time belongs to no load and is left out.
    """
    loads = mouvements.filter(F.col("date_creation").isNotNull()).groupBy(utc_date("date_creation").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(transaction_rejected()).alias("rejected")
    )
    loads = loads.withColumn("reject_rate", F.col("rejected") / F.col("rows"))
    prev = Window.orderBy("load_date").rowsBetween(-n, -1)
    with_base = loads.withColumn("baseline", F.avg("reject_rate").over(prev))
    flagged = F.coalesce(F.abs(F.col("reject_rate") - F.col("baseline")) > F.lit(threshold), F.lit(False))
    return with_base.withColumn("flagged", flagged).select(
        "load_date", "rows", "rejected", "reject_rate", "baseline", "flagged"
    )
