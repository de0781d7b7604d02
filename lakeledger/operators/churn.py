"""Which active clients are about to stop making transactions.

A client's last three years before a date give the features, and the three
months after it the outcome.  The model learns from earlier dates whose
outcome was known by the date that is scored, so it never looks ahead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIVE_DAYS, LOST_DAYS = 180, 90
#: Earlier dates that the model learns from, LOST_DAYS apart.
TRAINING_DATES = 6
#: Days before the date in which transactions are counted.
RECENT = (30, 90, ACTIVE_DAYS, 360, 1_080)
FEATURES = (*(f"log_n_{days}" for days in RECENT), "log_amount", "idle", "since_first", "idle_vs_usual")


def activity_at(fact: DataFrame, dates: Sequence[dt.datetime]) -> DataFrame:
    """``client_id, at``, FEATURES and ``perdu`` for each client that is active on a date.

    ``perdu`` tells whether the client then makes no transaction for LOST_DAYS.
    Rows without a client or time don't count.
    """
    rows = fact.select(
        "client_id",
        F.coalesce(F.abs(F.col("montant").cast("double")), F.lit(0.0)).alias("amount"),
        F.unix_micros("date_transaction").alias("time"),
        F.explode(F.array(*(F.lit(d).cast("timestamp") for d in dates))).alias("at"),
    ).filter("client_id IS NOT NULL")
    before = (F.unix_micros("at") - F.col("time")) / F.lit(86_400e6)
    rows = rows.withColumn("days", before).filter((F.col("days") <= RECENT[-1]) & (F.col("days") > -LOST_DAYS))
    past = F.col("days") > 0
    # A transaction at the very instant of a date belongs to what follows it.
    found = rows.groupBy("client_id", "at").agg(
        *(F.count_if(past & (F.col("days") <= days)).cast("double").alias(f"n_{days}") for days in RECENT),
        F.log1p(F.sum(F.when(past, F.col("amount")))).alias("log_amount"),
        F.min(F.when(past, F.col("days"))).alias("idle"),
        F.max(F.when(past, F.col("days"))).alias("since_first"),
        (F.count_if(~past) == 0).alias("perdu"),
    )
    usual = (F.col("since_first") + 1) / F.col(f"n_{RECENT[-1]}")
    found = found.filter(F.col(f"n_{ACTIVE_DAYS}") > 0).withColumn("idle_vs_usual", F.log1p(F.col("idle") / usual))
    return found.select("client_id", "at", *(F.log1p(f"n_{d}").alias(f"log_n_{d}") for d in RECENT), *FEATURES[len(RECENT) :], "perdu")


def churn_scores(fact: DataFrame, at: dt.datetime) -> DataFrame:
    """``client_id, score, perdu`` of each client active at a time; the score is the chance that the client is lost.

    Without earlier activity to learn from, every score is 0.5.
    """
    earlier = [at - dt.timedelta(days=LOST_DAYS * n) for n in range(1, TRAINING_DATES + 1)]
    known = activity_at(fact.filter(F.col("date_transaction") < F.lit(at).cast("timestamp")), earlier)
    known = known.withColumn("label", F.col("perdu").cast("double"))
    active = activity_at(fact, [at])
    if known.isEmpty():
        return active.select("client_id", F.lit(0.5).alias("score"), "perdu")
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = Pipeline(stages=[features, LogisticRegression(regParam=0.001)]).fit(known)
    # A model of one class has no second probability.
    chance = F.coalesce(F.try_element_at(vector_to_array("probability"), F.lit(2)), F.lit(0.0))
    return model.transform(active).select("client_id", chance.alias("score"), "perdu")
