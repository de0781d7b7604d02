"""Transaction fraud model: features, training on the suspicion flag, scoring.

Features use only a transaction's own columns (not its label) and the rows of
the same account that arrived before it, which have lower ids.  So a stream
that keeps each account's totals gives a transaction the features that the
whole table gives it.  Running totals are made in ranges of ids, so that the
busiest account is split over many tasks.  The model is a
Spark ML pipeline (indexers, assembler, gradient-boosted trees) and is stored
with ``PipelineModel.save`` for the scoring stream.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.sources.lakehouse import settle

SPLIT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
CATEGORICAL = ("type_transaction", "canal", "devise", "statut")
NUMERIC = (
    "amount",
    "log_amount",
    "fee",
    "hour",
    "weekday",
    "desc_len",
    "no_account",
    "prior_n",
    "prior_mean",
    "amount_vs_prior",
    "lateness_h",
)
#: Columns of a transaction that features are made from, and its client.
INPUTS = (
    *("transaction_id", "compte_id", "client_id", "montant", "date_transaction", "est_suspecte"),
    *("frais", "description", "ingestion_date", *CATEGORICAL),
)
#: Transaction ids in a range of running totals.
ID_RANGE = 100_000


def account_totals(rows: DataFrame) -> DataFrame:
    """``compte_id, n, total``: transactions and summed amounts, from transactions' or batches' totals."""
    if "total" not in rows.columns:
        rows = rows.select("compte_id", F.lit(1).cast("bigint").alias("n"), F.col("montant").alias("total"))
    sums = (F.sum("n").alias("n"), F.sum("total").cast("decimal(25,2)").alias("total"))
    return rows.filter(F.col("compte_id").isNotNull()).groupBy("compte_id").agg(*sums)


def _earlier_ranges(rows: DataFrame, before: DataFrame | None) -> DataFrame:
    """``compte_id, range, n, total``: an account's totals before each of its ranges, those of ``before`` included."""
    totals = rows.filter(F.col("compte_id").isNotNull()).groupBy("compte_id", "range")
    totals = totals.agg(F.count(F.lit(1)).alias("n"), F.sum("montant").alias("total"))
    if before is not None:
        asked = totals.select("compte_id").distinct()
        known = before.join(asked, "compte_id", "left_semi").withColumn("range", F.lit(-1).cast("bigint"))
        totals = totals.unionByName(known.select(totals.columns))
    earlier = Window.partitionBy("compte_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("compte_id", "range", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("n", "total")))


def features(fact: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Model features per transaction; the label column is carried but never used as input.

    ``before`` has the :func:`account_totals` of transactions that arrived before all of these.
    Accounts, clients and amounts are carried too, so that scores need no join with the transactions.
    """
    amt = F.col("montant").cast("double")
    base = fact.select(
        "transaction_id",
        "compte_id",
        "client_id",
        "montant",
        F.floor(F.col("transaction_id") / ID_RANGE).alias("range"),
        "date_transaction",
        "est_suspecte",
        *[F.coalesce(F.col(c), F.lit("NULL")).alias(c) for c in CATEGORICAL],
        amt.alias("amount"),
        (F.signum(amt) * F.log1p(F.abs(amt))).alias("log_amount"),
        F.coalesce(F.col("frais").cast("double"), F.lit(0.0)).alias("fee"),
        F.coalesce(F.hour("date_transaction"), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.dayofweek("date_transaction"), F.lit(0)).cast("double").alias("weekday"),
        F.coalesce(F.length("description"), F.lit(0)).cast("double").alias("desc_len"),
        F.col("compte_id").isNull().cast("double").alias("no_account"),
        F.coalesce(
            (F.unix_micros("ingestion_date") - F.unix_micros("date_transaction")) / F.lit(3.6e9), F.lit(0.0)
        ).alias("lateness_h"),
    )
    within = Window.partitionBy("compte_id", "range").orderBy("transaction_id").rowsBetween(Window.unboundedPreceding, -1)
    # Rows without an account meet no totals, so their history stays empty.
    n = F.col("n") + F.count(F.lit(1)).over(within)
    total = F.col("total") + F.coalesce(F.sum("montant").over(within), F.lit(0))
    out = base.join(_earlier_ranges(base, before), ["compte_id", "range"], "left")
    out = out.withColumns({"prior_n": n, "prior_total": total.cast("double")}).drop("range", "n", "total")
    mean = F.when(F.col("prior_n") > 0, F.col("prior_total") / F.col("prior_n"))
    return out.withColumns(
        {
            "prior_n": F.coalesce(F.col("prior_n").cast("double"), F.lit(0.0)),
            "prior_mean": F.coalesce(mean, F.lit(0.0)),
            "amount_vs_prior": F.coalesce(F.col("amount") / mean, F.lit(1.0)),
        }
    ).drop("prior_total")


def pipeline(max_iter: int = 40, depth: int = 5) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    assembler = VectorAssembler(inputCols=[f"{c}_ix" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=depth, seed=7)
    return Pipeline(stages=[*indexers, assembler, gbt])


def split(fact: DataFrame, at=SPLIT) -> tuple[DataFrame, DataFrame]:
    """Labelled rows with their features, before the date and from it on; both read what is stored once."""
    fact = settle(fact.select(*INPUTS), "model-transactions")
    rows = features(fact).filter(F.col("est_suspecte").isNotNull()).drop("compte_id", "client_id", "montant")
    rows = settle(rows, "model-features")
    cut = F.col("date_transaction") < F.lit(at).cast("timestamp")
    train = rows.filter(cut).withColumn("label", F.col("est_suspecte").cast("double"))
    held_out = rows.filter(~cut | F.col("date_transaction").isNull())
    return train, held_out


def train(fact: DataFrame, at=SPLIT) -> PipelineModel:
    train_rows, _ = split(fact, at)
    return pipeline().fit(train_rows)


def score(model: PipelineModel, rows: DataFrame, *kept: str) -> DataFrame:
    """``transaction_id``, the columns ``kept`` and ``score``: the model's probability of the suspicious class."""
    scored = model.transform(rows)
    return scored.select("transaction_id", *kept, vector_to_array("probability")[1].alias("score"))


def highest_reached(scores: DataFrame, share: float) -> float:
    """The highest score that at least a ``share`` of the rows reach.

    Two approximate quantiles enclose its rank closely, and exact counts tell
    on which side of them it lies, until one is met.  So no task sorts all
    rows, and a few passes do for any number of them.
    """
    score = F.col("score")
    n, low, high = scores.agg(F.count("score"), F.min("score"), F.max("score")).first()
    # The rank that is looked for, from the top of the n scores between low and high.
    rank = max(1, math.ceil(share * n))
    while n and low < high:
        middle = scores.filter(score.between(low, high))
        near = [min(1.0, max(0.0, 1 - rank / n + d)) for d in (-0.001, 0.001)]
        a, b = middle.agg(F.percentile_approx("score", near, 10_000)).first()[0]
        found = middle.agg(
            *(F.count_if(c).alias(name) for name, c in (("over_b", score > b), ("from_b", score >= b), ("over_a", score > a), ("from_a", score >= a))),
            F.min(F.when(score > b, score)).alias("next_b"),
            F.max(F.when(score < b, score)).alias("last_b"),
            F.min(F.when(score > a, score)).alias("next_a"),
            F.max(F.when(score < a, score)).alias("last_a"),
        ).first()
        if rank <= found.over_b:
            low, n = found.next_b, found.over_b
        elif rank <= found.from_b:
            return b
        elif rank <= found.over_a:
            low, high, n, rank = found.next_a, found.last_b, found.over_a - found.from_b, rank - found.from_b
        elif rank <= found.from_a:
            return a
        else:
            high, n, rank = found.last_a, n - found.from_a, rank - found.from_a
    return low


def roc_auc(scores: DataFrame, labels: DataFrame) -> float:
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    j = scores.join(labels.select("transaction_id", F.col("est_suspecte").cast("double").alias("label")), "transaction_id")
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return float(ev.evaluate(j))
