"""Fraud model jobs: train and store the model, then score the live transaction stream."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators import fraud
from lakeledger.plans.layers import Layers
from lakeledger.session import configure
from lakeledger.sources.lakehouse import fresh_folder, settle
from lakeledger.streaming import jobs as stream_jobs
from lakeledger.streaming.landing import read_landed, write_batch
from lakeledger.streaming.state import BatchState
from lakeledger.streaming.transactions import Step

THRESHOLD = 0.5
#: Share of the training rows that reach the default threshold of stored alerts.
ALERTED = 0.01
# Risk level of a model alert by score.
SCORE_BANDS = ((0.9, "CRITIQUE"), (0.75, "ELEVE"), (0.6, "MOYEN"), (0.0, "FAIBLE"))


def train_and_store(spark: SparkSession, source_dir: str, model_path: str) -> tuple[PipelineModel, DataFrame]:
    """Fit on rows before the split date, save the model and its default threshold, return it with the held-out rows."""
    fact = Layers(spark, source_dir).fact_transactions()
    train_rows, held_out = fraud.split(fact)
    model = fraud.pipeline().fit(train_rows)
    model.write().overwrite().save(model_path)
    seuil = fraud.highest_reached(settle(fraud.score(model, train_rows), "training-scores"), ALERTED)
    spark.createDataFrame([(seuil,)], "seuil double").write.mode("overwrite").parquet(f"{model_path}-seuil")
    return model, held_out


def fraud_model_training(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the classifier on the suspicion flag and score the held-out period."""
    configure(spark)
    model_path = model_path or fresh_folder(spark, "fraud-model")
    model, held_out = train_and_store(spark, source_dir, model_path)
    return fraud.score(model, held_out)


def _level(score):
    expr = None
    for threshold, name in SCORE_BANDS:
        cond = score >= F.lit(threshold)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def scored_transactions(spark: SparkSession, root: str, model: PipelineModel, store: Step) -> Step:
    """A stream step that scores cleaned transactions and hands what an alert needs of them to ``store``, with their ``score``.

    Accounts' totals are kept from batch to batch, so no batch reads their earlier transactions again.
    """
    totals = BatchState(spark, f"{root}/_state/comptes", fraud.account_totals)

    def process(cleaned: DataFrame, batch_id: int) -> None:
        rows = fraud.features(cleaned.withColumn("est_suspecte", F.lit(None).cast("boolean")), totals.before(batch_id))
        store(fraud.score(model, rows, "compte_id", "client_id", "montant", "date_transaction"), batch_id)
        totals.add(fraud.account_totals(cleaned), batch_id)

    return process


def _model_path(spark: SparkSession, source_dir: str, root: str, model_path: str | None) -> str:
    """The given model, or one that is trained first."""
    if model_path is None:
        model_path = f"{root}/fraud-model"
        train_and_store(spark, source_dir, model_path)
    return model_path


def fraud_scoring(
    spark: SparkSession, source_dir: str, model_path: str | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Score the cleaned transaction stream with the stored model; alerts above ``threshold``.

    Without a stored model one is trained first.
    """
    configure(spark)
    root = fresh_folder(spark, "streams")
    model = PipelineModel.load(_model_path(spark, source_dir, root, model_path))
    target = f"{root}/alerts/score_modele"

    def store(scored: DataFrame, batch_id: int) -> None:
        raised = scored.filter(F.col("score") >= F.lit(threshold)).select(
            "transaction_id",
            "compte_id",
            "client_id",
            F.lit("SCORE_MODELE").alias("type_alerte"),
            _level(F.col("score")).alias("niveau_risque"),
            "score",
            "montant",
            F.col("date_transaction").alias("date_alerte"),
            F.lit("OUVERTE").alias("statut"),
        )
        write_batch(raised, target, batch_id)

    stream_jobs.run_cleaned_stream(spark, source_dir, root, then=[scored_transactions(spark, root, model, store)])
    return read_landed(spark, target)


def stream_fraud_alerts_table(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    model_path: str | None = None,
    seuil: float | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Live transactions whose score reaches ``seuil``, stored by the stream with their score.

    Live are those since the end of the training period.  The default
    threshold is stored with the model.  Run again with the same ``root`` and
    model, the stream goes on where it stopped.
    """
    configure(spark)
    root = root or fresh_folder(spark, "streams")
    model_path = _model_path(spark, source_dir, root, model_path)
    if seuil is None:
        seuil = spark.read.parquet(f"{model_path}-seuil").first()["seuil"]
    target = f"{root}/alertes_fraude_modele"

    def store(scored: DataFrame, batch_id: int) -> None:
        live = F.col("date_transaction") >= F.lit(fraud.SPLIT).cast("timestamp")
        raised = scored.filter(live & (F.col("score") >= F.lit(seuil))).select(
            "transaction_id",
            "compte_id",
            "client_id",
            F.col("date_transaction").alias("date_alerte"),
            "score",
            F.lit(seuil).alias("seuil"),
        )
        write_batch(raised, target, batch_id)

    step = scored_transactions(spark, root, PipelineModel.load(model_path), store)
    stream_jobs.run_cleaned_stream(spark, source_dir, root, max_files_per_trigger, [step])
    return read_landed(spark, target)
