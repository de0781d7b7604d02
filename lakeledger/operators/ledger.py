"""Per-account time series: running balances, monthly statements, 24-hour velocity.

The busiest account holds a large share of all transactions, so no window
here is partitioned by account alone.  Rows are split into (account, day)
buckets; a bucket's running sum is offset by the total of the account's
earlier buckets, which is a window over one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.columns import month_start, utc_date

DAY_MICROS = 86_400_000_000


def completed_ledger(mouvements: DataFrame) -> DataFrame:
    """Completed transactions with an account and a time; whole repeated rows removed."""
    return (
        mouvements.filter(
            (F.col("statut") == "COMPLETEE") & F.col("compte_id").isNotNull() & F.col("date_transaction").isNotNull()
        )
        .select("transaction_id", "compte_id", "date_transaction", "montant")
        .distinct()
    )


def running_total(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    value: str,
    out: str,
    dtype: str = "decimal(25,2)",
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this row and the key's earlier rows.

    Rows are ordered by (``ts``, ``tiebreak``).  The work is split by
    (key, UTC day of ``ts``), so one key's rows spread over many tasks.
    """
    day = "__day"
    rows = df.withColumn(day, utc_date(ts))
    per_day = rows.groupBy(key, day).agg(F.sum(value).alias("__day_total"))
    before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.withColumn("__offset", F.coalesce(F.sum("__day_total").over(before), F.lit(0))).drop(
        "__day_total"
    )
    within = Window.partitionBy(key, day).orderBy(ts, tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.join(offsets, [key, day])
        .withColumn(out, (F.col("__offset") + F.sum(value).over(within)).cast(dtype))
        .drop(day, "__offset")
    )


def account_running_balance(mouvements: DataFrame) -> DataFrame:
    ledger = completed_ledger(mouvements)
    return running_total(ledger, "compte_id", "date_transaction", "transaction_id", "montant", "solde_cumule").select(
        "transaction_id", "compte_id", "date_transaction", "montant", "solde_cumule"
    )


def monthly_account_statement(mouvements: DataFrame) -> DataFrame:
    """Opening balance, credits, debits, closing balance and movements per account and month."""
    ledger = completed_ledger(mouvements)
    amount = F.col("montant")
    monthly = ledger.groupBy("compte_id", month_start("date_transaction").alias("mois")).agg(
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast("decimal(25,2)").alias("total_credits"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0)).cast("decimal(25,2)").alias("total_debits"),
        F.sum(amount).alias("__net"),
        F.count(F.lit(1)).alias("nb_mouvements"),
    )
    # One row per (account, month): the window never sees raw transactions.
    earlier = Window.partitionBy("compte_id").orderBy("mois").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum("__net").over(earlier), F.lit(0)).cast("decimal(25,2)")
    return monthly.withColumn("solde_ouverture", opening).select(
        "compte_id",
        "mois",
        "solde_ouverture",
        "total_credits",
        "total_debits",
        (F.col("solde_ouverture") + F.col("total_credits") + F.col("total_debits")).cast("decimal(25,2)").alias(
            "solde_cloture"
        ),
        "nb_mouvements",
    )


def velocity_features_24h(
    fact: DataFrame, row: str = "transaction_id", key: str = "compte_id", ts: str = "date_transaction"
) -> DataFrame:
    """Per row, a transaction by default: its account's (``key``) count and amount over (t - 24h, t].

    A row counts from its time on and stops counting 24 hours later, so a
    running total over these two events gives the frame's totals in one pass,
    however many rows it holds.  Days are totalled apart: a day begins with
    the rows of the day before, which may still count.
    """
    rows = fact.filter(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(row, key, ts, "montant")
    t = F.unix_micros(ts)
    day = F.floor(t / F.lit(DAY_MICROS))

    def event(at, in_day, sign: int, target: bool):
        return F.struct(
            at.alias("t"), in_day.alias("day"), F.lit(sign).alias("sign"), F.lit(target).alias("target")
        )

    events = F.array(event(t, day, 1, True), event(t, day + 1, 1, False), event(t + DAY_MICROS, day + 1, -1, False))
    both = rows.withColumn("__e", F.explode(events))
    # One composite key: it isn't met by rows placed by account, so each day is dealt out by itself.
    frame = (
        Window.partitionBy(F.struct(key, "__e.day"))
        .orderBy("__e.t")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        both.withColumn("nb_24h", F.sum(F.col("__e.sign").cast("bigint")).over(frame))
        .withColumn("montant_24h", F.sum(F.col("montant") * F.col("__e.sign")).over(frame).cast("decimal(25,2)"))
        .filter(F.col("__e.target"))
        .select(row, key, ts, "nb_24h", "montant_24h")
    )
