"""Currency conversion at the latest published rate on or before a date.

An as-of join is expressed as an equi-join: the rate table is expanded into
one row per (currency, day) holding the rate in force that day.  Its size is
the number of currencies times the days covered, which depends on the rate
history, not on the transaction volume, so it is broadcast only after its
row count has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.columns import utc_date

BASE = "XOF"
# Preference among two rates published the same day: the central bank first.
SOURCE_PREFERENCE = ("BCEAO", "MARCHE")
# About 60 bytes per (currency, day) row: at most ~60 MB on every executor.
BROADCAST_MAX_ROWS = 1_000_000


def daily_rates(rates: DataFrame, until_col_df: DataFrame, base: str = BASE) -> DataFrame:
    """One row per (currency, day): the rate to ``base`` in force that day.

    ``until_col_df`` is a one-column frame of dates; the last published rate
    stays in force until its latest date.
    """
    to_base = rates.filter((F.col("devise_cible") == base) & F.col("date_taux").isNotNull() & (F.col("devise_source") != base))
    pref = F.coalesce(
        *[F.when(F.col("source") == s, F.lit(i)) for i, s in enumerate(SOURCE_PREFERENCE)],
        F.lit(len(SOURCE_PREFERENCE)),
    )
    w_day = Window.partitionBy("devise_source", "date_taux").orderBy(pref, F.col("taux_change_id"))
    best = (
        to_base.withColumn("__r", F.row_number().over(w_day))
        .filter(F.col("__r") == 1)
        .select(F.col("devise_source").alias("code"), "date_taux", "taux")
    )
    horizon = until_col_df.agg(F.max(F.col(until_col_df.columns[0])).alias("d")).first()["d"]
    nxt = F.lead("date_taux").over(Window.partitionBy("code").orderBy("date_taux"))
    last_day = F.coalesce(F.date_sub(nxt, 1), F.greatest(F.col("date_taux"), F.lit(horizon).cast("date")))
    spans = best.withColumn("__until", last_day)
    return spans.select(
        "code",
        "taux",
        "date_taux",
        F.explode(F.sequence(F.col("date_taux"), F.col("__until"))).alias("jour"),
    )


def fx_to_xof(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Every transaction in XOF: rate, rate date and converted amount (half-even cents)."""
    code = F.upper(F.trim(F.col("devise")))
    tx = fact.select("transaction_id", "devise", "montant", code.alias("code"), utc_date("date_transaction").alias("jour"))
    calendar = daily_rates(rates, tx.select("jour"))
    n = calendar.count()
    calendar = F.broadcast(calendar) if n <= BROADCAST_MAX_ROWS else calendar
    # The calendar has no rate for the base currency itself, nor for a missing code.
    base = F.col("code") == BASE
    converted = F.when(base, F.col("montant")).otherwise(F.bround(F.col("montant") * F.col("taux"), 2))
    return tx.join(calendar, ["code", "jour"], "left").select(
        "transaction_id",
        "devise",
        F.when(base, F.lit(1)).otherwise(F.col("taux")).cast("decimal(15,6)").alias("taux"),
        "date_taux",
        converted.cast("decimal(22,2)").alias("montant_xof"),
    )
