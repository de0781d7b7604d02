"""Exports that keep card secrets out of every written table and report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.columns import mask_all_but_last
from lakeledger.schemas import CARTES


def masked_cards(cartes: DataFrame) -> DataFrame:
    """Cards without CVV and PIN, the number reduced to its last four characters."""
    dropped = [c for c in CARTES.secrets if c != "numero_carte"]
    cols = [c for c in cartes.columns if c not in dropped]
    return cartes.select(
        *[mask_all_but_last("numero_carte").alias(c) if c == "numero_carte" else F.col(c) for c in cols]
    )


def without_secrets(df: DataFrame, secrets=CARTES.secrets) -> DataFrame:
    """Drop secret columns from a frame before it is written or reported."""
    return df.drop(*[c for c in secrets if c in df.columns])
