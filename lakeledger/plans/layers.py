"""Lazy silver and gold frames straight from the source extracts.

These build one plan per model without writing anything, for reports and
indicators that only need the result.  The stored layers are built by
:mod:`lakeledger.plans.refresh` from the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeledger.operators import cleaning, models
from lakeledger.session import configure
from lakeledger.sources.files import read_source

AS_OF = cleaning.DEFAULT_AS_OF


class Layers:
    """Source, silver and gold frames of one extract directory, built on demand."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of=AS_OF):
        self.spark = configure(spark)
        self.source_dir = source_dir
        self.as_of = as_of
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def raw(self, table: str) -> DataFrame:
        return self._memo(("raw", table), lambda: read_source(self.spark, self.source_dir, table))

    def clean(self, table: str) -> DataFrame:
        return self._memo(
            ("clean", table), lambda: cleaning.cleaner_for(table, self.as_of).clean(self.raw(table))
        )

    def distinct(self, table: str) -> DataFrame:
        """The raw table with whole repeated rows removed."""
        return self._memo(("distinct", table), lambda: self.raw(table).distinct())

    # gold
    def dim_clients(self) -> DataFrame:
        return models.dim_clients(self.clean("titulaires"))

    def dim_comptes(self) -> DataFrame:
        return models.dim_comptes(self.clean("comptes"))

    def dim_dates(self) -> DataFrame:
        return models.dim_dates(self.spark)

    def fact_transactions(self) -> DataFrame:
        return self._memo(
            "fact_transactions",
            lambda: models.fact_transactions(self.clean("mouvements"), self.clean("comptes")),
        )

    def fact_paiements(self) -> DataFrame:
        return models.fact_paiements(self.clean("paiements"))

    def fact_virements(self) -> DataFrame:
        return models.fact_virements(self.clean("virements"))

    def kpi_revenus_mensuels(self) -> DataFrame:
        return models.kpi_revenus_mensuels(self.fact_transactions())

    def kpi_croissance_clients(self) -> DataFrame:
        return models.kpi_croissance_clients(self.dim_clients())

    def kpi_alertes_fraude(self) -> DataFrame:
        return models.kpi_alertes_fraude(self.clean("alertes_fraude"))

    def gold(self) -> dict[str, DataFrame]:
        """The nine gold models, keyed by table name."""
        return {
            "dim_clients": self.dim_clients(),
            "dim_comptes": self.dim_comptes(),
            "dim_dates": self.dim_dates(),
            "fact_transactions": self.fact_transactions(),
            "fact_paiements": self.fact_paiements(),
            "fact_virements": self.fact_virements(),
            "kpi_revenus_mensuels": self.kpi_revenus_mensuels(),
            "kpi_croissance_clients": self.kpi_croissance_clients(),
            "kpi_alertes_fraude": self.kpi_alertes_fraude(),
        }
