"""Bronze-to-silver cleaners.

A cleaner is an ordered list of named steps.  The same list produces the
silver rows (:meth:`Cleaner.clean`), the rejected rows with the first rule
each failed (:meth:`Cleaner.quarantine`) and the row accounting, so the three
can never disagree.  Step order is part of the meaning: clients are
deduplicated by email before the age filter, accounts are filtered before
they are deduplicated.

Every filter follows SQL three-valued logic: a NULL operand rejects the row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.columns import completed_years, not_true
from lakeledger.operators.dedup import (
    dedup_by_key,
    dedup_rows,
    first_copy_flag,
    first_per_key_flag,
)

DEFAULT_AS_OF = dt.date(2025, 9, 1)
TRANSACTION_CUTOFF = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
# Channels a transaction may arrive through; matched exactly, case and blanks included.
CHANNELS = ("ATM", "MOBILE", "WEB", "AGENCE", "VIREMENT")
MINIMUM_AGE = 18


# ---------------------------------------------------------------- predicates


def require_not_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def require_positive(df: DataFrame, col: str, if_present: bool = False) -> DataFrame:
    if if_present and col not in df.columns:
        return df
    return df.filter(F.col(col) > 0)


def require_in(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    return df.filter(F.col(col).isin(list(values)))


def require_since(df: DataFrame, col: str, start) -> DataFrame:
    return df.filter(F.col(col) >= F.lit(start))


def within_overdraft(df: DataFrame) -> DataFrame:
    return df.filter(F.col("solde") >= -F.col("decouvert_autorise"))


def not_expired(df: DataFrame, col: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return df.filter(F.col(col) >= F.lit(as_of).cast("date"))


def with_age(df: DataFrame, birth: str = "date_naissance", as_of=DEFAULT_AS_OF) -> DataFrame:
    return df.withColumn("age", completed_years(birth, as_of))


def require_adult(df: DataFrame, minimum: int = MINIMUM_AGE) -> DataFrame:
    return df.filter(F.col("age") >= minimum)


def stamp(df: DataFrame, name: str, at=None) -> DataFrame:
    """Add a load timestamp shared by every row of the frame."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(name, value)


# ---------------------------------------------------------------- steps


@dataclass(frozen=True)
class Require:
    """Keep rows where the predicate is true."""

    rule: str
    predicate: Callable[[], Column]
    needs: tuple[str, ...] = ()


@dataclass(frozen=True)
class Derive:
    """Add or replace a column."""

    name: str
    expr: Callable[[], Column]


@dataclass(frozen=True)
class DedupKey:
    """Keep one row per key, the one with the lowest ``order_by`` column."""

    rule: str
    keys: tuple[str, ...]
    order_by: str


@dataclass(frozen=True)
class DedupRows:
    """Keep one row of each group of whole-row copies."""

    rule: str = "duplicate_row"


Step = Require | Derive | DedupKey | DedupRows


class Cleaner:
    def __init__(self, table: str, steps: Sequence[Step], keep_derived: Sequence[str] = ()):
        self.table = table
        self.steps = tuple(steps)
        self.keep_derived = tuple(keep_derived)

    def _active(self, df: DataFrame) -> list[Step]:
        out = []
        for s in self.steps:
            if isinstance(s, Require) and any(c not in df.columns for c in s.needs):
                continue
            out.append(s)
        return out

    def clean(self, df: DataFrame) -> DataFrame:
        source_cols = [c for c in df.columns if c not in self.keep_derived]
        for s in self._active(df):
            if isinstance(s, Require):
                df = df.filter(s.predicate())
            elif isinstance(s, Derive):
                df = df.withColumn(s.name, s.expr())
            elif isinstance(s, DedupKey):
                df = dedup_by_key(df, s.keys, [s.order_by])
            else:
                df = dedup_rows(df)
        return df.select(*source_cols, *[c for c in self.keep_derived if c in df.columns])

    def __call__(self, df: DataFrame) -> DataFrame:
        return self.clean(df)

    def tag(self, df: DataFrame) -> DataFrame:
        """Every input row with ``rule``: the first step it failed, NULL if kept."""
        source_cols = list(df.columns)
        rule = F.col("rule")
        df = df.withColumn("rule", F.lit(None).cast("string"))
        for s in self._active(df.drop("rule")):
            if isinstance(s, Require):
                df = df.withColumn(
                    "rule", F.when(rule.isNull() & not_true(s.predicate()), F.lit(s.rule)).otherwise(rule)
                )
            elif isinstance(s, Derive):
                df = df.withColumn(s.name, s.expr())
            else:
                alive = df.filter(rule.isNull())
                dead = df.filter(rule.isNotNull())
                if isinstance(s, DedupKey):
                    flagged = first_per_key_flag(alive, list(s.keys), s.order_by)
                else:
                    flagged = first_copy_flag(alive, source_cols)
                flagged = flagged.withColumn(
                    "rule", F.when(F.col("__first"), rule).otherwise(F.lit(s.rule))
                ).drop("__first")
                df = dead.unionByName(flagged)
        return df

    def quarantine(self, df: DataFrame, id_col: str | None = None) -> DataFrame:
        """The removed rows: ``table_name``, ``row_id`` (first column) and ``rule``."""
        id_col = id_col or df.columns[0]
        tagged = self.tag(df)
        return tagged.filter(F.col("rule").isNotNull()).select(
            F.lit(self.table).alias("table_name"),
            F.col(id_col).cast("bigint").alias("row_id"),
            "rule",
        )


# ---------------------------------------------------------------- the twelve cleaners


def _positive(col: str) -> Callable[[], Column]:
    return lambda: F.col(col) > 0


def titulaires_cleaner(as_of=DEFAULT_AS_OF) -> Cleaner:
    return Cleaner(
        "titulaires",
        [
            Require("email_null", lambda: F.col("email").isNotNull()),
            Require("prenom_null", lambda: F.col("prenom").isNotNull()),
            Require("nom_null", lambda: F.col("nom").isNotNull()),
            DedupKey("duplicate_email", ("email",), "client_id"),
            Derive("age", lambda: completed_years("date_naissance", as_of)),
            Require("age_under_18", lambda: F.col("age") >= MINIMUM_AGE),
        ],
        keep_derived=("age",),
    )


def comptes_cleaner() -> Cleaner:
    return Cleaner(
        "comptes",
        [
            Require("numero_null", lambda: F.col("numero_compte").isNotNull()),
            Require("client_null", lambda: F.col("client_id").isNotNull()),
            Require("overdraft", lambda: F.col("solde") >= -F.col("decouvert_autorise")),
            DedupKey("duplicate_numero", ("numero_compte",), "compte_id"),
        ],
    )


def cartes_cleaner(as_of=DEFAULT_AS_OF) -> Cleaner:
    return Cleaner(
        "cartes",
        [
            Require("expired", lambda: F.col("date_expiration") >= F.lit(as_of).cast("date")),
            Require("numero_null", lambda: F.col("numero_carte").isNotNull()),
            DedupKey("duplicate_numero", ("numero_carte",), "carte_id"),
        ],
    )


def mouvements_cleaner(
    cutoff=TRANSACTION_CUTOFF,
    channels: Sequence[str] = CHANNELS,
    amount_rule: bool = True,
) -> Cleaner:
    steps: list[Step] = []
    if amount_rule:
        steps.append(Require("montant_not_positive", _positive("montant")))
    steps += [
        Require("before_2020", lambda: F.col("date_transaction") >= F.lit(cutoff).cast("timestamp")),
        Require("canal_invalid", lambda: F.col("canal").isin(list(channels))),
        DedupKey("duplicate_reference", ("reference",), "transaction_id"),
    ]
    return Cleaner("mouvements", steps)


def rows_then_positive(table: str, col: str | None, rule: str | None = None) -> Cleaner:
    """Whole-row dedup, then a positive-value rule when the column is present."""
    steps: list[Step] = [DedupRows()]
    if col is not None:
        steps.append(Require(rule or f"{col}_not_positive", _positive(col), needs=(col,)))
    return Cleaner(table, steps)


def cleaners(as_of=DEFAULT_AS_OF) -> dict[str, Cleaner]:
    """The cleaner of every source table."""
    return {
        "titulaires": titulaires_cleaner(as_of),
        "comptes": comptes_cleaner(),
        "cartes": cartes_cleaner(as_of),
        "mouvements": mouvements_cleaner(),
        "credits": rows_then_positive("credits", "montant"),
        "virements": rows_then_positive("virements", "montant"),
        "paiements": rows_then_positive("paiements", "montant"),
        "operations_atm": rows_then_positive("operations_atm", "montant"),
        "taux_change": rows_then_positive("taux_change", "taux"),
        "mobile_banking": rows_then_positive("mobile_banking", None),
        "beneficiaires": rows_then_positive("beneficiaires", None),
        "alertes_fraude": rows_then_positive("alertes_fraude", None),
    }


def cleaner_for(table: str, as_of=DEFAULT_AS_OF) -> Cleaner:
    """The table's cleaner, or whole-row dedup for a table without rules."""
    return cleaners(as_of).get(table) or rows_then_positive(table, None)


def clean_titulaires(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return titulaires_cleaner(as_of).clean(df)


def clean_comptes(df: DataFrame) -> DataFrame:
    return comptes_cleaner().clean(df)


def clean_cartes(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cartes_cleaner(as_of).clean(df)


def clean_mouvements(df: DataFrame) -> DataFrame:
    return mouvements_cleaner().clean(df)


def clean_credits(df: DataFrame) -> DataFrame:
    return cleaner_for("credits").clean(df)


def clean_virements(df: DataFrame) -> DataFrame:
    return cleaner_for("virements").clean(df)


def clean_paiements(df: DataFrame) -> DataFrame:
    return cleaner_for("paiements").clean(df)


def clean_operations_atm(df: DataFrame) -> DataFrame:
    return cleaner_for("operations_atm").clean(df)


def clean_taux_change(df: DataFrame) -> DataFrame:
    return cleaner_for("taux_change").clean(df)


def clean_mobile_banking(df: DataFrame) -> DataFrame:
    return cleaner_for("mobile_banking").clean(df)


def clean_beneficiaires(df: DataFrame) -> DataFrame:
    return cleaner_for("beneficiaires").clean(df)


def clean_alertes_fraude(df: DataFrame) -> DataFrame:
    return cleaner_for("alertes_fraude").clean(df)
