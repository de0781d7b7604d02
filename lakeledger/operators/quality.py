"""Data-quality rules, suites, model tests, the publication gate and result history.

A rule is a small spec compiled to Spark expressions.  All row-level rules
of one table are evaluated in a single ``agg`` (one scan); every uniqueness
rule is a ``groupBy`` on its columns, which combines map-side.  Results are
one row per rule: ``table_name, rule, columns, evaluated, unexpected,
mostly, success``.  Card secrets never enter a report: the rules count, they
do not sample values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.operators.cleaning import CHANNELS

RISK_LEVELS = ("FAIBLE", "MOYEN", "ELEVE", "CRITIQUE")

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("columns", T.StringType()),
        T.StructField("evaluated", T.LongType()),
        T.StructField("unexpected", T.LongType()),
        T.StructField("mostly", T.DoubleType()),
        T.StructField("success", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class Rule:
    kind: str  # expect_not_null, expect_unique, expect_between, expect_in_set, expect_compound_unique
    columns: tuple[str, ...]
    mostly: float = 1.0
    values: tuple[str, ...] = ()
    min_value: float = 0.0


def not_null(*cols: str) -> list[Rule]:
    return [Rule("expect_not_null", (c,)) for c in cols]


def unique(*cols: str, mostly: float = 1.0) -> list[Rule]:
    return [Rule("expect_unique", (c,), mostly) for c in cols]


def positive(col: str, mostly: float = 1.0) -> Rule:
    return Rule("expect_between", (col,), mostly, min_value=0.0)


def in_set(col: str, values: Sequence[str], mostly: float = 1.0) -> Rule:
    return Rule("expect_in_set", (col,), mostly, tuple(values))


def compound_unique(*cols: str) -> Rule:
    return Rule("expect_compound_unique", tuple(cols))


# The source suites: per table, the rules the operational extract must pass.
SOURCE_SUITES: dict[str, list[Rule]] = {
    "titulaires": not_null("client_id", "email", "prenom", "nom") + unique("client_id", "email"),
    "comptes": not_null("compte_id", "numero_compte", "client_id", "solde", "decouvert_autorise")
    + unique("compte_id", "numero_compte"),
    "cartes": not_null("carte_id", "numero_carte", "date_expiration") + unique("carte_id", "numero_carte"),
    "mouvements": not_null("transaction_id")
    + unique("transaction_id")
    + unique("reference", mostly=0.99)
    + [positive("montant"), in_set("canal", CHANNELS, mostly=0.9)],
    "paiements": not_null("paiement_id") + unique("reference_paiement", mostly=0.99) + [positive("montant")],
    "virements": not_null("virement_id") + unique("reference_virement", mostly=0.99) + [positive("montant")],
    "credits": not_null("credit_id", "client_id") + [positive("montant")],
    "operations_atm": not_null("operation_atm_id") + [positive("montant", mostly=0.95)],
    "mobile_banking": not_null("mobile_id") + unique("reference_operation", mostly=0.99),
    "taux_change": not_null("taux_change_id")
    + [compound_unique("devise_source", "devise_cible", "date_taux"), positive("taux")],
    "beneficiaires": not_null("beneficiaire_id", "numero_compte", "client_id"),
    "alertes_fraude": not_null("alerte_id") + [in_set("niveau_risque", RISK_LEVELS)],
}


def _row_rule_exprs(rule: Rule):
    c = F.col(rule.columns[0])
    if rule.kind == "expect_not_null":
        return F.count(F.lit(1)), F.count_if(c.isNull())
    if rule.kind == "expect_between":
        return F.count(c), F.count_if(c <= F.lit(rule.min_value))
    if rule.kind == "expect_in_set":
        return F.count(c), F.count_if(~c.isin(list(rule.values)))
    raise ValueError(rule.kind)


def _unique_counts(df: DataFrame, rule: Rule) -> DataFrame:
    """(evaluated, unexpected) of a uniqueness rule: every copy of a repeated value is unexpected."""
    cols = list(rule.columns)
    if rule.kind == "expect_unique":
        present = F.col(cols[0]).isNotNull()
    else:
        present = F.lit(False)
        for c in cols:
            present = present | F.col(c).isNotNull()
    counts = df.filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return counts.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("evaluated"),
        F.coalesce(F.sum(F.when(F.col("__n") > 1, F.col("__n"))), F.lit(0)).cast("bigint").alias("unexpected"),
    )


def run_suite(df: DataFrame, table: str, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate one table's rules; one result row per rule."""
    spark = df.sparkSession
    parts: list[DataFrame] = []
    row_rules = [r for r in rules if r.kind not in ("expect_unique", "expect_compound_unique")]
    if row_rules:
        aggs = []
        for i, r in enumerate(row_rules):
            ev, un = _row_rule_exprs(r)
            aggs += [ev.cast("bigint").alias(f"e{i}"), un.cast("bigint").alias(f"u{i}")]
        one = df.agg(*aggs)
        results = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(r.kind).alias("rule"),
                F.lit(",".join(r.columns)).alias("columns"),
                F.col(f"e{i}").alias("evaluated"),
                F.col(f"u{i}").alias("unexpected"),
                F.lit(float(r.mostly)).alias("mostly"),
            )
            for i, r in enumerate(row_rules)
        ]
        # One row holds all counts; unfolding it keeps the table to a single scan.
        parts.append(one.select(F.inline(F.array(*results))))
    for r in rules:
        if r.kind in ("expect_unique", "expect_compound_unique"):
            parts.append(
                _unique_counts(df, r).select(
                    F.lit(table).alias("table_name"),
                    F.lit(r.kind).alias("rule"),
                    F.lit(",".join(r.columns)).alias("columns"),
                    "evaluated",
                    "unexpected",
                    F.lit(float(r.mostly)).alias("mostly"),
                )
            )
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Passes when the conforming share reaches ``mostly``, or nothing was evaluated.
    share = F.try_divide((F.col("evaluated") - F.col("unexpected")).cast("double"), F.col("evaluated").cast("double"))
    return out.withColumn("success", F.coalesce(share >= F.col("mostly"), F.lit(True)))


def run_suites(tables: dict[str, DataFrame], suites: dict[str, list[Rule]] = SOURCE_SUITES) -> DataFrame:
    """Apply every suite to its table; a failing rule stays in its suite's results."""
    out = None
    for name, rules in suites.items():
        if name not in tables:
            continue
        r = run_suite(tables[name], name, rules)
        out = r if out is None else out.unionByName(r)
    return out


# ---------------------------------------------------------------- gate and history


def quality_gate(results: DataFrame) -> DataFrame:
    """Per table: its rules, how many failed, and whether all passed."""
    return results.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if(~F.col("success")).alias("failed"),
        F.bool_and("success").alias("passed"),
    )


def gate_open(gate: DataFrame) -> bool:
    """True when every table passed; the only value brought to the driver is one boolean."""
    row = gate.agg(F.bool_and("passed").alias("ok")).first()
    return bool(row["ok"]) if row and row["ok"] is not None else True


def record_validation(spark: SparkSession, results: DataFrame, history_path: str, run_at) -> DataFrame:
    """Append one run's results to a stored history, partitioned by run time.

    Each run is its own partition, written with dynamic partition overwrite,
    so recording appends, and recording an existing ``run_at`` again replaces
    only that run's rows.
    """
    stamped = results.withColumn("run_at", F.lit(run_at).cast("timestamp"))
    stamped = stamped.withColumn("run_key", F.date_format("run_at", "yyyyMMdd'T'HHmmss"))
    (
        stamped.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_key")
        .parquet(history_path)
    )
    return read_history(spark, history_path)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    h = spark.read.parquet(history_path)
    return h.select("run_at", *[f.name for f in RESULT_SCHEMA.fields])


# ---------------------------------------------------------------- profile


def source_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, missing values, empty texts and distinct values of each column, from one scan per table.

    Distinct values are counted by sketches of 2**14 registers, off by about
    1 %.  No value of a column is part of the result.
    """
    out = None
    for name, df in tables.items():
        totals, rows = [F.count(F.lit(1)).alias("n")], []
        for i, field in enumerate(df.schema.fields):
            column, is_text = F.col(f"`{field.name}`"), isinstance(field.dataType, T.StringType)
            empty = F.count_if(column == "") if is_text else F.lit(None).cast("bigint")
            totals += [
                F.count_if(column.isNull()).alias(f"null_{i}"),
                empty.alias(f"empty_{i}"),
                F.hll_sketch_estimate(F.hll_sketch_agg(column.cast("string"), 14)).alias(f"distinct_{i}"),
            ]
            # Sketches leave empty texts out.
            distinct = F.col(f"distinct_{i}") + F.when(F.col(f"empty_{i}") > 0, 1).otherwise(0)
            rows.append(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.col("n").alias("nb_lignes"),
                    F.col(f"null_{i}").alias("nb_null"),
                    F.col(f"empty_{i}").alias("nb_vides"),
                    distinct.cast("bigint").alias("nb_distincts"),
                )
            )
        profile = df.agg(*totals).select(F.lit(name).alias("table_name"), F.inline(F.array(*rows)))
        out = profile if out is None else out.unionByName(profile)
    return out


# ---------------------------------------------------------------- gold model tests


def test_unique(df: DataFrame, column: str) -> DataFrame:
    """Each repeated non-NULL value with its count; the test passes when empty."""
    return df.filter(F.col(column).isNotNull()).groupBy(column).count().filter(F.col("count") > 1)


def test_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows holding NULL; the test passes when empty."""
    return df.filter(F.col(column).isNull())


GOLD_TESTS = (
    ("unique", "dim_clients", "client_id"),
    ("not_null", "dim_clients", "client_id"),
    ("unique", "dim_clients", "email"),
    ("unique", "dim_comptes", "compte_id"),
    ("not_null", "dim_comptes", "compte_id"),
    ("unique", "fact_transactions", "transaction_id"),
    ("not_null", "fact_transactions", "transaction_id"),
    ("not_null", "fact_transactions", "montant"),
)


def gold_model_tests(models: dict[str, DataFrame], tests=GOLD_TESTS) -> DataFrame:
    """One row per test with its failure count: repeated values, or NULL rows."""
    out = None
    for test, model, column in tests:
        df = models[model]
        failing = test_unique(df, column) if test == "unique" else test_not_null(df, column)
        row = failing.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(test).alias("test"),
            F.lit(model).alias("model"),
            F.lit(column).alias("column"),
            "failures",
            (F.col("failures") == 0).alias("success"),
        )
        out = row if out is None else out.unionByName(row)
    return out
