"""The stored layers: bronze ingestion, silver build, gold build and the nightly refresh.

Each layer table is written whole, replacing the previous one, so running a
step again with the same inputs and clock gives the same tables; a run
stopped half-way is repaired by running it again.  Row counts are taken
while writing (``DataFrame.observe``), not by scanning again.  A failing
table does not stop the others: every table is tried, the report is built,
and then the run fails if anything failed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.operators import cleaning, models, quality
from lakeledger.operators.exports import without_secrets
from lakeledger.plans import gold as gold_sql
from lakeledger.plans import reports
from lakeledger.plans import silver as silver_sql
from lakeledger.schemas import SOURCE_TABLES
from lakeledger.session import configure
from lakeledger.sources.files import read_declared, read_source
from lakeledger.sources.lakehouse import Lakehouse

AS_OF = cleaning.DEFAULT_AS_OF


class RefreshFailed(RuntimeError):
    """A step that some tables failed; ``errors`` says why, by table."""

    def __init__(self, step: str, failed: list[str], report: DataFrame, errors: dict[str, str] | None = None):
        reasons = "".join(f"; {t}: {e[:300]}" for t, e in (errors or {}).items())
        super().__init__(f"{step}: failed tables {failed}{reasons}")
        self.failed = failed
        self.errors = errors or {}
        self.report = report


def _clock(at):
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def _write_counted(lake: Lakehouse, df: DataFrame, layer: str, table: str) -> int:
    obs = Observation(f"{layer}_{table}")
    lake.write(df.observe(obs, F.count(F.lit(1)).alias("n")), layer, table)
    return int(obs.get["n"])


# ---------------------------------------------------------------- bronze


INGEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def ingest_bronze(
    spark: SparkSession,
    source_dir: str,
    lake: Lakehouse,
    tables=None,
    at=None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Copy each source extract, read with its declared schema, to ``bronze.<table>``."""
    configure(spark)
    rows, errors = [], {}
    for t in tables or SOURCE_TABLES:
        try:
            df = read_declared(spark, source_dir, t)
            n_read = df.count()
            n_written = _write_counted(lake, df.withColumn("ingestion_date", _clock(at)), "bronze", t)
            rows.append((t, n_read, n_written, "OK"))
        except Exception as error:
            errors[t] = str(error)
            rows.append((t, None, None, "FAILED"))
    report = spark.createDataFrame(rows, INGEST_SCHEMA)
    failed = [r[0] for r in rows if r[3] != "OK"]
    if failed and raise_on_failure:
        raise RefreshFailed("bronze", failed, report, errors)
    return report


# ---------------------------------------------------------------- silver


SILVER_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_out", T.LongType()),
        T.StructField("rows_removed", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def build_silver(
    spark: SparkSession,
    lake: Lakehouse,
    tables=None,
    as_of=AS_OF,
    at=None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Clean each bronze table with its rules into ``silver.<table>``, stamped with ``silver_date``."""
    configure(spark)
    rows, errors = [], {}
    for t in tables or SOURCE_TABLES:
        try:
            bronze = lake.read("bronze", t)
            n_in = bronze.count()
            silver = cleaning.cleaner_for(t, as_of).clean(bronze).withColumn("silver_date", _clock(at))
            n_out = _write_counted(lake, silver, "silver", t)
            rows.append((t, n_in, n_out, n_in - n_out, "OK"))
        except Exception as error:
            errors[t] = str(error)
            rows.append((t, None, None, None, "FAILED"))
    report = spark.createDataFrame(rows, SILVER_SCHEMA)
    failed = [r[0] for r in rows if r[4] != "OK"]
    if failed and raise_on_failure:
        raise RefreshFailed("silver", failed, report, errors)
    return report


# ---------------------------------------------------------------- gold

# Staged tables: the silver tables a gold model or an analyst reads through a view.
STAGED = (
    "titulaires",
    "comptes",
    "cartes",
    "mouvements",
    "paiements",
    "virements",
    "credits",
    "operations_atm",
    "mobile_banking",
    "beneficiaires",
    "alertes_fraude",
)

# Gold tables and the staged tables each is built from.
GOLD_INPUTS = {
    "dim_clients": ("titulaires",),
    "dim_comptes": ("comptes",),
    "dim_dates": (),
    "fact_transactions": ("mouvements", "comptes"),
    "fact_paiements": ("paiements",),
    "fact_virements": ("virements",),
    "kpi_revenus_mensuels": ("mouvements", "comptes"),
    "kpi_croissance_clients": ("titulaires",),
    "kpi_alertes_fraude": ("alertes_fraude",),
}

GOLD_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("nb_lignes", T.LongType())])


def publish_staging(spark: SparkSession, lake: Lakehouse, tables=STAGED, skip=()) -> dict[str, DataFrame]:
    """Session views ``stg_<table>`` over silver: source columns in order, then ``silver_date``."""
    views = {}
    for t in tables:
        if t in skip:
            continue
        stg = models.staging(lake.read("silver", t), t)
        lake.publish_view(stg, f"stg_{t}")
        views[t] = spark.table(f"stg_{t}")
    return views


def gold_frames(spark: SparkSession, stg: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The nine gold models over the staging views (lazy)."""
    out: dict[str, DataFrame] = {"dim_dates": models.dim_dates(spark)}
    if "titulaires" in stg:
        out["dim_clients"] = models.dim_clients(stg["titulaires"])
        out["kpi_croissance_clients"] = models.kpi_croissance_clients(out["dim_clients"])
    if "comptes" in stg:
        out["dim_comptes"] = models.dim_comptes(stg["comptes"])
    if "mouvements" in stg and "comptes" in stg:
        out["fact_transactions"] = models.fact_transactions(stg["mouvements"], stg["comptes"])
        out["kpi_revenus_mensuels"] = models.kpi_revenus_mensuels(out["fact_transactions"])
    if "paiements" in stg:
        out["fact_paiements"] = models.fact_paiements(stg["paiements"])
    if "virements" in stg:
        out["fact_virements"] = models.fact_virements(stg["virements"])
    if "alertes_fraude" in stg:
        out["kpi_alertes_fraude"] = models.kpi_alertes_fraude(stg["alertes_fraude"])
    return out


def build_gold(spark: SparkSession, lake: Lakehouse, skip_sources=()) -> DataFrame:
    """Publish the staging views and write the gold tables whose inputs are available."""
    configure(spark)
    stg = publish_staging(spark, lake, skip=skip_sources)
    frames = gold_frames(spark, stg)
    rows = []
    for name, inputs in GOLD_INPUTS.items():
        if any(i in skip_sources for i in inputs) or name not in frames:
            continue
        rows.append((name, _write_counted(lake, frames[name], "gold", name)))
    return spark.createDataFrame(rows, GOLD_SCHEMA)


# Gold models built from another gold model, as it is stored.
GOLD_READS = {
    "kpi_revenus_mensuels": ("fact_transactions", models.kpi_revenus_mensuels),
    "kpi_croissance_clients": ("dim_clients", models.kpi_croissance_clients),
}

TESTED_SCHEMA = "table_name string, nb_lignes bigint, nb_tests bigint, nb_echecs bigint, statut string"


def build_and_test_gold(spark: SparkSession, lake: Lakehouse, select=None, raise_on_failure: bool = True) -> DataFrame:
    """Build the selected gold models, all by default, and test each before others are built on it.

    A model whose own input failed is skipped, and its stored table kept.
    Tables that aren't selected stay as they are.  The run fails after all
    models were tried if one of them failed; the error holds the report.
    """
    configure(spark)
    wanted = list(GOLD_INPUTS if select is None else select)
    if unknown := {*wanted} - {*GOLD_INPUTS}:
        raise ValueError(f"no such gold models: {sorted(unknown)}")
    rows, errors, broken = [], {}, set()
    # The order of GOLD_INPUTS puts models before those that read them.
    for name in (n for n in GOLD_INPUTS if n in wanted):
        tests = [t for t in quality.GOLD_TESTS if t[1] == name]
        source, model = GOLD_READS.get(name, (None, None))
        if source in broken:
            broken.add(name)
            rows.append((name, None, len(tests), None, "IGNORE"))
            continue
        try:
            if source:
                frame = model(lake.read("gold", source))
            else:
                frame = gold_frames(spark, publish_staging(spark, lake, GOLD_INPUTS[name]))[name]
            n = _write_counted(lake, frame, "gold", name)
            results = quality.gold_model_tests({name: lake.read("gold", name)}, tests).collect() if tests else []
            failed = [f"{r['test']} {r['column']}" for r in results if not r["success"]]
            rows.append((name, n, len(tests), len(failed), "ECHEC" if failed else "OK"))
            if failed:
                errors[name] = ", ".join(failed)
        except Exception as error:
            errors[name] = str(error)
            rows.append((name, None, len(tests), None, "ECHEC"))
        if name in errors:
            broken.add(name)
    report = spark.createDataFrame(rows, TESTED_SCHEMA)
    if errors and raise_on_failure:
        raise RefreshFailed("gold", list(errors), report, errors)
    return report


# ---------------------------------------------------------------- nightly refresh

REFRESH_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("nb_lignes", T.LongType()),
    ]
)


def nightly_refresh(spark: SparkSession, source_dir: str, lake: Lakehouse, as_of=AS_OF, at=None) -> DataFrame:
    """Bronze, then silver, then gold, with one ``as_of`` and one load clock.

    A table that failed upstream is skipped downstream; gold models whose
    inputs failed are not rebuilt.  Rerunning with the same inputs and
    ``as_of`` rewrites every table to the same contents.
    """
    at = at if at is not None else dt.datetime.combine(as_of, dt.time(), tzinfo=dt.timezone.utc)
    bronze = ingest_bronze(spark, source_dir, lake, at=at, raise_on_failure=False).collect()
    ok_bronze = [r.table_name for r in bronze if r.status == "OK"]
    silver = build_silver(spark, lake, ok_bronze, as_of, at, raise_on_failure=False).collect()
    ok_silver = {r.table_name for r in silver if r.status == "OK"}
    gold = build_gold(spark, lake, skip_sources=[t for t in STAGED if t not in ok_silver]).collect()
    rows = [("bronze", r.table_name, r.rows_written) for r in bronze if r.status == "OK"]
    rows += [("silver", r.table_name, r.rows_out) for r in silver if r.status == "OK"]
    rows += [("gold", r.table_name, r.nb_lignes) for r in gold]
    report = spark.createDataFrame(rows, REFRESH_SCHEMA)
    failed = [r.table_name for r in bronze if r.status != "OK"] + [r.table_name for r in silver if r.status != "OK"]
    if failed:
        raise RefreshFailed("nightly", failed, report)
    return report


# ---------------------------------------------------------------- gated silver


def gated_silver(spark: SparkSession, source_dir: str, lake: Lakehouse, as_of=AS_OF, at=None) -> DataFrame:
    """Evaluate the source suites first; build silver only when every rule passes.

    When the gate is closed nothing in ``silver`` is written or replaced, so
    the previous silver stays.  Returns the gate report.
    """
    raw = {t: read_source(spark, source_dir, t) for t in SOURCE_TABLES}
    results = quality.run_suites(raw)
    gate = quality.quality_gate(results)
    if quality.gate_open(gate):
        build_silver(spark, lake, as_of=as_of, at=at)
    return gate


# ---------------------------------------------------------------- quarantine


def store_quarantine(spark: SparkSession, source_dir: str, lake: Lakehouse, as_of=AS_OF) -> DataFrame:
    """Write every rejected row with its first failed rule to ``quarantine.rejects``."""
    out = None
    for table, cleaner in cleaning.cleaners(as_of).items():
        q = cleaner.quarantine(read_source(spark, source_dir, table))
        out = q if out is None else out.unionByName(q)
    lake.write(out, "quarantine", "rejects")
    return lake.read("quarantine", "rejects")


def export_cards(lake: Lakehouse, cards: DataFrame) -> DataFrame:
    """Write a card table without its secrets."""
    lake.write(without_secrets(cards), "gold", "cartes_export")
    return lake.read("gold", "cartes_export")


# ---------------------------------------------------------------- entry points
#
# Each takes a SparkSession and a source extract directory, stores its
# tables in a new lakehouse under the session's shared checkpoint folder,
# and returns its report.


def run_ingest_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_bronze(spark, source_dir, Lakehouse.fresh(spark))


def run_build_silver(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    lake = Lakehouse.fresh(spark)
    ingest_bronze(spark, source_dir, lake)
    return build_silver(spark, lake, as_of=as_of)


def run_build_gold(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    lake = Lakehouse.fresh(spark)
    ingest_bronze(spark, source_dir, lake)
    build_silver(spark, lake, as_of=as_of)
    return build_gold(spark, lake)


def run_build_and_test_gold(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    lake = Lakehouse.fresh(spark)
    ingest_bronze(spark, source_dir, lake)
    build_silver(spark, lake, as_of=as_of)
    return build_and_test_gold(spark, lake)


def run_nightly_refresh(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    return nightly_refresh(spark, source_dir, Lakehouse.fresh(spark), as_of)


def run_quality_gate(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    lake = Lakehouse.fresh(spark)
    ingest_bronze(spark, source_dir, lake)
    return gated_silver(spark, source_dir, lake, as_of)


# Reference SQL (DuckDB) for the gate report over the source rule results.
QUALITY_GATE_SQL = f"""
SELECT table_name, count(*) AS rules, count(*) FILTER (WHERE NOT success) AS failed,
       count(*) FILTER (WHERE NOT success) = 0 AS passed
FROM ({reports.RUN_SOURCE_SUITES_SQL})
GROUP BY table_name
"""


def run_store_quarantine(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    return store_quarantine(spark, source_dir, Lakehouse.fresh(spark), as_of)


def run_validation_history(spark: SparkSession, source_dir: str, runs=None) -> DataFrame:
    """Record the source suite results for each run time in ``runs``, in order."""
    runs = runs or [
        dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc),
        dt.datetime(2025, 9, 2, tzinfo=dt.timezone.utc),
        dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc),
    ]
    lake = Lakehouse.fresh(spark)
    raw = {t: read_source(spark, source_dir, t) for t in SOURCE_TABLES}
    history = lake.path("quality", "validation_history")
    out = None
    for run_at in runs:
        results = quality.run_suites(raw)
        out = quality.record_validation(spark, results, history, run_at)
    return out


# Reference SQL (DuckDB) for the layer reports.  Bronze keeps every extract
# row; silver keeps the cleaners' rows; gold holds the census tables and the
# 2,557-day calendar.
INGEST_BRONZE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) AS rows_written, 'OK' AS status FROM {t}"
    for t in SOURCE_TABLES
)

BUILD_SILVER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_in, "
    f"(SELECT count(*) FROM ({getattr(silver_sql, f'CLEAN_{t.upper()}_SQL')})) AS rows_out, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM ({getattr(silver_sql, f'CLEAN_{t.upper()}_SQL')})) "
    f"AS rows_removed, 'OK' AS status"
    for t in SOURCE_TABLES
)

BUILD_GOLD_SQL = f"""
SELECT t AS table_name, n AS nb_lignes FROM ({gold_sql.TABLE_CENSUS_SQL})
UNION ALL SELECT 'dim_dates', 2557
"""

BUILD_AND_TEST_GOLD_SQL = f"""
SELECT table_name, nb_lignes, count(model) AS nb_tests, count(model) FILTER (WHERE NOT success) AS nb_echecs,
       CASE WHEN count(model) FILTER (WHERE NOT success) > 0 THEN 'ECHEC' ELSE 'OK' END AS statut
FROM ({BUILD_GOLD_SQL}) LEFT JOIN ({reports.GOLD_MODEL_TESTS_SQL}) ON model = table_name
GROUP BY ALL
"""

NIGHTLY_REFRESH_SQL = f"""
SELECT 'bronze' AS layer, table_name, rows_written AS nb_lignes FROM ({INGEST_BRONZE_SQL})
UNION ALL SELECT 'silver', table_name, rows_out FROM ({BUILD_SILVER_SQL})
UNION ALL SELECT 'gold', table_name, nb_lignes FROM ({BUILD_GOLD_SQL})
"""
