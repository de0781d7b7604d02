"""Source constraints re-applied to whole tables.

Parquet enforces no keys, so the declared primary keys, unique keys, NOT
NULL columns, text lengths, foreign keys, defaults, cascading deletes and
update stamps of the operational database become table operators here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.schemas import NOW, SOURCE_TABLES, TODAY, TableSpec, compare_schema, foreign_keys, spec

AUDIT_COLUMNS = ("table_name", "constraint_type", "columns", "checked_rows", "violations")


# ---------------------------------------------------------------- constraints


def audit_constraints(df: DataFrame, table: TableSpec) -> DataFrame:
    """Violations of the declared primary key, unique keys, NOT NULL flags and text lengths.

    Row checks share one aggregate; each key check is one ``groupBy``.  A
    repeated key counts every row that holds it.
    """
    checks = []
    row_aggs = []
    for c in table.columns:
        if c.name not in df.columns:
            continue
        if c.not_null:
            row_aggs.append(("not_null", c.name, F.count_if(F.col(c.name).isNull())))
        if c.max_length is not None:
            row_aggs.append(("max_length", c.name, F.count_if(F.length(c.name) > c.max_length)))
    total = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[expr.alias(f"__v{i}") for i, (_, _, expr) in enumerate(row_aggs)],
    )
    if row_aggs:
        # One row holds all counts; unfolding it keeps the table to a single scan.
        counts = [
            F.struct(
                F.lit(table.name).alias("table_name"),
                F.lit(kind).alias("constraint_type"),
                F.lit(col).alias("columns"),
                F.col("__rows").alias("checked_rows"),
                F.col(f"__v{i}").cast("bigint").alias("violations"),
            )
            for i, (kind, col, _) in enumerate(row_aggs)
        ]
        checks.append(total.select(F.inline(F.array(*counts))))
    keys = [("primary_key", (table.key,))] + [("unique", u) for u in table.unique]
    for kind, cols in keys:
        if any(c not in df.columns for c in cols):
            continue
        present = F.lit(True) if kind == "primary_key" else F.lit(False)
        for c in cols:
            present = (present & F.col(c).isNotNull()) if kind == "primary_key" else (present | F.col(c).isNotNull())
        counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).withColumn("__present", present)
        bad = F.when(~F.col("__present"), F.col("__n")).when(F.col("__n") > 1, F.col("__n")).otherwise(0)
        if kind == "unique":
            bad = F.when(F.col("__present") & (F.col("__n") > 1), F.col("__n")).otherwise(0)
        checks.append(
            counts.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("checked_rows"),
                F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violations"),
            ).select(
                F.lit(table.name).alias("table_name"),
                F.lit(kind).alias("constraint_type"),
                F.lit(",".join(cols)).alias("columns"),
                "checked_rows",
                "violations",
            )
        )
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        a = audit_constraints(df, spec(name))
        out = a if out is None else out.unionByName(a)
    return out


# ---------------------------------------------------------------- foreign keys


def find_orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent row."""
    keys = parent.select(F.col(parent_key).alias("__pk")).distinct()
    return child.filter(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("__pk"), "left_anti")


def orphan_report(tables: dict[str, DataFrame], fks=None) -> DataFrame:
    """Per declared foreign key: non-NULL references and how many have no parent.

    References are first reduced to one row per key value with its count, so
    the anti-join sees distinct keys, even when one parent is referenced by a
    large share of the rows.
    """
    out = None
    for child, column, parent in fks or foreign_keys():
        if child not in tables or parent not in tables:
            continue
        refs = (
            tables[child]
            .filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("__fk"))
            .agg(F.count(F.lit(1)).alias("__n"))
        )
        pk = spec(parent).key
        parents = tables[parent].select(F.col(pk).alias("__fk")).distinct().withColumn("__found", F.lit(True))
        j = refs.join(parents, "__fk", "left")
        row = j.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("non_null_rows"),
            F.coalesce(F.sum(F.when(F.col("__found").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias(
                "orphan_rows"
            ),
        ).select(
            F.lit(child).alias("child_table"),
            F.lit(column).alias("fk_column"),
            F.lit(parent).alias("parent_table"),
            "non_null_rows",
            "orphan_rows",
        )
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------- defaults


def _default_value(col, at):
    if col.default is None:
        return F.lit(None).cast(col.dtype)
    if col.default == NOW:
        return (F.current_timestamp() if at is None else F.lit(at)).cast(col.dtype)
    if col.default == TODAY:
        return (F.current_date() if at is None else F.lit(at)).cast(col.dtype)
    return F.lit(col.default).cast(col.dtype)


def apply_defaults(df: DataFrame, table: TableSpec, at=None) -> DataFrame:
    """The declared columns in order; absent ones get their default, explicit NULLs stay."""
    return df.select(
        *[
            (F.col(c.name).cast(c.dtype) if c.name in df.columns else _default_value(c, at)).alias(c.name)
            for c in table.columns
        ]
    )


# ---------------------------------------------------------------- schema check


def schema_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Each table against its full declared schema, its row count and the overdraft rule.

    Schema comparison happens on the driver from metadata; the counts come
    from one aggregate per table.
    """
    out = None
    for name, df in tables.items():
        s = spec(name)
        diff = compare_schema(df.schema, list(s.columns))
        if name == "comptes":
            failures = F.count_if(F.col("solde") < -F.col("decouvert_autorise"))
        else:
            failures = F.lit(0)
        row = df.agg(F.count(F.lit(1)).alias("nb_lignes"), failures.cast("bigint").alias("rule_failures")).select(
            F.lit(name).alias("table_name"),
            F.lit(len(s.columns)).cast("int").alias("columns_expected"),
            F.lit(len(diff.missing)).cast("int").alias("columns_missing"),
            F.lit(len(diff.extra)).cast("int").alias("columns_extra"),
            F.lit(len(diff.wrong_type)).cast("int").alias("columns_wrong_type"),
            "nb_lignes",
            "rule_failures",
            (F.lit(diff.ok) & (F.col("nb_lignes") > 0)).alias("passed"),
        )
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------- cascade delete


def cascade_delete(tables: dict[str, DataFrame], roots: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Remove root rows and, transitively, every row whose foreign key names a removed row.

    ``roots`` maps a table to the rows to delete from it.  The declared
    foreign keys form a graph without cycles, so visiting tables parents
    first reaches the fixpoint in one pass.  Returns (pruned, deleted) frames
    per table.  NULL and orphan keys delete nothing.
    """
    deleted_keys: dict[str, DataFrame] = {}
    pruned: dict[str, DataFrame] = {}
    deleted: dict[str, DataFrame] = {}
    for name in SOURCE_TABLES:
        if name not in tables:
            continue
        df = tables[name]
        key = spec(name).key
        parts = []
        if name in roots:
            parts.append(roots[name].select(F.col(key).alias("__k")))
        for fk in spec(name).foreign_keys:
            if fk.parent in deleted_keys:
                hit = df.join(deleted_keys[fk.parent], F.col(fk.column) == F.col("__pk"), "left_semi")
                parts.append(hit.select(F.col(key).alias("__k")))
        if parts:
            keys = parts[0]
            for p in parts[1:]:
                keys = keys.unionByName(p)
            keys = keys.distinct()
            deleted_keys[name] = keys.select(F.col("__k").alias("__pk"))
            deleted[name] = df.join(keys, F.col(key) == F.col("__k"), "left_semi")
            pruned[name] = df.join(keys, F.col(key) == F.col("__k"), "left_anti")
        else:
            deleted[name] = df.limit(0)
            pruned[name] = df
    return pruned, deleted


# ---------------------------------------------------------------- keyed updates


def apply_updates(df: DataFrame, changes: DataFrame, key: str, at, stamp_col: str = "date_modification") -> DataFrame:
    """Replace rows matched by key with their change and stamp ``stamp_col`` = ``at``.

    Identical repeated changes act once.  Change rows whose key is absent are
    ignored.  A stamp is set even where no value differs.
    """
    cols = df.columns
    ch = changes.select(*cols).distinct()
    ch = ch.select(*[F.col(c).alias(f"__new_{c}") for c in cols])
    j = df.join(ch, F.col(key) == F.col(f"__new_{key}"), "left")
    hit = F.col(f"__new_{key}").isNotNull()
    out = []
    for c in cols:
        if c == stamp_col:
            out.append(F.when(hit, F.lit(at).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        elif c == key:
            out.append(F.col(c))
        else:
            out.append(F.when(hit, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c))
    return j.select(*out)

