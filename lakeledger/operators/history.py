"""Versions of rows across full loads: what a row was, from when and until when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_versions(load: DataFrame, at: dt.datetime) -> DataFrame:
    """The history after the first load: every row is valid from then on."""
    return load.distinct().withColumns({"valide_du": F.lit(at).cast("timestamp"), "valide_au": F.lit(None).cast("timestamp")})


def next_versions(current: DataFrame, load: DataFrame, key: str, at: dt.datetime) -> DataFrame:
    """Versions after another load: those that go on, end or begin with it, and whether they ``changed``.

    ``current`` holds the versions without an end.  A version ends when its
    row differs in any column, NULL being equal to NULL, or is missing from
    the load; a row that returns begins a new one.  Both sides have one row
    per key, apart from repeated copies in the load.
    """
    columns = load.columns
    before = current.select(F.col(key).alias("k"), "valide_du", F.struct(*columns).alias("old"))
    after = load.distinct().select(F.col(key).alias("k"), F.struct(*columns).alias("new"))
    now, none = F.lit(at).cast("timestamp"), F.lit(None).cast("timestamp")

    def version(row, start, end, changed):
        return F.struct(row.alias("row"), start.alias("valide_du"), end.alias("valide_au"), F.lit(changed).alias("changed"))

    ended = F.when(F.col("old").isNotNull(), version(F.col("old"), F.col("valide_du"), now, True))
    begun = F.when(F.col("new").isNotNull(), version(F.col("new"), now, none, True))
    same = F.col("old").eqNullSafe(F.col("new"))
    versions = F.when(same, F.array(version(F.col("old"), F.col("valide_du"), none, False))).otherwise(
        F.array_compact(F.array(ended, begun))
    )
    return before.join(after, "k", "full").select(F.inline(versions)).select("row.*", "valide_du", "valide_au", "changed")
