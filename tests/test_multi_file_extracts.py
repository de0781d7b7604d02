"""A stream reads an extract that is a folder of part files like one that is a single file."""

from __future__ import annotations

import tempfile

from conftest import table_dir

from lakeledger.streaming.landing import land_stream, read_landed


def landed(spark, source, scratch):
    out = tempfile.mkdtemp(prefix="landed-", dir=scratch)
    land_stream(spark, source, "mouvements", f"{out}/good", f"{out}/bad", f"{out}/state").awaitTermination()
    return read_landed(spark, f"{out}/good").drop("ingestion_date")


def test_folder_and_file_land_alike(spark, scratch):
    single = table_dir("sf0.001")
    parts = tempfile.mkdtemp(prefix="parts-", dir=scratch)
    spark.read.parquet(f"{single}/mouvements.parquet").repartition(3).write.parquet(f"{parts}/mouvements.parquet")
    a, b = landed(spark, single, scratch), landed(spark, parts, scratch)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).isEmpty()
