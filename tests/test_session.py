from pyspark.sql import functions as F

from lakeledger.session import configure


def test_larger_shuffles_get_more_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    rows = configure(session).range(2_000_000).repartition("id")
    shares = [r["count"] for r in rows.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(shares) == 2_000_000
    assert max(shares) < 100_000
