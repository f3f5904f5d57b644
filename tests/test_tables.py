"""Partition-level replacement, which makes replayed batches harmless."""

import tempfile

from pyspark.sql import functions as F

from earshot.sources.tables import TableStore


def test_rewriting_a_batch_partition_replaces_only_it(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tables-"))
    rows = spark.range(5).withColumn("v", F.col("id") * 2)
    store.overwrite_partitions(rows.withColumn("batch_id", F.lit(1)), "t", ("batch_id",))
    store.overwrite_partitions(rows.withColumn("batch_id", F.lit(2)), "t", ("batch_id",))
    # Batch 2 replayed, this time with fewer rows: only its partition changes.
    store.overwrite_partitions(rows.where("id < 2").withColumn("batch_id", F.lit(2)), "t", ("batch_id",))
    counts = {r["batch_id"]: r["count"] for r in store.load("t").groupBy("batch_id").count().collect()}
    assert counts == {1: 5, 2: 2}


def test_exists_and_save_replace(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tables-"))
    assert not store.exists("t")
    store.save(spark.range(3), "t")
    assert store.exists("t") and store.load("t").count() == 3
    store.save(spark.range(1), "t")
    assert store.load("t").count() == 1
