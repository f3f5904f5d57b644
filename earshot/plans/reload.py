"""Reload the three raw tables from event files and seed CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.sources.landing import land_event_files
from earshot.sources.raw import EPISODES_SCHEMA, USERS_SCHEMA
from earshot.sources.seeds import read_seed_csv
from earshot.sources.tables import TableStore


def reload_raw_tables(spark: SparkSession, event_files: Sequence[str], users_csv: str, episodes_csv: str,
                      store: TableStore) -> DataFrame:
    """Empty the raw event, user and episode tables and load them again (a
    missing table is created). Returns (table, rows) after the reload."""
    empty = spark.createDataFrame([], "data string, source_file_loaded_at timestamp, source_file_name string")
    store.save(empty, "raw_event_files")
    store.save(empty, "dead_letters")
    land_event_files(spark, event_files, store)
    store.save(read_seed_csv(spark, users_csv, USERS_SCHEMA), "raw_users")
    store.save(read_seed_csv(spark, episodes_csv, EPISODES_SCHEMA), "raw_episodes")
    counts = [store.load(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "rows")
              for t in ("raw_event_files", "raw_users", "raw_episodes")]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
