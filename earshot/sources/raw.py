"""The raw tables: landed event lines, two seed dimensions and their extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_EVENT_FILES_SCHEMA = T.StructType([
    T.StructField("data", T.StringType(), False),
    T.StructField("source_file_loaded_at", T.TimestampType()),
    T.StructField("source_file_name", T.StringType()),
])

USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("country", T.StringType()),
])

EPISODES_SCHEMA = T.StructType([
    T.StructField("episode_id", T.StringType()),
    T.StructField("podcast_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("duration_seconds", T.IntegerType()),
])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_event_files")


def raw_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_users")


def raw_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_episodes")


def user_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_extracts")


def episode_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "episode_extracts")
