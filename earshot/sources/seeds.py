"""Seed dimensions as header CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV dialect of the seed files: header line, '"' quotes doubled inside quoted
# fields, fields may span lines, an empty unquoted field is NULL.
SEED_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def read_seed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a seed CSV with a declared schema; a malformed line fails the load."""
    return spark.read.options(**SEED_CSV_OPTIONS).schema(schema).csv(path)


def load_seed(spark: SparkSession, path: str, schema: T.StructType, store, name: str):
    """Replace the seed table ``name`` in ``store`` with the CSV at ``path``."""
    return store.save(read_seed_csv(spark, path, schema), name)
