"""Named Parquet tables under one root folder, plus temporary views.

Marts, dimensions and the fact are stored tables, rebuilt in full with
Spark's overwrite mode; staging and sessions are views. A root is a folder on
shared storage (for jobs, one under ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class TableStore:
    """Parquet tables ``<root>/<name>`` read and written through Spark."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # A partitioned table without rows has no files to read its columns from.
        self.schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str, partition_by: Sequence[str] = (),
             options: dict[str, str] | None = None) -> DataFrame:
        """Replace the table with ``df`` and return the stored table."""
        writer = df.write.mode("overwrite").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self.schemas[name] = df.schema
        return self.load(name)

    def append(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        """Append rows, creating the table when absent."""
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self.schemas.setdefault(name, df.schema)

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: Sequence[str]) -> None:
        """Replace only the partitions ``df`` has rows for; others keep their files."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))
        self.schemas.setdefault(name, df.schema)

    def load(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(self.schemas[name]) if name in self.schemas else self.spark.read
        return reader.parquet(self.path(name))

    def load_or_empty(self, name: str, schema: str) -> DataFrame:
        """The table, or an empty frame with ``schema`` (DDL) when nothing has
        been written to it yet (for example a stream whose batches all had no
        rows for this output)."""
        return self.load(name) if self.exists(name) else self.spark.createDataFrame([], schema)

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name))
            return True
        except AnalysisException:
            # The folder is absent or holds no table yet.
            return False


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a temporary view that SQL can query by name."""
    df.createOrReplaceTempView(name)
    return df
