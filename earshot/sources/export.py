"""CSV export of the KPI marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Quotes are doubled inside quoted fields, and spaces stay as they are. The header is a
# row of the first file, so none of the files has one of its own.
EXPORT_CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV under ``path``, replacing an earlier export.

    Many tasks write the rows in parallel. The files joined in name order are
    one CSV text with a single header line.
    """
    header = df.sparkSession.range(0, 1, 1, 1).select(*[F.lit(c).alias(c) for c in df.columns])
    rows = df.select(*[F.col(c).cast("string") for c in df.columns])
    header.union(rows).write.mode("overwrite").options(**EXPORT_CSV_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """The header line of an export, and its records as text."""
    options = EXPORT_CSV_OPTIONS | {"multiLine": "true"}
    files = spark.read.text(path)
    first = files.select(F.min("_metadata.file_path")).first()[0]
    header = files.where(F.col("_metadata.file_path") == first).first()[0]
    columns = header.split(",")
    records = spark.read.options(**options).schema(", ".join(f"`{c}` string" for c in columns)).csv(path)
    is_header = F.lit(True)
    for c in columns:
        is_header = is_header & F.col(c).eqNullSafe(F.lit(c))
    return header, records.where(~is_header)


def export_csv_by(df: DataFrame, column: str, path: str) -> DataFrame:
    """Write ``df`` as one CSV export for each value of ``column``, and return what reads back.

    Each value has a folder of its own, named by a hash since values may hold any text or differ
    only in case. All earlier exports under ``path`` are replaced, also those of values now gone.
    CSV can't tell a missing text from an empty one, so both read back as empty.
    """
    options = EXPORT_CSV_OPTIONS | {"header": "true", "quoteAll": "true", "multiLine": "true"}
    folders = df.withColumn("export", F.sha2(F.col(column), 256))
    (folders.hint("rebalance", "export").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .options(**options).partitionBy("export").csv(path))
    return df.sparkSession.read.options(**options).schema(folders.schema).csv(path).select(*df.columns).na.fill("")
