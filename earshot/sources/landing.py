"""Landing JSON-lines event files into the append-only raw table.

Each file given is one *load*: its usable lines are appended with the file's
base name and a load time that is the same for all of its lines and later
for later loads. Whitespace-only lines are skipped; lines that are not one
JSON value go to a dead-letter table instead of failing the load. Lines keep
their text exactly, without the line terminator (LF or CR LF).

All files of a call are read by one distributed scan; nothing passes through
the driver except the list of paths.
"""

from __future__ import annotations

import datetime as dt
import os
import posixpath
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions.payload import strip_trailing_cr
from earshot.operators.staging import (
    RAW_COLUMNS,
    classify_lines,
    dead_letters_from_classified,
    landed_from_classified,
)
from earshot.sources.tables import TableStore
from earshot.sources.versions import VersionedTables, merge_small_parts

#: Files that become visible together, with their entries in the log.
FILES_PER_STEP = 10_000


def _plain_path(path: str) -> str:
    """The path component of a given file path or URI (scheme and authority
    dropped), the form ``read_event_lines`` reports."""
    parsed = urlparse(path)
    if parsed.scheme == "":
        return os.path.abspath(path)
    return parsed.path


def _decoded(col):
    """URL-decode a path Spark reports, keeping '+' literal."""
    return F.url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))


def read_event_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per line of each distinct file: data, the file's base name and
    its path component. Lines end with LF or CR LF; a CR elsewhere is part of its line."""
    lines = spark.read.text(sorted(set(paths)), lineSep="\n")
    # Keep only the path component: schemes and authorities are spelled in
    # several ways (file:/x, file:///x, hdfs://host:port/x).
    path = F.regexp_replace(_decoded(F.col("_metadata.file_path")), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return lines.select(strip_trailing_cr("value").alias("data"),
                        _decoded(F.col("_metadata.file_name")).alias("source_file_name"),
                        path.alias("__path"))


def stamp_loads(spark: SparkSession, lines: DataFrame, loads: Sequence[str], loaded_at: dt.datetime) -> DataFrame:
    """Give the lines of the i-th load the time ``loaded_at + i`` microseconds.

    The path-to-load table has one row per given path, so its size is known
    before the join and it is broadcast. A file listed twice is read once and
    its lines joined to both of its loads.
    """
    order = spark.createDataFrame([(_plain_path(p), i) for i, p in enumerate(loads)], "__path string, __load int")
    stamped = lines.join(F.broadcast(order), "__path", "left").withColumn(
        "__load", F.when(F.col("__load").isNull(), F.raise_error(F.concat(F.lit("line from a file not in the load "
                                                                                  "list: "), F.col("__path"))))
        .otherwise(F.col("__load")))
    base = F.lit(loaded_at if loaded_at.tzinfo else loaded_at.replace(tzinfo=dt.timezone.utc))
    load_time = F.timestamp_micros(F.unix_micros(base) + F.col("__load"))
    return stamped.select("data", load_time.alias("source_file_loaded_at"), "source_file_name")


def land_event_files(spark: SparkSession, loads: Sequence[str], store: TableStore,
                     table: str = "raw_event_files", dead_letter_table: str = "dead_letters",
                     loaded_at: dt.datetime | None = None) -> DataFrame:
    """Append the usable lines of each file to ``table`` (created when absent),
    divert non-JSON lines to ``dead_letter_table``, and return the row count of
    each load: (source_file_name, source_file_loaded_at, rows).

    ``loads`` lists the files in load order; a path listed twice is loaded twice.
    """
    if not loads:
        return spark.createDataFrame([], "source_file_name string, source_file_loaded_at timestamp, rows long")
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    stamped = stamp_loads(spark, read_event_lines(spark, loads), loads, loaded_at).select(*RAW_COLUMNS)
    # Both appends read the labelled lines; keep them so the files are read once.
    classified = classify_lines(stamped).select(*RAW_COLUMNS, "line_kind").persist()
    store.append(dead_letters_from_classified(classified), dead_letter_table)
    store.append(landed_from_classified(classified), table)
    classified.unpersist()
    lo = loaded_at if loaded_at.tzinfo else loaded_at.replace(tzinfo=dt.timezone.utc)
    hi = lo + dt.timedelta(microseconds=len(loads))
    landed = store.load(table).where(F.col("source_file_loaded_at").between(F.lit(lo), F.lit(hi)))
    counts = landed.groupBy("source_file_loaded_at").agg(F.count(F.lit(1)).alias("landed"))
    given = [(posixpath.basename(_plain_path(path)), lo + dt.timedelta(microseconds=i)) for i, path in enumerate(loads)]
    return (spark.createDataFrame(given, "source_file_name string, source_file_loaded_at timestamp")
            .join(counts, "source_file_loaded_at", "left")
            .select("source_file_name", "source_file_loaded_at", F.coalesce("landed", F.lit(0)).cast("long").alias("rows")))


def land_logged(tables: VersionedTables, files: Sequence[str], load: str, loaded_at: dt.datetime | None = None,
                files_per_step: int = FILES_PER_STEP) -> None:
    """Land the lines of each file once for each ``load``, however often the call is repeated.

    Files land in steps. A step adds their lines to ``raw_event_files`` and ``dead_letters`` and the
    files to the log ``file_loads``, all at once. If a load breaks off, repeat it under the same name: it
    goes on after the last whole step. Landing the same files under another name adds their
    lines again. ``files`` are in load order, each path once.
    """
    spark = tables.spark
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    version = tables.latest()
    # At most as many rows as the load has files, whose names are here anyway.
    done = {row[0] for row in tables.read("file_loads", version).where(F.col("load") == load).select("path").collect()} \
        if "file_loads" in version.schemas else set()
    left = [(n, path) for n, path in enumerate(dict.fromkeys(files)) if _plain_path(path) not in done]
    for start in range(0, len(left), files_per_step):
        step = left[start:start + files_per_step]
        paths, first = [path for _, path in step], loaded_at + dt.timedelta(microseconds=step[0][0])
        lines = stamp_loads(spark, read_event_lines(spark, paths), paths, first).select(*RAW_COLUMNS)
        labelled = classify_lines(lines).select(*RAW_COLUMNS, "line_kind").persist(StorageLevel.DISK_ONLY)
        change = tables.change()
        change.append("raw_event_files", landed_from_classified(labelled))
        change.append("dead_letters", dead_letters_from_classified(labelled))
        change.append("file_loads", spark.createDataFrame(
            [(load, _plain_path(path), posixpath.basename(_plain_path(path)), first + dt.timedelta(microseconds=n)) for n, path in enumerate(paths)],
            "load string, path string, source_file_name string, source_file_loaded_at timestamp").coalesce(1))
        change.commit()
        labelled.unpersist()
        for name in "raw_event_files", "dead_letters", "file_loads":
            merge_small_parts(tables, name)


def load_log(tables: VersionedTables) -> DataFrame:
    """One row per finished file load: source_file_name, load_number (from 1 for each name, in load
    order), and how many of its lines were landed or are dead_letters."""
    version, load = tables.latest(), ["source_file_name", "source_file_loaded_at"]
    counts = [tables.read(table, version).groupBy(*load).agg(F.count("*").alias(column))
              for table, column in (("raw_event_files", "landed"), ("dead_letters", "dead_letters"))]
    number = F.row_number().over(Window.partitionBy("source_file_name").orderBy("source_file_loaded_at", "load"))
    return (tables.read("file_loads", version).withColumn("load_number", number)
            .join(counts[0], load, "left").join(counts[1], load, "left")
            .select("source_file_name", "load_number", F.coalesce("landed", F.lit(0)).cast("long").alias("landed"),
                    F.coalesce("dead_letters", F.lit(0)).cast("long").alias("dead_letters")))
