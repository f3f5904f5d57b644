"""Streaming versions of landing, staging, the fact and the marts.

Every job reads with Structured Streaming and adds the result of each micro-batch to stored
tables (``sources.versions``) in one change, together with the batch's number. So a batch that
Spark repeats after a stop is taken in once, nothing is lost, and readers see whole batches only.
No watermark is used: late events count.

Results of small batches are merged while the stream goes on, so outputs stay fast to read
after weeks of frequent loads. Where results add up (counts, flags of pairs, sessions), merging
also combines them.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions.payload import strip_trailing_cr
from earshot.operators import engagement, staging
from earshot.operators import fact as fact_ops
from earshot.operators import sessions as sess
from earshot.session import apply_pipeline_conf, side_by_side
from earshot.sources.raw import RAW_EVENT_FILES_SCHEMA
from earshot.sources.versions import Change, Version, VersionedTables, merge_small_parts

#: So many parts of an output are merged at a time.
TOGETHER = 6

# Keeps state on the executors' disks rather than in memory; a micro-batch saves only its changes.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Output:
    """How the parts of an output are merged: ``combine`` turns rows of several batches into fewer;
    ``sort_by`` lets readers skip files that hold other values."""

    combine: Callable[[DataFrame], DataFrame] | None = None
    sort_by: tuple[str, ...] = ()


def _sum_counts(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("event_date", "event_type").agg(F.sum("events").alias("events"))


LANDED = {"raw_event_files": Output(), "dead_letters": Output()}
EVENT_TABLES = {"stage_events": Output(sort_by=("event_ts",)), "quarantine_events": Output(),
                "fact_events": Output(sort_by=("event_date",)), "daily_event_counts": Output(_sum_counts)}
PAIRS = {"pair_flags": Output(engagement.merge_flags)}
SESSIONS = {"user_sessions": Output(sess.merge_sessions)}


def read_raw_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The raw table as a stream of Parquet files, oldest first."""
    return (spark.readStream.schema(RAW_EVENT_FILES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(source_dir))


def read_line_stream(spark: SparkSession, source_glob: str, files_per_batch: int = 100) -> DataFrame:
    """Newly arriving JSON-lines files as a stream of lines, with the file path,
    base name and the micro-batch's time (stable when a batch is replayed)."""
    lines = (spark.readStream.format("text").option("maxFilesPerTrigger", files_per_batch)
             .option("recursiveFileLookup", "true").option("lineSep", "\n").load(source_glob))
    path = F.col("_metadata.file_path")
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return lines.select(strip_trailing_cr("value").alias("data"), path.alias("__path"), name.alias("source_file_name"),
                        F.current_timestamp().alias("__batch_time"))


def keep_outputs(tables: VersionedTables, stream: DataFrame, checkpoint: str, outputs: dict[str, Output],
                 add_batch: Callable[[Change, Version, DataFrame], None], together: int = TOGETHER) -> None:
    """Process everything available now, one micro-batch at a time, then stop.

    ``add_batch`` adds a batch's results to a change. The outputs exist, without rows, even
    before the first batch.
    """
    apply_pipeline_conf(tables.spark)
    mark = f"stream of {', '.join(outputs)}"

    def add(batch: DataFrame, batch_id: int) -> None:
        version = tables.latest()
        if version.marks.get(mark, -2) >= batch_id:
            return
        change = tables.change()
        change.marks[mark] = batch_id
        add_batch(change, version, batch)
        change.commit()

    def handle(batch: DataFrame, batch_id: int) -> None:
        add(batch, batch_id)
        side_by_side(partial(merge_small_parts, tables, name, together, combine=output.combine, sort_by=output.sort_by)
                      for name, output in outputs.items())
        tables.remove_replaced()

    add(tables.spark.createDataFrame([], stream.schema), -1)
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def output_sizes(tables: VersionedTables, names: Collection[str]) -> DataFrame:
    """Rows and data files that a reader of each output finds: output, rows, files."""
    version, sizes = tables.latest(), []
    for name in names:
        table = tables.read(name, version)
        sizes.append((name, table.count(), len(table.inputFiles())))
    return tables.spark.createDataFrame(sizes, "output string, rows long, files long")


def land_stream(tables: VersionedTables, lines: DataFrame, checkpoint: str) -> DataFrame:
    """Land each arriving file once: usable lines in ``raw_event_files``, others in ``dead_letters``.

    Files of one micro-batch get load times one microsecond apart, in path order, from the
    batch's time. Returns the landed lines.
    """
    def add_batch(change: Change, version: Version, batch: DataFrame) -> None:
        files = batch.select("__path").distinct()
        # One row per file of this batch, at most maxFilesPerTrigger rows.
        order = files.select("__path", F.row_number().over(Window.orderBy("__path")).alias("__n"))
        stamped = batch.join(F.broadcast(order), "__path").select(
            "data", F.timestamp_micros(F.unix_micros("__batch_time") + F.col("__n")).alias("source_file_loaded_at"), "source_file_name")
        labelled = staging.classify_lines(stamped).select(*staging.RAW_COLUMNS, "line_kind").persist(StorageLevel.DISK_ONLY)
        change.append("raw_event_files", staging.landed_from_classified(labelled).hint("rebalance"))
        change.append("dead_letters", staging.dead_letters_from_classified(labelled).hint("rebalance"))
        labelled.unpersist()

    keep_outputs(tables, lines, checkpoint, LANDED, add_batch)
    return tables.read("raw_event_files")


def event_stream(tables: VersionedTables, raw: DataFrame, checkpoint: str, names: Collection[str] = tuple(EVENT_TABLES),
                 together: int = TOGETHER) -> None:
    """Keep the tables ``names`` of EVENT_TABLES current: staged and quarantined events, the fact with
    each event key once, and its counts per day and type. Counts need the fact."""
    def add_batch(change: Change, version: Version, batch: DataFrame) -> None:
        # A batch can be a single file, which one task would parse alone.
        spread = batch.repartition(tables.spark.sparkContext.defaultParallelism)
        labelled = staging.without_valid_text(staging.classify_lines(spread)).persist(StorageLevel.DISK_ONLY)
        events = staging.staged_from_classified(labelled)

        def add_fact() -> None:
            added = change.append("fact_events", _new_fact_rows(tables, version, events))
            if "daily_event_counts" in names:
                change.append("daily_event_counts", added.groupBy("event_date", "event_type").agg(F.count("*").alias("events")))

        # Small batches leave most of the cluster idle, so the outputs are written side by side.
        work = {"stage_events": lambda: change.append("stage_events", events.hint("rebalance")), "fact_events": add_fact,
                "quarantine_events": lambda: change.append("quarantine_events", staging.quarantine_from_classified(labelled).hint("rebalance"))}
        side_by_side(work[name] for name in work if name in names)
        labelled.unpersist()

    keep_outputs(tables, raw, checkpoint, {name: EVENT_TABLES[name] for name in EVENT_TABLES if name in names}, add_batch, together)


def _new_fact_rows(tables: VersionedTables, version: Version, events: DataFrame) -> DataFrame:
    rows = fact_ops.with_event_date(fact_ops.fact_events(events))
    if version.parts.get("fact_events"):
        # Copies of an event share its date. Merged files are sorted by it, so a scan skips other dates.
        days = [row[0] for row in events.select(F.col("event_ts").cast("date")).distinct().collect()]
        stored = tables.read("fact_events", version).where(F.col("event_date").isin(days))
        rows = rows.join(stored.select("event_date", "event_id"), ["event_date", "event_id"], "left_anti")
    return rows.select(*fact_ops.FACT_COLUMNS, "event_date")


def fact_stream(tables: VersionedTables, raw: DataFrame, checkpoint: str, together: int = TOGETHER) -> DataFrame:
    """Keep the fact, with each event key once, and its counts per day and type current. Returns the fact.

    Spark's state store remembers the keys seen so far, so a batch finds known ones
    without reading the stored fact, however late they come. The state is saved with the checkpoint and grows with the
    number of keys. It is dealt over as many tasks as ``spark.sql.shuffle.partitions`` says at the
    first start. Keep this fact in tables of its own: keys that another job adds aren't known here.
    """
    for key, value in STATE_CONF.items():
        tables.spark.conf.set(key, value)
    apply_pipeline_conf(tables.spark)
    events = staging.stage_events(raw)
    # A retrying client can send one event very often; most copies go before they meet in one task.
    new = events.mapInArrow(_first_copies, events.schema).dropDuplicates(["event_id"])

    def add_batch(change: Change, version: Version, batch: DataFrame) -> None:
        added = change.append("fact_events", fact_ops.with_event_date(batch).select(*fact_ops.FACT_COLUMNS, "event_date"))
        change.append("daily_event_counts", added.groupBy("event_date", "event_type").agg(F.count("*").alias("events")))

    keep_outputs(tables, new, checkpoint, {name: EVENT_TABLES[name] for name in ("fact_events", "daily_event_counts")}, add_batch, together)
    return tables.read("fact_events").select(*fact_ops.FACT_COLUMNS)


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first = np.unique(batch["event_id"].dictionary_encode().indices, return_index=True)
        yield batch.take(pa.array(first))


def daily_counts(tables: VersionedTables) -> DataFrame:
    """Current de-duplicated events per (event_date, event_type)."""
    return _sum_counts(tables.read("daily_event_counts"))


def engagement_stream(tables: VersionedTables, raw: DataFrame, checkpoint: str) -> DataFrame:
    """Current episode engagement, from play and complete flags of (episode, user) pairs.

    A pair's flags only ever turn on, so those of several batches combine to one row.
    """
    add_batch = lambda change, _, batch: change.append("pair_flags", engagement.pair_flags(staging.stage_events(batch)))
    keep_outputs(tables, raw, checkpoint, PAIRS, add_batch)
    return engagement.engagement_of_pairs(engagement.merge_flags(tables.read("pair_flags")))


def sessions_stream(tables: VersionedTables, raw: DataFrame, checkpoint: str) -> DataFrame:
    """Current sessions, from the sessions of each batch's own events (see ``merge_sessions``).

    However late an event is, no earlier event is read again.
    """
    add_batch = lambda change, _, batch: change.append("user_sessions", sess.sessionize(staging.stage_events(batch)))
    keep_outputs(tables, raw, checkpoint, SESSIONS, add_batch)
    return sess.merge_sessions(tables.read("user_sessions"))
