"""The de-duplicated event fact and the reads built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.keys import PART_SEPARATOR

FACT_COLUMNS = ("event_id", "event_ts", "user_id", "episode_id", "event_type", "duration")

# Column labels of the stored fact table.
FACT_DISPLAY_NAMES = {
    "event_id": "Event ID",
    "event_ts": "Event Timestamp",
    "user_id": "User ID",
    "episode_id": "Episode ID",
    "event_type": "Event Type",
    "duration": "Duration",
}


def fact_events(staged: DataFrame) -> DataFrame:
    """One row per event_id; the surviving duration is the largest non-null one.

    Rows sharing a key agree on timestamp, type and the text ``user-episode`` (all are
    hashed into it), so grouping by these keeps one group per key. Ids that
    contain '-' can split that text in several places; the shortest user id wins.
    Both aggregates are numbers, so Spark runs a hash aggregate (no sort) and
    combines copies map-side: a key repeated millions of times (a retrying
    client) never reaches one task as millions of rows.
    """
    both = F.concat_ws(PART_SEPARATOR, "user_id", "episode_id").alias("both")
    kept = staged.groupBy("event_id", "event_ts", "event_type", both).agg(
        F.max("duration").alias("duration"), F.min(F.length("user_id")).alias("cut"))
    return kept.withColumns({"user_id": F.substring("both", F.lit(1), F.col("cut")),
                             "episode_id": F.substring("both", F.col("cut") + 2, F.length("both"))}).select(*FACT_COLUMNS)


def to_display_names(fact: DataFrame) -> DataFrame:
    """The fact with the stored table's labels ('Event ID', ...)."""
    return fact.select(*[F.col(c).alias(label) for c, label in FACT_DISPLAY_NAMES.items()])


def from_display_names(stored: DataFrame) -> DataFrame:
    """Back from the stored labels to column names."""
    return stored.select(*[F.col(f"`{label}`").alias(c) for c, label in FACT_DISPLAY_NAMES.items()])


def with_event_date(fact: DataFrame) -> DataFrame:
    """Adds event_date, the calendar date of event_ts."""
    return fact.withColumn("event_date", F.col("event_ts").cast("date"))


# Folder layout of the stored fact: one folder per day, then per event type.
DAY_LAYOUT = ("event_date", "event_type")


def layout_by_day(fact_with_date: DataFrame) -> DataFrame:
    """Cluster rows by (event_date, event_type) before a write partitioned by them.

    A rebalance hint shuffles rows so each folder is written by few tasks
    (few files per folder), and adaptive execution splits a day far busier
    than the rest over several tasks instead of one, without a sampling pass.
    """
    return fact_with_date.hint("rebalance", *DAY_LAYOUT)


def daily_event_counts(fact: DataFrame) -> DataFrame:
    """Fact rows per (event_date, event_type); days before 2024 included."""
    return with_event_date(fact).groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("events"))


def count_events(fact_by_day: DataFrame, event_date: dt.date | str, event_type: str) -> DataFrame:
    """One row: the parameters and how many fact rows have that date and type.

    On a table laid out by event_date and event_type both filters prune
    partitions, so only the matching folder is read.
    """
    day = dt.date.fromisoformat(event_date) if isinstance(event_date, str) else event_date
    matching = fact_by_day.where((F.col("event_date") == F.lit(day)) & (F.col("event_type") == F.lit(event_type)))
    return matching.agg(F.count(F.lit(1)).alias("events")).select(
        F.lit(day).alias("event_date"), F.lit(event_type).alias("event_type"), F.col("events"))


# Parquet writer options for a fact read mostly by listener: a bloom filter on
# user_id lets a point look-up skip row groups whose min/max range covers the id.
USER_LOOKUP_OPTIONS = {"parquet.bloom.filter.enabled#user_id": "true"}


def for_user_lookup(fact: DataFrame) -> DataFrame:
    """Give each output file its own range of listeners, so a look-up skips most
    files. A very active listener's events spread over several by time."""
    return fact.repartitionByRange("user_id", "event_ts").sortWithinPartitions("user_id", "event_ts")


def user_events(fact: DataFrame, user_id: str) -> DataFrame:
    """All fact rows of one listener (exact text match, pushed to the scan)."""
    return fact.where(F.col("user_id") == F.lit(user_id)).select(*FACT_COLUMNS)


def daily_listening_seconds(fact: DataFrame) -> DataFrame:
    """Per event date: summed duration (NULL as 0) and number of fact rows."""
    return with_event_date(fact).groupBy("event_date").agg(
        F.sum(F.coalesce(F.col("duration").cast("long"), F.lit(0))).cast("long").alias("seconds"),
        F.count(F.lit(1)).alias("events"))
