"""Type-2 dimension history from periodic full extracts, and as-of lookups.

A version of an id starts at its first extract and at every extract whose
tracked columns differ (null-safe) from the id's previous extract. Absence
from an extract changes nothing. Each id has at most one row per extract, so
the per-id windows hold at most as many rows as there are extracts, however
large the dimension grows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _one_row_per_extract(extracts: DataFrame, key: str, check_cols: Sequence[str], date_col: str) -> DataFrame:
    """Within one extract, repeated rows count once; for differing rows of one
    id the row that sorts first by the tracked columns (nulls last) wins."""
    order_key = F.struct(*[x for c in check_cols for x in (F.col(c).isNull().alias(f"{c}__null"), F.col(c))])
    picked = extracts.groupBy(key, date_col).agg(F.min(order_key).alias("__pick"))
    return picked.select(key, date_col, *[F.col("__pick")[c].alias(c) for c in check_cols])


def snapshot_dimension(extracts: DataFrame, key: str, check_cols: Sequence[str],
                       date_col: str = "extract_date") -> DataFrame:
    """Versions (key, tracked columns, valid_from, valid_to, is_current).

    valid_to is the next version's valid_from, NULL for the current version.
    Deterministic: rebuilding from the same extracts gives the same rows.
    """
    rows = _one_row_per_extract(extracts, key, check_cols, date_col)
    per_id = Window.partitionBy(key).orderBy(date_col)
    tracked = F.struct(*check_cols)
    prev = F.lag(tracked).over(per_id)
    starts = rows.withColumn("__changed", prev.isNull() | ~prev.eqNullSafe(tracked)).where("__changed")
    versions = starts.withColumn("valid_to", F.lead(date_col).over(per_id))
    return versions.select(key, *check_cols, F.col(date_col).alias("valid_from"), "valid_to",
                           F.col("valid_to").isNull().alias("is_current"))


def apply_extract(history: DataFrame, extract: DataFrame, key: str, check_cols: Sequence[str],
                  date_col: str = "extract_date") -> DataFrame:
    """History after one more extract, without re-reading earlier extracts.

    Ids whose tracked values differ from their current version get a new
    current version and the old one is closed; new ids get a first version.
    An extract dated at or before the id's latest version is ignored for that
    id, so applying the same extract twice changes nothing.
    """
    rows = _one_row_per_extract(extract, key, check_cols, date_col)
    current = history.where("is_current").select(key, *[F.col(c).alias(f"cur__{c}") for c in check_cols],
                                                 F.col("valid_from").alias("cur__from"))
    joined = rows.join(current, key, "left")
    cur_struct = F.struct(*[F.col(f"cur__{c}").alias(c) for c in check_cols])
    new_struct = F.struct(*check_cols)
    opens = joined.where(F.col("cur__from").isNull()
                         | ((F.col(date_col) > F.col("cur__from")) & ~cur_struct.eqNullSafe(new_struct)))
    new_versions = opens.select(key, *check_cols, F.col(date_col).alias("valid_from"),
                                F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"))
    closing = opens.where(F.col("cur__from").isNotNull()).select(
        key, F.col("cur__from").alias("valid_from"), F.col(date_col).alias("__close"))
    kept = history.join(closing, [key, "valid_from"], "left").select(
        key, *check_cols, "valid_from", F.coalesce("__close", "valid_to").alias("valid_to"),
        (F.col("is_current") & F.col("__close").isNull()).alias("is_current"))
    return kept.unionByName(new_versions)


def extract_changes(updated: DataFrame, extract: DataFrame, key: str, extract_date: dt.date) -> DataFrame:
    """What one extract changed, in one row, told from the history after it (``updated``).

    new_ids had no version before, changed_ids got another version, unchanged_ids are the
    extract's other ids, and absent_ids have an earlier version but aren't in the extract.
    """
    opened = F.col("valid_from") == F.lit(extract_date)
    per_id = updated.groupBy(key).agg(F.max(opened).alias("opened"), F.max(F.col("valid_from") < F.lit(extract_date)).alias("known"))
    present = extract.select(key).distinct().withColumn("present", F.lit(True))
    ids = per_id.join(present, key, "left")
    here = F.col("present").isNotNull()
    return ids.agg(F.count_if(here & ~F.col("known")).alias("new_ids"),
                   F.count_if(here & F.col("known") & F.col("opened")).alias("changed_ids"),
                   F.count_if(here & ~F.col("opened")).alias("unchanged_ids"),
                   F.count_if(~here & F.col("known")).alias("absent_ids"))


def dimension_as_of(events: DataFrame, history: DataFrame, key: str, columns: Sequence[str],
                    ts_col: str = "event_ts") -> DataFrame:
    """Each event with the version of ``key`` in force at its time.

    In force: valid_from at 00:00 at or before the event time and valid_to at
    00:00 after it, or no valid_to. Versions of one id never overlap, so at most
    one matches; events without one keep NULL attributes.

    All events of an id on one day share a version. So one ordered pass goes over each
    id's versions and the days it has events on, and events then look up their id and day. The
    cost follows events plus versions, also for an id with a thousand versions, and
    a very active id is spread over its days.
    """
    day = F.col(ts_col).cast("date")
    starts = history.select(F.col(key).alias("__k"), F.col("valid_from").alias("__day"),
                            F.struct("valid_from", "valid_to", *[F.col(c).alias(f"v_{c}") for c in columns]).alias("__start"))
    days = events.select(F.col(key).alias("__k"), day.alias("__day")).where("__k is not null").distinct()
    latest = F.last("__start", ignorenulls=True).over(Window.partitionBy("__k").orderBy("__day"))
    passed = days.unionByName(starts, allowMissingColumns=True).withColumn("__v", latest).where("__start is null and __v is not null")
    in_force = passed.where("__v.valid_to is null or __v.valid_to > __day").select("__k", "__day", "__v")
    joined = events.join(in_force, (F.col(key) == F.col("__k")) & (day == F.col("__day")), "left")
    return joined.select(*events.columns, *[F.col("__v")[f"v_{c}"].alias(c) for c in columns], F.col("__v.valid_from").alias("valid_from"))


def column_changes(history: DataFrame, key: str, column: str) -> DataFrame:
    """Consecutive versions of one id whose ``column`` differs (null-safe):
    (key, changed_on, old_<column>, new_<column>)."""
    per_id = Window.partitionBy(key).orderBy("valid_from")
    prev = F.lag(column).over(per_id)
    first = F.lag("valid_from").over(per_id).isNull()
    out = history.select(key, "valid_from", F.col(column).alias("__new"), prev.alias("__old"), first.alias("__first"))
    changed = out.where(~F.col("__first") & ~F.col("__old").eqNullSafe(F.col("__new")))
    return changed.select(key, F.col("valid_from").alias("changed_on"), F.col("__old").alias(f"old_{column}"),
                          F.col("__new").alias(f"new_{column}"))
