"""Incremental maintenance after a new load, without rebuilding everything.

Parquet has no MERGE, so each stored table is laid out in partitions and a
refresh rewrites only the partitions it touches (dynamic partition
overwrite). What is rewritten is computed first and checkpointed to the
shared checkpoint folder, because Spark cannot overwrite files the same job
is still reading.

* The fact is laid out by event_date. An event key hashes its timestamp text,
  so all copies of a key share a date, and new keys are found by an anti-join
  on (event_date, event_id) that reads only the dates the load touches.

Models that are kept up to date together are in ``maintained``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.operators import fact as fact_ops
from earshot.sources.tables import TableStore


def append_fact(store: TableStore, new_staged: DataFrame, name: str = "fact") -> DataFrame:
    """Add the keys of ``new_staged`` not yet in the stored fact (created when
    absent); a key already stored keeps its row. Returns the stored fact."""
    new_fact = fact_ops.with_event_date(fact_ops.fact_events(new_staged))
    if store.exists(name):
        new_fact = new_fact.join(stored_keys_on_dates(store.load(name), new_fact), ["event_date", "event_id"],
                                 "left_anti")
    by_day = new_fact.select(*fact_ops.FACT_COLUMNS, "event_date").hint("rebalance", "event_date")
    store.append(by_day, name, partition_by=("event_date",))
    return store.load(name).select(*fact_ops.FACT_COLUMNS)


def stored_keys_on_dates(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """(event_date, event_id) of the stored fact, on the dates ``new_rows`` touch.

    The semi-join on the partition column lets Spark prune the stored scan to
    those dates' folders (dynamic partition pruning) before the anti-join.
    """
    dates = new_rows.select("event_date").distinct()
    return stored.select("event_date", "event_id").join(dates, "event_date", "left_semi")


def upsert_changed_days(store: TableStore, new_staged: DataFrame, name: str = "fact_by_day") -> DataFrame:
    """Rebuild only the (event_date, event_type) partitions of the day-laid-out
    fact that receive new events; other folders keep their files.

    The stored rows of a touched slice already carry the largest duration of
    its earlier copies, so re-aggregating them together with the new rows
    gives the same rows as rebuilding from every staged row of those days.
    """
    new_rows = fact_ops.with_event_date(new_staged)
    touched = new_rows.select("event_date", "event_type").distinct()
    stored = store.load(name).join(touched, ["event_date", "event_type"], "left_semi")
    combined = stored.select(*fact_ops.FACT_COLUMNS).unionByName(new_rows.select(*fact_ops.FACT_COLUMNS))
    rebuilt = fact_ops.with_event_date(fact_ops.fact_events(combined))
    frozen = fact_ops.layout_by_day(rebuilt).checkpoint()
    store.overwrite_partitions(frozen, name, fact_ops.DAY_LAYOUT)
    return store.load(name).select(*fact_ops.FACT_COLUMNS, "event_date")
