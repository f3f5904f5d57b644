"""Whole-pipeline jobs: build every model and run the checks, full refresh
from the raw tables, and export of the KPI marts.

A build stores typed staged events and quarantined rows first. Sessions, fact,
marts and checks read those tables, never the raw text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import dimensions as dims
from earshot.operators import fact as fact_ops
from earshot.operators import quality, sessions, staging
from earshot.operators.engagement import episode_engagement
from earshot.session import apply_pipeline_conf, side_by_side
from earshot.sources.export import export_csv, read_export
from earshot.sources.tables import TableStore, publish_view

# Folder names of the KPI exports, and the marts they hold.
KPI_EXPORTS = ("mart_top_episodes", "mart_user_session_metrics")

# SQL names of the published views, with the stored tables they read, and of the published tables.
PUBLISHED_VIEWS = {
    "stg_user_events": "stage_events",
    "stg_user_events_invalid": "quarantine_events",
    "stg_users": "stage_users",
    "stg_episodes": "stage_episodes",
    "int_user_sessions": "user_sessions",
}
PUBLISHED_TABLES = ("dim_users", "dim_episodes", "fact_user_events", "mart_top_episodes", "mart_user_session_metrics")


@dataclass
class Build:
    """Handles to one build's views and stored tables."""

    staged: DataFrame
    quarantine: DataFrame
    users: DataFrame
    episodes: DataFrame
    sessions: DataFrame
    dim_users: DataFrame
    dim_episodes: DataFrame
    fact: DataFrame
    engagement: DataFrame
    session_metrics: DataFrame
    checks: DataFrame


def build_models(spark: SparkSession, raw: DataFrame, raw_users: DataFrame, raw_episodes: DataFrame,
                 store: TableStore) -> Build:
    """Build and store every model (dimensions and fact with display labels).
    Staging and sessions are also views that SQL can query by name."""
    apply_pipeline_conf(spark)
    with sorted_once(raw) as events:
        return build_sorted(events, raw_users, raw_episodes, store)


@contextmanager
def sorted_once(raw: DataFrame) -> Iterator[DataFrame]:
    """The raw events as staged and quarantined ones, kept on disk with their load times, for builds over all or some of them."""
    events = staging.sorted_events(staging.classify_lines(raw), "source_file_loaded_at").persist(StorageLevel.DISK_ONLY)
    try:
        yield events
    finally:
        events.unpersist()


def build_sorted(events: DataFrame, raw_users: DataFrame, raw_episodes: DataFrame, store: TableStore) -> Build:
    """``build_models`` from sorted events (see ``sorted_once``). Models that don't need each other are stored side by side."""
    staged = publish_view(store.save(events.where("valid is not null").select("valid.*"), "stage_events"), "stage_events")
    users = publish_view(staging.stage_users(raw_users), "stage_users")
    episodes = publish_view(staging.stage_episodes(raw_episodes), "stage_episodes")

    def save_sessions() -> tuple[DataFrame, DataFrame]:
        stored = store.save(sessions.sessionize(staged), "user_sessions")
        return stored, store.save(sessions.user_session_metrics(stored), "mart_user_session_metrics")

    (session_view, metrics), fact_stored, engagement, quarantine, dim_users_stored, dim_episodes_stored = side_by_side([
        save_sessions,
        lambda: store.save(fact_ops.to_display_names(fact_ops.fact_events(staged)), "fact_user_events"),
        lambda: store.save(episode_engagement(staged), "mart_top_episodes"),
        lambda: store.save(events.where("invalid is not null").select("invalid.*"), "quarantine_events"),
        lambda: store.save(dims.labelled(dims.dim_users(users), dims.USER_DISPLAY_NAMES), "dim_users"),
        lambda: store.save(dims.labelled(dims.dim_episodes(episodes), dims.EPISODE_DISPLAY_NAMES), "dim_episodes")])
    publish_view(quarantine, "quarantine_events")
    publish_view(session_view, "user_sessions")

    checks = quality.run_checks(staged, quarantine, users, episodes, dim_users_stored, dim_episodes_stored,
                                fact_stored)
    return Build(staged, quarantine, users, episodes, session_view, dim_users_stored, dim_episodes_stored,
                 fact_stored, engagement, metrics, checks)


def record_checks(checks: DataFrame, store: TableStore, run_at: dt.datetime | None = None) -> DataFrame:
    """Store this run's check results and append them, with the run's number and
    time, to the ``check_history`` table. Returns the stored results."""
    stamp = run_at or dt.datetime.now(dt.timezone.utc)
    earlier = store.load("check_history").agg(F.max("run")).first()[0] if store.exists("check_history") else 0
    stored = store.save(checks, "check_results")
    store.append(stored.select(F.lit(earlier + 1).alias("run"), "*", F.lit(stamp).alias("run_at")), "check_history")
    return stored


def publish_models(spark: SparkSession, build: Build, store: TableStore) -> DataFrame:
    """Give every model of a build its SQL name, replacing what an earlier build published.

    Dimensions, fact and marts become catalog tables, the rest catalog views; both read the
    build's stored tables. Returns (name, kind, rows), with the rows SQL finds under each name.
    """
    store.save(build.users, "stage_users")
    store.save(build.episodes, "stage_episodes")
    counts = []
    for name, stored in PUBLISHED_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{store.path(stored)}`")
        counts.append((name, "view"))
    for name in PUBLISHED_TABLES:
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"the catalog has a table {name} that was not published here")
            spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path=store.path(name), source="parquet")
        counts.append((name, "table"))
    return reduce(DataFrame.unionByName, [
        spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), F.lit(kind).alias("kind"), "rows")
        for name, kind in counts])


def transform_and_test(spark: SparkSession, raw: DataFrame, raw_users: DataFrame, raw_episodes: DataFrame,
                       store: TableStore) -> DataFrame:
    """Build every model from the raw tables as they stand and run the checks.
    Nothing is exported."""
    build = build_models(spark, raw, raw_users, raw_episodes, store)
    return record_checks(build.checks, store)


def export_kpis(engagement: DataFrame, metrics: DataFrame, export_root: str) -> None:
    """Write both KPI marts as CSV folders under ``export_root``."""
    export_csv(engagement.orderBy(F.desc("completion_rate"), F.asc("episode_id")),
               f"{export_root}/{KPI_EXPORTS[0]}")
    export_csv(metrics, f"{export_root}/{KPI_EXPORTS[1]}")


def export_report(spark: SparkSession, export_root: str) -> DataFrame:
    """Read each export back: (mart, header, rows) with rows the data lines written."""
    parts = []
    for mart in KPI_EXPORTS:
        header, records = read_export(spark, f"{export_root}/{mart}")
        rows = records.agg(F.count(F.lit(1)).alias("rows"))
        parts.append(rows.select(F.lit(mart).alias("mart"), F.lit(header).alias("header"),
                                 F.col("rows").cast("long")))
    return parts[0].unionByName(parts[1])


def full_refresh(spark: SparkSession, raw: DataFrame, raw_users: DataFrame, raw_episodes: DataFrame,
                 store: TableStore, export_root: str) -> DataFrame:
    """Replace the raw tables with the given contents, rebuild every model, run
    the checks, and export the KPI marts only when every check passes (a
    failing check leaves the marts built but not exported)."""
    raw_stored = store.save(raw, "raw_event_files")
    users_stored = store.save(raw_users, "raw_users")
    episodes_stored = store.save(raw_episodes, "raw_episodes")
    build = build_models(spark, raw_stored, users_stored, episodes_stored, store)
    checks = record_checks(build.checks, store)
    failed = checks.where(F.col("status") != "pass").limit(1).count()
    if failed == 0:
        export_kpis(build.engagement, build.session_metrics, export_root)
    return checks


def store_staged_strict(raw: DataFrame, store: TableStore, name: str = "stage_events") -> DataFrame:
    """Stage events under the strict failure mode and store them.

    The staged rows are computed and checkpointed to the shared checkpoint
    folder before the table is touched, so a row that cannot be typed fails
    the run while the previously stored table stays as it was. Lines that aren't
    JSON are stored as dead letters.
    """
    checked = staging.stage_events_strict(raw).checkpoint()
    store.save(staging.dead_letters(raw), "dead_letters")
    return store.save(checked, name)
