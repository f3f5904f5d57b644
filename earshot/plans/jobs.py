"""One job per question the pipeline answers, each a function of
``(spark, data_dir)`` that reads the raw tables in ``data_dir`` and returns
the result as a DataFrame.

Jobs whose purpose includes storing a table write it with Spark and return what
was stored. ``tables`` names the folder that keeps their tables from run to run;
without it each run uses a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import activity, audience, engagement, history, quality
from earshot.operators import dimensions as dims
from earshot.operators import fact as fact_ops
from earshot.operators import sessions as sess
from earshot.operators import staging
from earshot.operators.payload_profile import payload_field_profile as profile_fields
from earshot.plans import build, incremental, maintained, published
from earshot.plans.models import Models
from earshot.session import scratch_dir
from earshot.sources import raw as raw_tables
from earshot.sources.export import export_csv_by
from earshot.sources.tables import TableStore
from earshot.sources.versions import VersionedTables

# Parameters of the reports below.
FRESHNESS_AS_OF = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
COUNT_EVENTS_DAY = dt.date(2024, 2, 13)
COUNT_EVENTS_TYPE = "complete"
LOOKUP_USER = "user_2"
TOP_N = 10
TOP_PER_PODCAST = 3

USER_TRACKED = ("signup_date", "country")
EPISODE_TRACKED = ("podcast_id", "title", "release_date", "duration_seconds")


def _store(spark: SparkSession, purpose: str, tables: str | None = None) -> TableStore:
    return TableStore(spark, tables or scratch_dir(spark, purpose))


# ---- staging -----------------------------------------------------------------------------------

def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events, typed and keyed; duplicates kept."""
    return Models(spark, data_dir).staged


def stage_events_strict(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Staged events under the strict failure mode, stored: a row that passes
    the quarantine rules but cannot be typed fails the job before any table
    is replaced."""
    m = Models(spark, data_dir)
    return build.store_staged_strict(m.raw, _store(spark, "strict", tables))


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid event payloads with their fields as text and their reason."""
    return Models(spark, data_dir).quarantine


def dead_letters(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Raw rows that are not one JSON value, written as the dead-letter table."""
    m = Models(spark, data_dir)
    return _store(spark, "dead-letters", tables).save(staging.dead_letters_from_classified(m.classified), "dead_letters")


def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models(spark, data_dir).users


def stage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models(spark, data_dir).episodes


# ---- sessions, fact and marts ------------------------------------------------------------------

def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inactivity sessions over staged events."""
    return Models(spark, data_dir).sessions


def user_sessions_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions over the de-duplicated fact, so retries do not inflate listening time."""
    return sess.sessionize(Models(spark, data_dir).fact)


def fact_events(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """The de-duplicated fact, stored with its display labels."""
    stored = _store(spark, "fact", tables).save(fact_ops.to_display_names(Models(spark, data_dir).fact), "fact_user_events")
    return fact_ops.from_display_names(stored)


def episode_engagement(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Unique plays, unique completions and completion rate per episode, stored."""
    stored = _store(spark, "marts", tables).save(Models(spark, data_dir).engagement, "mart_top_episodes")
    return stored.orderBy(F.desc("completion_rate"), F.asc("episode_id"))


def user_session_metrics(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Mean session listening time, session count and first/last dates per user, stored."""
    return _store(spark, "marts", tables).save(Models(spark, data_dir).session_metrics, "mart_user_session_metrics")


def top_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten episodes with the highest completion rate."""
    return engagement.top_episodes(engagement.episode_engagement(Models(spark, data_dir).staged, ordered=False), TOP_N)


def dim_users(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """The user dimension, stored with display labels."""
    stored = _store(spark, "dims", tables).save(dims.labelled(Models(spark, data_dir).dim_users, dims.USER_DISPLAY_NAMES),
                                        "dim_users")
    return dims.unlabelled(stored, dims.USER_DISPLAY_NAMES)


def dim_episodes(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """The episode dimension, stored with display labels."""
    m = Models(spark, data_dir)
    stored = _store(spark, "dims", tables).save(dims.labelled(m.dim_episodes, dims.EPISODE_DISPLAY_NAMES), "dim_episodes")
    return dims.unlabelled(stored, dims.EPISODE_DISPLAY_NAMES)


# ---- engagement and activity reports -----------------------------------------------------------

def podcast_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return engagement.podcast_engagement(engagement.episode_engagement(m.staged, ordered=False), m.dim_episodes)


def country_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return engagement.country_engagement(m.staged, m.dim_users)


def top_episodes_per_podcast(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return engagement.top_episodes_per_podcast(engagement.episode_engagement(m.staged, ordered=False),
                                               m.dim_episodes, TOP_PER_PODCAST)


def approx_unique_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.approx_unique_plays(Models(spark, data_dir).staged)


def episodes_never_played(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return engagement.episodes_never_played(m.dim_episodes, m.staged)


def daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_listeners(Models(spark, data_dir).staged)


def approx_daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_daily_active_listeners(Models(spark, data_dir).staged)


def daily_listening_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_ops.daily_listening_seconds(Models(spark, data_dir).fact)


def session_metrics_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return activity.session_metrics_by_country(m.sessions, m.dim_users)


def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return activity.inactive_users(m.dim_users, m.staged)


def episode_launch_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct players in the first 7 and 30 days after each episode's release."""
    m = Models(spark, data_dir)
    return audience.episode_launch_players(m.staged, m.dim_episodes)


def podcast_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners that every two podcasts share."""
    m = Models(spark, data_dir)
    return audience.podcast_audience_overlap(m.staged, m.dim_episodes)


def sessions_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and listening time by the operating system of the listening device."""
    return sess.sessions_by_label(staging.staged_with_device(Models(spark, data_dir).classified), "device_os")


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return activity.listener_retention(m.sessions, m.dim_users)


def listener_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return activity.listener_churn(m.sessions, m.dim_users)


# ---- derived dimensions and the star join ------------------------------------------------------

def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.dim_country(Models(spark, data_dir).dim_users)


def dim_podcast(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.dim_podcast(Models(spark, data_dir).dim_episodes)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.dim_date(Models(spark, data_dir).fact)


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return dims.enrich_events(m.fact, m.dim_users, m.dim_episodes)


# ---- fact layout and reads ---------------------------------------------------------------------

def _fact_by_day(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    fact = fact_ops.layout_by_day(fact_ops.with_event_date(Models(spark, data_dir).fact))
    return _store(spark, "fact-by-day", tables).save(fact, "fact_by_day", partition_by=fact_ops.DAY_LAYOUT)


def write_fact_by_day(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """The fact with event_date, stored partitioned by event_date and event_type."""
    return _fact_by_day(spark, data_dir, tables).select(*fact_ops.FACT_COLUMNS, "event_date")


def count_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of one day and type.

    All staged rows of one event key share its timestamp text and type, so
    filtering staged events on the day and type before de-duplicating gives
    the same fact rows and lets the filter run before the shuffle. On a
    stored day-partitioned fact, ``earshot.operators.fact.count_events`` reads
    only the matching folder instead.
    """
    staged = Models(spark, data_dir).staged
    day = F.col("event_ts").cast("date") == F.lit(COUNT_EVENTS_DAY)
    one_slice = fact_ops.fact_events(staged.where(day & (F.col("event_type") == COUNT_EVENTS_TYPE)))
    return fact_ops.count_events(fact_ops.with_event_date(one_slice), COUNT_EVENTS_DAY, COUNT_EVENTS_TYPE)


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_ops.daily_event_counts(Models(spark, data_dir).fact)


def store_fact_by_user(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """The fact stored for frequent look-ups by listener (see ``fact_ops.user_events``)."""
    return _store(spark, "fact", tables).save(fact_ops.for_user_lookup(Models(spark, data_dir).fact), "fact_by_user",
                                              options=fact_ops.USER_LOOKUP_OPTIONS)


def user_events_lookup(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """One listener's fact rows, from the fact stored for look-ups, which is built first if it isn't there.

    With kept ``tables`` a look-up reads only the files and row groups that can hold the listener.
    """
    store = _store(spark, "fact", tables)
    stored = store.load("fact_by_user") if store.exists("fact_by_user") else store_fact_by_user(spark, data_dir, store.root)
    return fact_ops.user_events(stored, LOOKUP_USER)


# ---- quality -----------------------------------------------------------------------------------

def invalid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_counts(Models(spark, data_dir).quarantine)


def invalid_event_type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_event_type_values(Models(spark, data_dir).quarantine)


def duplicate_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_event_keys(Models(spark, data_dir).staged)


def orphan_fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return quality.orphan_fact_events(m.fact, m.dim_users, m.dim_episodes)


def events_before_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.events_before_range(Models(spark, data_dir).fact)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.source_freshness(Models(spark, data_dir).raw, FRESHNESS_AS_OF)


def replayed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.replayed_files(Models(spark, data_dir).raw)


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.file_load_report(Models(spark, data_dir).classified)


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return quality.late_events(staging.staged_from_classified(m.classified, keep_raw=True))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types that raw payloads carry, to notice new or changed ones."""
    return profile_fields(Models(spark, data_dir).classified)


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which far more or fewer lines, or quarantined events, arrived than in the two weeks before."""
    return quality.load_volume_anomalies(Models(spark, data_dir).classified)


def episode_seek_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which minutes of each episode do listeners jump to?"""
    return engagement.seek_hotspots(staging.staged_with_seek_target(Models(spark, data_dir).classified))


# ---- dimension history -------------------------------------------------------------------------

def _keep_history(store: TableStore, name: str, extracts: DataFrame, key: str, tracked: tuple[str, ...]) -> DataFrame:
    """Bring a stored history up to date with the extracts that are newer than all its versions."""
    if not store.exists(name):
        return store.save(history.snapshot_dimension(extracts, key, tracked), name)
    kept = store.load(name)
    latest = kept.agg(F.max("valid_from")).first()[0]
    newer = extracts if latest is None else extracts.where(F.col("extract_date") > F.lit(latest))
    for row in newer.select("extract_date").distinct().orderBy("extract_date").collect():
        kept = history.apply_extract(kept, newer.where(F.col("extract_date") == F.lit(row[0])), key, tracked).checkpoint()
    return store.save(kept.checkpoint(), name)


def _user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.snapshot_dimension(raw_tables.user_extracts(spark, data_dir), "user_id", USER_TRACKED)


def _episode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.snapshot_dimension(raw_tables.episode_extracts(spark, data_dir), "episode_id", EPISODE_TRACKED)


def snapshot_users(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Type-2 history of users from the weekly extracts; a kept one takes in only newer extracts."""
    return _keep_history(_store(spark, "history", tables), "user_history", raw_tables.user_extracts(spark, data_dir),
                         "user_id", USER_TRACKED)


def snapshot_episodes(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Type-2 history of episodes from the weekly extracts; a kept one takes in only newer extracts."""
    return _keep_history(_store(spark, "history", tables), "episode_history",
                         raw_tables.episode_extracts(spark, data_dir), "episode_id", EPISODE_TRACKED)


def update_dimension_history(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Take newly arrived extracts into the stored histories, one at a time, and report what each changed."""
    store = _store(spark, "history", tables)
    reports = []
    for dimension, name, extracts, key, tracked in (
            ("users", "user_history", raw_tables.user_extracts(spark, data_dir), "user_id", USER_TRACKED),
            ("episodes", "episode_history", raw_tables.episode_extracts(spark, data_dir), "episode_id", EPISODE_TRACKED)):
        for (day,) in extracts.select("extract_date").distinct().orderBy("extract_date").collect():
            extract = extracts.where(F.col("extract_date") == F.lit(day))
            if store.exists(name):
                updated = history.apply_extract(store.load(name), extract, key, tracked).checkpoint()
            else:
                updated = history.snapshot_dimension(extract, key, tracked).checkpoint()
            store.save(updated, name)
            reports.append(history.extract_changes(updated, extract, key, day).select(
                F.lit(dimension).alias("dimension"), F.lit(day).alias("extract_date"), "*"))
    schema = "dimension string, extract_date date, new_ids long, changed_ids long, unchanged_ids long, absent_ids long"
    return reduce(DataFrame.unionByName, reports, spark.createDataFrame([], schema))


def events_with_user_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = Models(spark, data_dir).fact.select("event_id", "user_id", "event_ts")
    return history.dimension_as_of(fact, _user_history(spark, data_dir), "user_id", ("country", "signup_date"))


def events_with_episode_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = Models(spark, data_dir).fact.select("event_id", "episode_id", "event_ts")
    return history.dimension_as_of(fact, _episode_history(spark, data_dir), "episode_id",
                                   ("podcast_id", "title", "duration_seconds"))


def user_country_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.column_changes(_user_history(spark, data_dir), "user_id", "country")


def episode_title_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.column_changes(_episode_history(spark, data_dir), "episode_id", "title")


# ---- incremental maintenance -------------------------------------------------------------------

# Rows loaded before this instant form the first load; the rest arrive later.
FIRST_LOAD_BEFORE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _split_loads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    m = Models(spark, data_dir)
    loaded = F.col("source_file_loaded_at")
    first = staging.stage_events(m.raw.where(loaded < F.lit(FIRST_LOAD_BEFORE)))
    later = staging.stage_events(m.raw.where(loaded >= F.lit(FIRST_LOAD_BEFORE)))
    return first, later


def append_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact built over the first load, then only new keys of later loads appended."""
    first, later = _split_loads(spark, data_dir)
    store = _store(spark, "incremental")
    incremental.append_fact(store, first)
    return incremental.append_fact(store, later)


def upsert_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-laid-out fact over the first load, then only days with new events rebuilt."""
    first, later = _split_loads(spark, data_dir)
    store = _store(spark, "incremental")
    store.save(fact_ops.layout_by_day(fact_ops.with_event_date(fact_ops.fact_events(first))), "fact_by_day",
               partition_by=fact_ops.DAY_LAYOUT)
    return incremental.upsert_changed_days(store, later)


def _refresh_twice(spark: SparkSession, data_dir: str, *models: str) -> VersionedTables:
    """Models over the first load, then brought up to date with the later ones."""
    raw, kept = Models(spark, data_dir).raw, _versioned(spark, "incremental", None)
    for loads in raw.where(F.col("source_file_loaded_at") < F.lit(FIRST_LOAD_BEFORE)), raw:
        maintained.refresh_models(kept, loads, models)
    return kept


def refresh_sessions_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions over the first load, then only those of listeners in later loads revised."""
    return _refresh_twice(spark, data_dir, "user_sessions", "user_session_metrics").read("user_sessions")


def refresh_marts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episode engagement over the first load, then only episodes in later loads revised."""
    return _refresh_twice(spark, data_dir, "episode_engagement").read("episode_engagement")


# Rows loaded from here on are the late load of ``refresh_after_load``.
LATE_LOAD_FROM = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def _versioned(spark: SparkSession, purpose: str, tables: str | None) -> VersionedTables:
    return VersionedTables(spark, tables or scratch_dir(spark, purpose))


def refresh_after_load(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Bring all models up to date with the latest load, check them, and list the model rows that changed.

    Kept tables take in only what was loaded since. New ones are first built over the loads before April.
    """
    raw, kept = Models(spark, data_dir).raw, _versioned(spark, "maintained", tables)
    if not kept.latest().number:
        maintained.refresh_models(kept, raw.where(F.col("source_file_loaded_at") < F.lit(LATE_LOAD_FROM)))
    changes = maintained.refresh_models(kept, raw)
    maintained.check_models(kept, raw_tables.raw_users(spark, data_dir), raw_tables.raw_episodes(spark, data_dir))
    return changes


def repair_quarantined_events(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Events that were only misspelt, taken from quarantine into the stored models."""
    kept = _versioned(spark, "maintained", tables)
    maintained.refresh_models(kept, Models(spark, data_dir).raw)
    return maintained.repair_quarantine(kept)


def roll_back_build(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Publish a build over the first load and one over all loads, then go back to the first; rows under each name before and after."""
    root, raw = tables or scratch_dir(spark, "builds"), Models(spark, data_dir).raw
    stores = []
    with build.sorted_once(raw) as events:
        for loaded in events.where(F.col("source_file_loaded_at") < F.lit(FIRST_LOAD_BEFORE)), events:
            stores.append(published.BuildStore(spark, root))
            build.build_sorted(loaded, raw_tables.raw_users(spark, data_dir), raw_tables.raw_episodes(spark, data_dir), stores[-1])
            published.make_current(spark, root, stores[-1].build)
    before = published.count_published(spark, "rows_before")
    published.make_current(spark, root, stores[0].build)
    return before.join(published.count_published(spark, "rows_after"), "name")


# ---- whole builds ------------------------------------------------------------------------------

def check_results(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """The 24 declared checks over one build of every model."""
    m = Models(spark, data_dir)
    store = _store(spark, "build", tables)
    b = build.build_models(spark, m.raw, raw_tables.raw_users(spark, data_dir),
                           raw_tables.raw_episodes(spark, data_dir), store)
    return build.record_checks(b.checks, store)


def check_history(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """The checks after a build over the first load, then after one over all loads, from their stored history."""
    store = _store(spark, "build", tables)
    raw = Models(spark, data_dir).raw
    with build.sorted_once(raw) as events:
        for loaded in events.where(F.col("source_file_loaded_at") < F.lit(FIRST_LOAD_BEFORE)), events:
            b = build.build_sorted(loaded, raw_tables.raw_users(spark, data_dir), raw_tables.raw_episodes(spark, data_dir), store)
            build.record_checks(b.checks, store)
    return store.load("check_history").select("run", *quality.RESULT_COLUMNS)


def publish_models(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Build every model and publish it under its SQL name; one row per name with its rows."""
    store = _store(spark, "published", tables)
    b = build.build_models(spark, Models(spark, data_dir).raw, raw_tables.raw_users(spark, data_dir),
                           raw_tables.raw_episodes(spark, data_dir), store)
    return build.publish_models(spark, b, store)


def erase_deleted_listeners(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Erase listeners that the latest user extract no longer has, and rebuild every model without them.

    Stores the remaining raw events, users and extracts, and returns the raw events. Lines that
    aren't JSON are erased too, since nobody can tell whose they are.
    """
    store = _store(spark, "erasure", tables)
    extracts = raw_tables.user_extracts(spark, data_dir)
    latest = extracts.agg(F.max("extract_date")).first()[0]
    deleted = (extracts.groupBy("user_id").agg(F.max("extract_date").alias("last_seen"))
               .where(F.col("last_seen") < F.lit(latest)).select("user_id"))
    events = Models(spark, data_dir).classified.where(F.col("line_kind") == staging.JSON)
    kept = events.withColumn("user_id", F.col("f.user_id")).join(deleted, "user_id", "left_anti")
    raw = store.save(kept.select(*staging.RAW_COLUMNS), "raw_event_files")
    users = store.save(raw_tables.raw_users(spark, data_dir).join(deleted, "user_id", "left_anti"), "raw_users")
    extracts = store.save(extracts.join(deleted, "user_id", "left_anti"), "user_extracts")
    store.save(history.snapshot_dimension(extracts, "user_id", USER_TRACKED), "user_history")
    build.build_models(spark, raw, users, raw_tables.raw_episodes(spark, data_dir), store)
    return raw


def transform_and_test(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Build every model from the raw tables as they stand, store the marts, run the checks."""
    m = Models(spark, data_dir)
    return build.transform_and_test(spark, m.raw, raw_tables.raw_users(spark, data_dir),
                                    raw_tables.raw_episodes(spark, data_dir), _store(spark, "build", tables))


def full_refresh(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Replace the raw tables, rebuild, check, and export the KPI marts if all checks pass."""
    store = _store(spark, "refresh", tables)
    return build.full_refresh(spark, raw_tables.raw_event_files(spark, data_dir),
                              raw_tables.raw_users(spark, data_dir), raw_tables.raw_episodes(spark, data_dir),
                              store, f"{store.root}/exports")


def export_kpi_csv(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Both KPI marts exported as header CSV; one row per export read back."""
    m = Models(spark, data_dir)
    root = f"{_store(spark, 'exports', tables).root}"
    build.export_kpis(engagement.episode_engagement(m.staged, ordered=False), m.session_metrics, root)
    return build.export_report(spark, root)


def unload_podcast_engagement(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Each podcast's episodes of the engagement mart as a CSV export of its own, read back."""
    m = Models(spark, data_dir)
    mart = engagement.episode_engagement(m.staged, ordered=False).join(engagement.episode_podcasts(m.dim_episodes), "episode_id")
    return export_csv_by(mart.select("podcast_id", *engagement.ENGAGEMENT_COLUMNS), "podcast_id",
                         f"{_store(spark, 'exports', tables).root}/podcast_engagement")
