"""Laws that hold on any input: conservation, bounds and idempotent replays."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from earshot.operators import engagement, sessions
from earshot.operators import fact as fact_ops
from earshot.operators import staging
from earshot.plans import incremental
from earshot.plans.models import Models
from earshot.sources.tables import TableStore


def _models(spark, data_root):
    return Models(spark, os.path.join(data_root, "odd"))


def test_session_time_equals_staged_time(spark, data_root):
    m = _models(spark, data_root)
    staged_total = m.staged.agg(F.sum(F.coalesce("duration", F.lit(0)))).first()[0]
    session_total = m.sessions.agg(F.sum("session_duration")).first()[0]
    assert staged_total == session_total


def test_completions_never_exceed_plays(spark, data_root):
    e = engagement.episode_engagement(_models(spark, data_root).staged, ordered=False)
    assert e.where(F.col("unique_completions") > F.col("unique_plays")).count() == 0


def test_every_json_row_is_staged_or_quarantined(spark, data_root):
    m = _models(spark, data_root)
    labelled = m.classified
    json_rows = labelled.where(F.col("line_kind") == staging.JSON).count()
    assert m.staged.count() + m.quarantine.count() == json_rows
    blank = labelled.where(F.col("line_kind") == staging.BLANK).count()
    dead = labelled.where(F.col("line_kind") == staging.DEAD_LETTER).count()
    assert json_rows + blank + dead == m.raw.count()


def test_replayed_increments_change_nothing(spark, data_root):
    m = _models(spark, data_root)
    cut = F.lit(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc))
    first = staging.stage_events(m.raw.where(F.col("source_file_loaded_at") < cut))
    later = staging.stage_events(m.raw.where(F.col("source_file_loaded_at") >= cut))
    store = TableStore(spark, tempfile.mkdtemp(prefix="replay-"))
    incremental.append_fact(store, first)
    once = {tuple(r) for r in incremental.append_fact(store, later).collect()}
    twice = {tuple(r) for r in incremental.append_fact(store, later).collect()}
    assert once == twice and len(once) == fact_ops.fact_events(m.staged).count()

    store.save(fact_ops.layout_by_day(fact_ops.with_event_date(fact_ops.fact_events(first))), "fact_by_day",
               partition_by=fact_ops.DAY_LAYOUT)
    a = {tuple(r) for r in incremental.upsert_changed_days(store, later).collect()}
    b = {tuple(r) for r in incremental.upsert_changed_days(store, later).collect()}
    full = {tuple(r) for r in fact_ops.with_event_date(fact_ops.fact_events(m.staged))
            .select(*fact_ops.FACT_COLUMNS, "event_date").collect()}
    assert a == b == full


def test_sessions_ignore_partitioning(spark, data_root):
    m = _models(spark, data_root)
    a = {tuple(r) for r in sessions.sessionize(m.staged).collect()}
    b = {tuple(r) for r in sessions.sessionize(m.staged.repartition(13, "event_type")).collect()}
    assert a == b
