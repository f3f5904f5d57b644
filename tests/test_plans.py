"""Physical plans: no Python on the hot path, one parse per line, few
shuffles, and filters that reach the Parquet scan."""

import os
import tempfile

from earshot.operators import fact as fact_ops
from earshot.operators import sessions
from earshot.plans import jobs
from earshot.plans.models import Models
from earshot.sources.tables import TableStore

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_core_jobs_run_without_python(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for name in ("stage_events", "quarantine_events", "fact_events", "user_sessions", "episode_engagement",
                 "country_engagement", "file_load_report", "events_with_user_as_of", "enrich_events"):
        plan = _physical(getattr(jobs, name)(spark, data_dir))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_each_line_is_parsed_once(spark, data_root):
    m = Models(spark, os.path.join(data_root, "sf0.001"))
    plan = _optimized(m.staged)
    assert plan.count("from_json(") == 1


def test_sessions_and_metrics_shuffle_summed_events_once(spark, data_root):
    m = Models(spark, os.path.join(data_root, "sf0.001"))
    plan = _physical(sessions.user_session_metrics(sessions.sessionize(m.staged)))
    # Events move once, summed per user and moment before they do. Their moments move by user
    # and hour, the small fragments by user; sessions and metrics reuse that partitioning.
    assert plan.count("Exchange hashpartitioning") == 3
    first = plan.rindex("Exchange hashpartitioning")
    assert "partial_sum" in plan[first:].split("Scan")[0]


def test_day_layout_prunes_date_and_type(spark, data_root):
    m = Models(spark, os.path.join(data_root, "sf0.001"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="layout-"))
    stored = store.save(fact_ops.layout_by_day(fact_ops.with_event_date(m.fact)), "fact_by_day",
                        partition_by=fact_ops.DAY_LAYOUT)
    plan = _physical(fact_ops.count_events(stored, "2024-02-13", "complete"))
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_type" in plan.split("PartitionFilters")[1]


def test_user_lookup_is_pushed_to_the_scan(spark, data_root):
    m = Models(spark, os.path.join(data_root, "sf0.001"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="lookup-"))
    stored = store.save(m.fact, "fact")
    plan = _physical(fact_ops.user_events(stored, "user_2"))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,user_2)]" in plan
