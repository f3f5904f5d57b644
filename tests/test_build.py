"""A full refresh exports the KPI marts only when all 24 checks pass."""

import datetime as dt
import os
import tempfile

from earshot.operators import staging
from earshot.plans import build, jobs
from earshot.sources.tables import TableStore
from tests.fixtures import GOLDEN_EPISODES, GOLDEN_LINES, GOLDEN_USERS


def _tables(spark, lines):
    loaded = dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([(x, loaded, "listening-20240306T00-s000.jsonl") for x in lines],
                                "data string, source_file_loaded_at timestamp, source_file_name string")
    users = spark.createDataFrame([(u, dt.date.fromisoformat(d), c) for u, d, c in GOLDEN_USERS],
                                  "user_id string, signup_date date, country string")
    episodes = spark.createDataFrame([(e, p, t, dt.date.fromisoformat(r), n) for e, p, t, r, n in GOLDEN_EPISODES],
                                     "episode_id string, podcast_id string, title string, release_date date, "
                                     "duration_seconds int")
    return raw, users, episodes


def test_failing_checks_block_the_export(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    checks = build.full_refresh(spark, *_tables(spark, GOLDEN_LINES), TableStore(spark, f"{root}/t"), f"{root}/x")
    failed = {(r["table"], r["column"], r["check"], r["failures"]) for r in checks.collect() if r["status"] == "fail"}
    assert failed == {("fact_events", "User ID", "relationships", 1), ("fact_events", "Episode ID", "relationships", 1),
                      ("fact_events", "Event Timestamp", "accepted_range", 1)}
    assert checks.count() == 24
    assert not os.path.exists(f"{root}/x")


def test_passing_checks_export_both_marts(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    lines = [x for i, x in enumerate(GOLDEN_LINES, start=1) if i not in (12, 13)]
    checks = build.full_refresh(spark, *_tables(spark, lines), TableStore(spark, f"{root}/t"), f"{root}/x")
    assert {r["status"] for r in checks.collect()} == {"pass"}
    report = {r["mart"]: (r["header"], r["rows"]) for r in build.export_report(spark, f"{root}/x").collect()}
    assert report == {
        "mart_top_episodes": ("episode_id,unique_plays,unique_completions,completion_rate", 2),
        "mart_user_session_metrics": ("user_id,avg_session_duration,sessions,first_session_date,last_session_date", 3),
    }
    history = TableStore(spark, f"{root}/t").load("check_history")
    assert history.count() == 24 and "run_at" in history.columns


def test_strict_failure_leaves_the_stored_table(spark):
    import pytest
    from pyspark.errors import PySparkException

    root = tempfile.mkdtemp(prefix="strict-")
    store = TableStore(spark, f"{root}/t")
    good, _, _ = _tables(spark, GOLDEN_LINES[:5])
    assert build.store_staged_strict(good, store).count() == 5
    # A made-up row with an impossible date on an otherwise valid event.
    bad, _, _ = _tables(spark, GOLDEN_LINES[:5] + [
        '{"user_id":"u1","episode_id":"e1","timestamp":"2024-02-30T10:00:00Z","event_type":"play"}'])
    with pytest.raises(PySparkException):
        build.store_staged_strict(bad, store)
    assert store.load("stage_events").count() == 5


def test_two_builds_parse_each_line_once(spark, monkeypatch, tmp_path):
    classified, classify = [], staging.classify_lines
    monkeypatch.setattr(staging, "classify_lines", lambda raw, *rest: classified.append(raw) or classify(raw, *rest))
    for name, table in zip(("raw_event_files", "raw_users", "raw_episodes"), _tables(spark, GOLDEN_LINES)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert jobs.check_history(spark, str(tmp_path)).count() == 48
    assert len(classified) == 1


def test_two_builds_type_each_event_once(spark, monkeypatch, tmp_path):
    typed, columns = [], staging._typed_event_columns
    monkeypatch.setattr(staging, "_typed_event_columns", lambda: typed.append(1) or columns())
    for name, table in zip(("raw_event_files", "raw_users", "raw_episodes"), _tables(spark, GOLDEN_LINES)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert jobs.roll_back_build(spark, str(tmp_path)).count() == 5
    assert len(typed) == 1


def test_sorted_events_are_the_staged_and_quarantined_ones(spark):
    lines = [*GOLDEN_LINES, '{"event_type":"PLAY"}\r', '{"event_type":"play"} }', '{"a":{}} ', "{broken"]  # made up for this test
    classified = staging.classify_lines(_tables(spark, lines)[0])
    events = staging.sorted_events(classified)
    for kind, rows in ("valid", staging.staged_from_classified), ("invalid", staging.quarantine_from_classified):
        assert sorted(events.where(f"{kind} is not null").select(f"{kind}.*").collect(), key=str) == sorted(rows(classified).collect(), key=str)
