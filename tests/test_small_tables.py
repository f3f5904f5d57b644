"""Jobs over a folder of small tables, with results worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from earshot.operators import fact as fact_ops
from earshot.plans import incremental, jobs
from earshot.sources.export import export_csv, read_export
from earshot.sources.tables import TableStore
from tests.fixtures import GOLDEN_EPISODES, GOLDEN_LINES, GOLDEN_USERS

D = dt.date


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The first ten lines are loaded in February, the rest in March."""
    root = str(tmp_path_factory.mktemp("small"))
    loads = [dt.datetime(2024, 2 + (i >= 10), 6, tzinfo=dt.timezone.utc) for i in range(len(GOLDEN_LINES))]
    tables = {
        "raw_event_files": ([(x, t, f"load-{t:%m}.jsonl") for x, t in zip(GOLDEN_LINES, loads)],
                            "data string, source_file_loaded_at timestamp, source_file_name string"),
        "raw_users": ([(u, D.fromisoformat(d), c) for u, d, c in GOLDEN_USERS], "user_id string, signup_date date, country string"),
        "raw_episodes": ([(e, p, t, D.fromisoformat(r), n) for e, p, t, r, n in GOLDEN_EPISODES],
                         "episode_id string, podcast_id string, title string, release_date date, duration_seconds int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


EXPECTED = {
    "stage_users": [(u, D.fromisoformat(d), c) for u, d, c in GOLDEN_USERS],
    "dim_users": [(u, D.fromisoformat(d), c) for u, d, c in GOLDEN_USERS],
    "stage_episodes": [(e, p, t, D.fromisoformat(r), n) for e, p, t, r, n in GOLDEN_EPISODES],
    "dim_episodes": [(e, p, t, D.fromisoformat(r), n) for e, p, t, r, n in GOLDEN_EPISODES],
    "dim_country": [("DE",), ("FR",), ("US",)],
    "dim_podcast": [("p1", 2), ("p2", 1)],
    "episodes_never_played": [("e3",)],
    "inactive_users": [("u4",)],
    "invalid_event_type_values": [("PLAY", 1), ("rewind", 1)],
    "duplicate_event_keys": [("24c7617d48d5a2752d4824b073e3424c", 2)],
    "daily_listening_seconds": [(D(2023, 12, 31), 5, 1), (D(2024, 3, 1), 510, 5), (D(2024, 3, 2), 57, 5), (D(2024, 3, 5), 900, 1)],
    "refresh_marts_incremental": [("e1", 3, 1, "0.333"), ("e2", 2, 1, "0.500")],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job(spark, folder, job):
    got = _rows(getattr(jobs, job)(spark, folder))
    assert [tuple(str(v) for v in row) for row in got] == [tuple(str(v) for v in row) for row in EXPECTED[job]]


def test_only_events_before_the_range_are_reported(spark, folder):
    assert [r["event_ts"] for r in jobs.events_before_range(spark, folder).collect()] == [dt.datetime(2023, 12, 31, 23, 59, 59)]


def test_one_listeners_events(spark, folder, monkeypatch):
    monkeypatch.setattr(jobs, "LOOKUP_USER", "u2")
    assert sorted((r["episode_id"], r["duration"] or 0) for r in jobs.user_events_lookup(spark, folder).collect()) == [
        ("e1", 0), ("e1", 60), ("e3", 900)]


def test_incremental_sessions_equal_a_rebuild(spark, folder):
    assert _rows(jobs.refresh_sessions_incremental(spark, folder)) == _rows(jobs.user_sessions(spark, folder))


def test_kept_tables_gather_check_results_and_replace_marts(spark, folder, tmp_path):
    for _ in range(2):
        jobs.transform_and_test(spark, folder, tables=str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    assert store.load("check_history").count() == 48
    assert store.load("mart_top_episodes").count() == 2


def test_kept_history_takes_in_newer_extracts_once(spark, tmp_path):
    rows = [("u1", D(2023, 1, 1), country, day) for country, day in
            [("DE", D(2024, 1, 1)), ("DE", D(2024, 1, 8)), ("FR", D(2024, 1, 15))]]
    for name, known in ("early", rows[:2]), ("late", rows):
        spark.createDataFrame(known, "user_id string, signup_date date, country string, extract_date date").write.parquet(
            f"{tmp_path}/{name}/user_extracts.parquet")
    for name in "early", "late", "late":
        kept = jobs.snapshot_users(spark, f"{tmp_path}/{name}", tables=f"{tmp_path}/tables")
    assert _rows(kept.select("country", "valid_from", "valid_to", "is_current")) == [
        ("DE", D(2024, 1, 1), D(2024, 1, 15), False), ("FR", D(2024, 1, 15), None, True)]


def test_exported_files_form_one_csv_text(spark, tmp_path):
    # Made-up ids with a comma, quotes, a line break and outer spaces.
    rows = [("a,b", 1), ('say "hi"', 2), ("two\nlines", 3), (" spaced ", 4), ("plain", None)]
    export_csv(spark.createDataFrame(rows, "id string, n int").repartition(3), f"{tmp_path}/x")
    parts = sorted(f for f in os.listdir(f"{tmp_path}/x") if f.startswith("part-"))
    text = "".join(open(f"{tmp_path}/x/{f}", encoding="utf-8", newline="").read() for f in parts)
    assert len(parts) > 1 and text.startswith("id,n\n") and text.count("id,n") == 1
    header, records = read_export(spark, f"{tmp_path}/x")
    assert header == "id,n"
    assert _rows(records) == sorted(((i, None if n is None else str(n)) for i, n in rows), key=str)


def test_files_for_look_ups_hold_separate_listeners(spark, tmp_path):
    events = spark.range(20_000).select(
        F.col("id").cast("string").alias("event_id"), F.timestamp_seconds("id").cast("timestamp_ntz").alias("event_ts"),
        F.concat(F.lit("user_"), F.col("id") % 100).alias("user_id"), F.lit("e").alias("episode_id"),
        F.lit("play").alias("event_type"), F.lit(1).alias("duration"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = TableStore(spark, str(tmp_path)).save(fact_ops.for_user_lookup(events), "fact")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranges = stored.groupBy("_metadata.file_path").agg(F.min("user_id").alias("low"), F.max("user_id").alias("high"))
    assert ranges.count() >= 4 and ranges.where("'user_2' between low and high").count() <= 2


def test_an_append_writes_few_files_a_day(spark, folder, tmp_path):
    staged = jobs.stage_events(spark, folder).repartition(8)
    incremental.append_fact(TableStore(spark, str(tmp_path)), staged)
    days = [d for d in os.listdir(f"{tmp_path}/fact") if d.startswith("event_date=")]
    assert len(days) == 4
    assert all(len([f for f in os.listdir(f"{tmp_path}/fact/{d}") if f.endswith(".parquet")]) == 1 for d in days)
