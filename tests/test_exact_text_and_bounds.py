"""Line ends, time bounds and tables without rows."""

import datetime as dt

from pyspark.sql import functions as F

from earshot.operators import fact, quality, staging
from earshot.plans.incremental import append_fact, upsert_changed_days
from earshot.sources.landing import land_event_files
from earshot.sources.tables import TableStore

PLAY = '{"user_id":"u","episode_id":"e","timestamp":"2024-02-01T10:00:00Z","event_type":"play"%s}'


def test_a_lone_carriage_return_stays_in_its_line(spark, tmp_path):
    full, blank = tmp_path / "a.jsonl", tmp_path / "b.jsonl"
    full.write_bytes((PLAY % ',\r"duration":5').encode() + b"\r\n" + (PLAY % "").encode() + b"\n")
    blank.write_bytes(b"  \n")
    store = TableStore(spark, str(tmp_path / "tables"))
    report = land_event_files(spark, [str(full), str(blank)], store)
    assert {(r.source_file_name, r.rows) for r in report.collect()} == {("a.jsonl", 2), ("b.jsonl", 0)}
    assert {r.data for r in store.load("raw_event_files").collect()} == {PLAY % ',\r"duration":5', PLAY % ""}


def test_a_duration_with_a_line_end_is_no_integer(raw_from_lines):
    lines = [PLAY % ',"duration":"12"', PLAY % r',"duration":"12\n"']
    assert [r.duration for r in staging.stage_events(raw_from_lines(lines)).collect()] == [12]
    assert [r.issue_type for r in staging.quarantine_events(raw_from_lines(lines)).collect()] == ["other_issue"]


def test_the_accepted_range_knows_no_time_zone(spark):
    times = ["2023-12-31 23:59:59", "2024-01-01 00:00:00", None]
    events = spark.createDataFrame([(t,) for t in times], "t string").select(F.lit("k").alias("event_id"), F.col("t").cast("timestamp_ntz").alias("event_ts"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert [r.event_ts for r in quality.events_before_range(events).collect()] == [dt.datetime(2023, 12, 31, 23, 59, 59)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_increments_start_from_tables_without_rows(spark, raw_from_lines, tmp_path):
    store = TableStore(spark, str(tmp_path))
    nothing, one = staging.stage_events(raw_from_lines([])), staging.stage_events(raw_from_lines([PLAY % ""]))
    assert append_fact(store, nothing).count() == 0
    assert append_fact(store, one).count() == 1
    store.save(fact.layout_by_day(fact.with_event_date(fact.fact_events(nothing))), "fact_by_day", partition_by=fact.DAY_LAYOUT)
    assert upsert_changed_days(store, one).count() == 1
