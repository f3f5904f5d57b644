"""Payload profile, device sessions, per-podcast exports, published names, history updates and erasure."""

import datetime as dt

from pyspark.sql import functions as F

from earshot.operators.payload_profile import payload_fields, payload_field_profile
from earshot.operators.sessions import sessions_by_label
from earshot.operators.staging import classify_lines, staged_with_device
from earshot.plans import jobs
from earshot.sources.export import export_csv_by
from earshot.sources.tables import TableStore

D = dt.date


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_fields_of_one_payload():
    line = '{"a": 1, "a": "x", "b": {"c": null, "d": {"e": [{"f": 1}]}}, "b.c": true, "\\u0041": 1.5}'
    assert payload_fields(line) == {("a", "string"), ("b", "object"), ("b.c", "null"), ("b.d", "object"),
                                    ("b.d.e", "array"), ("b.c", "boolean"), ("A", "number")}
    assert payload_fields("[1]") == payload_fields("null") == set()
    assert payload_fields('{"n": ' + "9" * 5000 + "}") == {("n", "number")}


def test_profile_counts_payloads(spark, raw_from_lines):
    rows = _rows(payload_field_profile(classify_lines(raw_from_lines(
        ['{"a": 1}', '{"a": 2}\r', '{"a": "x"}', "[1]", "{broken", "  "]))).select("path", "json_type", "rows"))
    assert rows == [("a", "number", 2), ("a", "string", 1)]


def test_sessions_by_device(spark, raw_from_lines):
    # Made-up events: one session with two devices, then one whose device is unknown or no object.
    event = '{{"user_id":"u","episode_id":"e","timestamp":"2024-03-01T{}","event_type":"play","duration":{}{}}}'
    lines = [event.format("10:00:00", 5, ',"device":{"os":"ios"}'), event.format("10:00:00", 7, ',"device":{"os":"ios"}'),
             event.format("10:10:00", -1, ',"device":{"os":"web","os":"tv"}'),
             event.format("12:00:00", 3, ""), event.format("12:00:00", "null", ',"device":"{\\"os\\":\\"ios\\"}"'),
             event.format("12:01:00", 2, ',"device":{"OS":"ios","os":null}'), event.format("12:02:00", 1, ',"device":{"os":7}')]
    result = sessions_by_label(staged_with_device(classify_lines(raw_from_lines(lines))), "device_os")
    assert result.columns == ["device_os", "sessions", "listening_seconds"]
    assert _rows(result) == sorted([("7", 1, 1), ("ios", 1, 12), ("tv", 1, -1), (None, 1, 5)], key=str)


def test_listening_time_by_device_adds_up(spark, data_root):
    by_device = jobs.sessions_by_device(spark, f"{data_root}/sf0.001").agg(F.sum("listening_seconds")).first()[0]
    assert by_device == jobs.user_sessions(spark, f"{data_root}/sf0.001").agg(F.sum("session_duration")).first()[0]


def test_separate_exports_keep_odd_ids(spark, tmp_path):
    # Made-up ids that differ only in case or spaces, or hold separators.
    rows = [(p, e, 1) for p in ("", " ", "P", "p", "a/b=c", 'say "hi"', "é\\") for e in ("x,y", "two\r\nlines", " spaced ", "cr\r", "")]
    path = f"{tmp_path}/x"
    export_csv_by(spark.createDataFrame([("gone", "e", 1)], "podcast string, id string, n int"), "podcast", path)
    back = export_csv_by(spark.createDataFrame(rows, "podcast string, id string, n int"), "podcast", path)
    assert _rows(back) == sorted(rows, key=str)
    assert back.groupBy("_metadata.file_path").agg(F.count_distinct("podcast").alias("n")).where("n > 1").count() == 0
    assert export_csv_by(spark.createDataFrame([], "podcast string, id string, n int"), "podcast", path).count() == 0


def test_history_updates_report_changes(spark, tmp_path):
    days = D(2024, 1, 1), D(2024, 1, 8), D(2024, 1, 15)
    users = [("a", "DE", days[0]), ("b", "DE", days[0]), ("b", "DE", days[0]), ("a", "FR", days[1]), ("c", "US", days[1]),
             ("a", "FR", days[2]), ("b", "DE", days[2]), ("c", None, days[2])]
    spark.createDataFrame(users, "user_id string, country string, extract_date date").withColumn(
        "signup_date", F.lit(days[0])).write.parquet(f"{tmp_path}/user_extracts.parquet")
    spark.createDataFrame([], "episode_id string, podcast_id string, title string, release_date date, duration_seconds int, "
                          "extract_date date").write.parquet(f"{tmp_path}/episode_extracts.parquet")
    expected = [("users", days[0], 2, 0, 0, 0), ("users", days[1], 1, 1, 0, 1), ("users", days[2], 0, 1, 2, 0)]
    for _ in range(2):
        assert _rows(jobs.update_dimension_history(spark, str(tmp_path), f"{tmp_path}/tables")) == sorted(expected, key=str)
        kept = TableStore(spark, f"{tmp_path}/tables").load("user_history")
        assert _rows(kept) == _rows(jobs._user_history(spark, str(tmp_path)).select(kept.columns))


def test_published_names_answer_sql(spark, data_root):
    folder = f"{data_root}/sf0.001"
    first = _rows(jobs.publish_models(spark, folder))
    assert len(first) == 10 and _rows(jobs.publish_models(spark, folder)) == first
    assert spark.sql("SELECT `Event ID` FROM fact_user_events").count() == jobs.fact_events(spark, folder).count()


def test_each_build_adds_to_the_check_history(spark, data_root):
    kept = jobs.check_history(spark, f"{data_root}/odd")
    assert _rows(kept.groupBy("run").count()) == [(1, 24), (2, 24)]
    assert _rows(kept.where("run = 2").drop("run")) == _rows(jobs.check_results(spark, f"{data_root}/odd"))


def test_deleted_listeners_leave_every_table(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    extracts = spark.read.parquet(f"{folder}/user_extracts.parquet").select("user_id", "extract_date").distinct().collect()
    latest = max(r.extract_date for r in extracts)
    deleted = {r.user_id for r in extracts} - {r.user_id for r in extracts if r.extract_date == latest}
    left = jobs.erase_deleted_listeners(spark, folder, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    before = classify_lines(spark.read.parquet(f"{folder}/raw_event_files.parquet")).where("line_kind = 'json'")
    stay = before.where(F.col("f.user_id").isNull() | ~F.col("f.user_id").isin(*deleted))
    assert deleted and left.count() == stay.count() < before.count()
    for name, column in {"stage_events": "user_id", "quarantine_events": "user_id", "fact_user_events": "`User ID`",
                         "user_sessions": "user_id", "mart_user_session_metrics": "user_id", "dim_users": "`User ID`",
                         "user_extracts": "user_id", "user_history": "user_id"}.items():
        assert store.load(name).where(F.col(column).isin(*deleted)).count() == 0, name
