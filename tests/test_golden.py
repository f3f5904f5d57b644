import datetime as dt

from pyspark.sql import functions as F

from earshot.operators import engagement, fact, sessions, staging
from tests.fixtures import GOLDEN_LINES

T = dt.datetime


def test_counts(raw_from_lines):
    raw = raw_from_lines(GOLDEN_LINES)
    assert staging.stage_events(raw).count() == 13
    assert staging.quarantine_events(raw).count() == 8
    assert fact.fact_events(staging.stage_events(raw)).count() == 12


def test_event_key(raw_from_lines):
    staged = staging.stage_events(raw_from_lines(GOLDEN_LINES[:1]))
    assert staged.first()["event_id"] == "24c7617d48d5a2752d4824b073e3424c"


def test_quarantine_reasons_in_rule_order(raw_from_lines):
    q = staging.quarantine_events(raw_from_lines(GOLDEN_LINES))
    got = sorted(r["issue_type"] for r in q.collect())
    assert got == sorted(["missing_event_type", "invalid_event_type", "missing_timestamp", "malformed_timestamp",
                          "missing_user_id", "missing_episode_id", "invalid_event_type", "missing_event_type"])


def test_sessions(raw_from_lines):
    got = {tuple(r) for r in sessions.sessionize(staging.stage_events(raw_from_lines(GOLDEN_LINES))).collect()}
    assert got == {
        ("29174f4725667e1b35aacc09aa4aa409", "u1", T(2024, 3, 1, 10), T(2024, 3, 1, 10, 30), 200),
        ("685b2fc4a4e895586620c9b0aabd99a4", "u1", T(2024, 3, 1, 11, 0, 1), T(2024, 3, 1, 11, 0, 1), 350),
        ("7d6de3e36d2ef7f3f0cab83792926be9", "u2", T(2024, 3, 1, 23, 50), T(2024, 3, 2, 0, 10), 60),
        ("be7f581a3702ef0342c8614b9674ddcb", "u2", T(2024, 3, 5, 8), T(2024, 3, 5, 8), 900),
        ("1ec5f845ec42b5b058c755b5ea9a23cb", "u3", T(2024, 3, 2, 9), T(2024, 3, 2, 9, 10), 57),
        ("9c29e107ad93fcf6b9db649a9b3aac59", "u99", T(2023, 12, 31, 23, 59, 59), T(2023, 12, 31, 23, 59, 59), 5),
    }


def test_engagement_in_order(raw_from_lines):
    rows = engagement.episode_engagement(staging.stage_events(raw_from_lines(GOLDEN_LINES))).collect()
    assert [(r[0], r[1], r[2], str(r[3])) for r in rows] == [("e2", 2, 1, "0.500"), ("e1", 3, 1, "0.333")]


def test_user_session_metrics(raw_from_lines):
    s = sessions.sessionize(staging.stage_events(raw_from_lines(GOLDEN_LINES)))
    got = {r["user_id"]: tuple(r)[1:] for r in sessions.user_session_metrics(s).collect()}
    assert got == {
        "u1": (275.0, 2, dt.date(2024, 3, 1), dt.date(2024, 3, 1)),
        "u2": (480.0, 2, dt.date(2024, 3, 1), dt.date(2024, 3, 5)),
        "u3": (57.0, 1, dt.date(2024, 3, 2), dt.date(2024, 3, 2)),
        "u99": (5.0, 1, dt.date(2023, 12, 31), dt.date(2023, 12, 31)),
    }


def test_staged_plus_quarantined_is_json_rows(raw_from_lines):
    raw = raw_from_lines(GOLDEN_LINES + ["", "  ", "{bad"])
    classified = staging.classify_lines(raw)
    kinds = {r["line_kind"]: r["count"] for r in classified.groupBy("line_kind").count().collect()}
    assert kinds == {"json": 21, "blank": 2, "dead_letter": 1}
    assert staging.stage_events(raw).count() + staging.quarantine_events(raw).count() == 21


def test_schemas(raw_from_lines):
    staged = staging.stage_events(raw_from_lines(GOLDEN_LINES))
    assert [(f.name, f.dataType.simpleString()) for f in staged.schema] == [
        ("event_id", "string"), ("user_id", "string"), ("episode_id", "string"), ("event_ts", "timestamp_ntz"),
        ("event_type", "string"), ("duration", "int")]
    s = sessions.sessionize(staged)
    assert [f.dataType.simpleString() for f in s.schema] == ["string", "string", "timestamp_ntz", "timestamp_ntz",
                                                              "bigint"]
    e = engagement.episode_engagement(staged)
    assert [f.dataType.simpleString() for f in e.schema] == ["string", "bigint", "bigint", "decimal(4,3)"]
    assert staged.where(F.col("user_id") == "u2").where(F.col("event_type") == "seek").first()["event_ts"] \
        == T(2024, 3, 2, 0, 10)
