import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from earshot.functions.rates import completion_rate
from earshot.operators import fact, sessions, staging


def _event(ts="2024-03-01T10:00:00Z", **extra):
    import json
    base = {"user_id": "u1", "episode_id": "e1", "timestamp": ts, "event_type": "play"}
    base.update(extra)
    return json.dumps(base)


def test_blank_and_dead_letter_lines(raw_from_lines):
    lines = ["", "   ", "\t", " \t ", '{"user_id":"u1"', "{'user_id':'u1'}", '{"a":1} trailing', '{"a":1}{"b":2}',
             '{"a":1}] x', "[1,2]", "null", '{"a":1}\r', "  {}  "]
    kinds = [r["line_kind"] for r in staging.classify_lines(raw_from_lines(lines)).collect()]
    assert kinds == ["blank"] * 4 + ["dead_letter"] * 5 + ["json"] * 4


def test_dead_letters_keep_columns(raw_from_lines):
    out = staging.dead_letters(raw_from_lines(['{"x"', _event()])).collect()
    assert [r["data"] for r in out] == ['{"x"']
    assert out[0]["source_file_name"] == "listening-20240301T10-s000.jsonl"


def test_impossible_timestamp_and_bad_durations_are_quarantined(raw_from_lines):
    lines = [_event(ts="2024-02-30T10:00:00"), _event(duration=12.5), _event(duration=""), _event(duration=2147483648),
             _event(duration="12"), _event(duration=-3), _event(duration=None)]
    q = {(r["timestamp"], r["duration"]): r["issue_type"]
         for r in staging.quarantine_events(raw_from_lines(lines)).collect()}
    ts = "2024-03-01T10:00:00Z"
    assert q == {("2024-02-30T10:00:00", None): "malformed_timestamp", (ts, "12.5"): "other_issue",
                 (ts, ""): "other_issue", (ts, "2147483648"): "other_issue"}
    staged = sorted((r["duration"] is None, r["duration"]) for r in staging.stage_events(raw_from_lines(lines)).collect())
    assert staged == [(False, -3), (False, 12), (True, None)]


def test_strict_mode_fails_the_job(raw_from_lines):
    with pytest.raises(PySparkException):
        staging.stage_events_strict(raw_from_lines([_event(), _event(duration=12.5)])).count()
    # A fault on a row that already breaks an earlier rule is not fatal.
    ok = staging.stage_events_strict(raw_from_lines([_event(), _event(ts="2024-02-30T10:00:00", event_type="PLAY")]))
    assert ok.count() == 1


def test_strict_mode_without_dead_letters_fails_on_broken_lines(raw_from_lines):
    lines = [_event(), '{"user_id":"u1"']
    assert staging.stage_events_strict(raw_from_lines(lines)).count() == 1
    with pytest.raises(PySparkException):
        staging.stage_events_strict(raw_from_lines(lines), dead_letter=False).count()


def test_repeated_key_keeps_last_value(raw_from_lines):
    line = '{"user_id":"u1","episode_id":"e1","timestamp":"2024-03-01T10:00:00Z","event_type":"play","duration":5,"duration":7}'
    assert staging.stage_events(raw_from_lines([line])).first()["duration"] == 7


def test_ids_kept_verbatim(raw_from_lines):
    lines = [_event(user_id=""), _event(user_id=7), _event(user_id=" u1"), _event(user_id="U1")]
    got = sorted(r["user_id"] for r in staging.stage_events(raw_from_lines(lines)).collect())
    assert got == ["", " u1", "7", "U1"]


def test_quarantine_data_without_carriage_return(raw_from_lines):
    out = staging.quarantine_events(raw_from_lines(['{"event_type":"stop"}\r'])).first()
    assert out["data"] == '{"event_type":"stop"}' and out["issue_type"] == "invalid_event_type"


def test_gap_just_over_thirty_minutes_splits(spark):
    rows = [("u", dt.datetime(2024, 1, 1, 10, 0, 0), 1), ("u", dt.datetime(2024, 1, 1, 10, 30, 0, 500000), 2),
            ("v", dt.datetime(2024, 1, 1, 10, 0, 0), 1), ("v", dt.datetime(2024, 1, 1, 10, 30, 0), 2)]
    events = spark.createDataFrame(rows, "user_id string, event_ts timestamp_ntz, duration int")
    got = {r["user_id"]: r["count"] for r in sessions.sessionize(events).groupBy("user_id").count().collect()}
    assert got == {"u": 2, "v": 1}


def test_fact_keeps_largest_duration(spark):
    rows = [("k", dt.datetime(2024, 1, 1), "u", "e", "play", d) for d in (10, 20, None)]
    staged = spark.createDataFrame(rows, "event_id string, event_ts timestamp_ntz, user_id string, episode_id string, "
                                         "event_type string, duration int")
    assert fact.fact_events(staged).first()["duration"] == 20


@pytest.mark.parametrize("c,n,expected", [(201, 400, "0.503"), (1, 3, "0.333"), (2, 3, "0.667"), (1, 2, "0.500"),
                                          (0, 5, "0.000"), (7, 7, "1.000"), (1, 8, "0.125"), (1, 16, "0.063")])
def test_completion_rate_rounds_half_away_from_zero(spark, c, n, expected):
    df = spark.createDataFrame([(c, n)], "c long, n long").select(completion_rate("c", "n").alias("r"))
    assert str(df.first()["r"]) == expected


def test_completion_rate_exhaustive_small(spark):
    pairs = [(c, n) for n in range(1, 401) for c in range(0, n + 1)]
    df = spark.createDataFrame(pairs, "c long, n long").select("c", "n", completion_rate("c", "n").cast("string").alias("r"))
    from decimal import ROUND_HALF_UP, Decimal
    bad = [r for r in df.collect()
           if Decimal(r["r"]) != (Decimal(r["c"]) / Decimal(r["n"])).quantize(Decimal("0.001"), ROUND_HALF_UP)]
    assert bad == []


def test_empty_input_gives_empty_outputs(raw_from_lines):
    raw = raw_from_lines([])
    staged = staging.stage_events(raw)
    assert staged.count() == 0
    assert sessions.sessionize(staged).count() == 0
    assert fact.fact_events(staged).count() == 0


def test_reload_same_file_doubles_sessions_not_fact(raw_from_lines):
    from tests.fixtures import GOLDEN_LINES
    once = staging.stage_events(raw_from_lines(GOLDEN_LINES))
    twice = once.unionByName(once)
    assert fact.fact_events(twice).count() == fact.fact_events(once).count()
    total = lambda df: sessions.sessionize(df).agg(F.sum("session_duration")).first()[0]
    assert total(twice) == 2 * total(once)


def test_only_quarantined_events_keep_their_text(raw_from_lines):
    raw = raw_from_lines([_event(), _event(event_type="PLAY"), "{broken", " "])
    kept = staging.without_valid_text(staging.classify_lines(raw))
    assert [(r["data"] is None, r["issue_type"]) for r in kept.collect()] == [(True, None), (False, "invalid_event_type")]
    for rows in staging.staged_from_classified, staging.quarantine_from_classified:
        assert rows(kept).collect() == rows(staging.classify_lines(raw)).collect()
