"""Type-2 history built one extract at a time equals the full rebuild."""

import datetime as dt
import random
import os
import tempfile

from pyspark.sql import functions as F

from earshot.operators import history
from earshot.sources import raw
from earshot.sources.tables import TableStore

TRACKED = ("signup_date", "country")


def test_incremental_history_equals_rebuild(spark, data_root):
    extracts = raw.user_extracts(spark, os.path.join(data_root, "odd"))
    full = {tuple(r) for r in history.snapshot_dimension(extracts, "user_id", TRACKED).collect()}
    store = TableStore(spark, tempfile.mkdtemp(prefix="history-"))
    dates = sorted(r[0] for r in extracts.select("extract_date").distinct().collect())
    first = extracts.where(F.col("extract_date") == dates[0])
    store.save(history.snapshot_dimension(first, "user_id", TRACKED), "h0")
    for i, day in enumerate(dates[1:], start=1):
        step = history.apply_extract(store.load(f"h{i - 1}"), extracts.where(F.col("extract_date") == day),
                                     "user_id", TRACKED)
        store.save(step, f"h{i}")
    last = store.load(f"h{len(dates) - 1}")
    assert {tuple(r) for r in last.collect()} == full
    # Applying the latest extract again changes nothing.
    again = history.apply_extract(last, extracts.where(F.col("extract_date") == dates[-1]), "user_id", TRACKED)
    assert {tuple(r) for r in again.collect()} == full


def test_versions_follow_the_rules(spark):
    D = dt.date
    rows = [
        # One extract with a repeated row and a differing row: the row sorting first (nulls last) wins.
        ("u1", D(2023, 1, 5), "DE", D(2024, 1, 7)), ("u1", D(2023, 1, 5), "DE", D(2024, 1, 7)),
        ("u1", D(2023, 1, 5), None, D(2024, 1, 7)),
        # Absent on 2024-01-14: nothing changes. Same values on 2024-01-21: no new version.
        ("u1", D(2023, 1, 5), "DE", D(2024, 1, 21)),
        # A change to NULL is a change; back to DE is another.
        ("u1", D(2023, 1, 5), None, D(2024, 1, 28)),
        ("u1", D(2023, 1, 5), "DE", D(2024, 2, 4)),
        ("u2", None, "FR", D(2024, 1, 14)),
    ]
    extracts = spark.createDataFrame(rows, "user_id string, signup_date date, country string, extract_date date")
    got = {tuple(r) for r in history.snapshot_dimension(extracts, "user_id", TRACKED).collect()}
    assert got == {
        ("u1", D(2023, 1, 5), "DE", D(2024, 1, 7), D(2024, 1, 28), False),
        ("u1", D(2023, 1, 5), None, D(2024, 1, 28), D(2024, 2, 4), False),
        ("u1", D(2023, 1, 5), "DE", D(2024, 2, 4), None, True),
        ("u2", None, "FR", D(2024, 1, 14), None, True),
    }
    moves = {tuple(r) for r in history.column_changes(
        history.snapshot_dimension(extracts, "user_id", TRACKED), "user_id", "country").collect()}
    assert moves == {("u1", D(2024, 1, 28), "DE", None), ("u1", D(2024, 2, 4), None, "DE")}


def test_version_in_force_at_event_time(spark):
    D = dt.date
    hist = spark.createDataFrame(
        [("u1", "DE", D(2024, 1, 7), D(2024, 1, 28)), ("u1", "FR", D(2024, 1, 28), None)],
        "user_id string, country string, valid_from date, valid_to date")
    events = spark.createDataFrame(
        [("a", "u1", dt.datetime(2024, 1, 6, 23, 59, 59)), ("b", "u1", dt.datetime(2024, 1, 7, 0, 0)),
         ("c", "u1", dt.datetime(2024, 1, 27, 23, 59, 59)), ("d", "u1", dt.datetime(2024, 1, 28, 0, 0)),
         ("e", "u9", dt.datetime(2024, 2, 1))],
        "event_id string, user_id string, event_ts timestamp_ntz")
    got = {r["event_id"]: r["country"] for r in history.dimension_as_of(events, hist, "user_id", ("country",)).collect()}
    assert got == {"a": None, "b": "DE", "c": "DE", "d": "FR", "e": None}


def test_version_in_force_with_many_versions_and_gaps(spark):
    rng, start = random.Random(5), dt.date(2024, 1, 1)
    day = lambda n: start + dt.timedelta(days=n)
    versions = []
    for user in "u1", "u2", None:
        days = sorted(rng.sample(range(400), 150))
        # Some versions end before the next one starts.
        versions += [(user, n, day(a), None if b is None else day(b - (n % 5 == 0 and b - a > 1))) for n, (a, b) in enumerate(zip(days, days[1:] + [None]))]
    events = [(n, rng.choice(["u1", "u1", "u2", "u3", None]), dt.datetime(2023, 12, 20) + dt.timedelta(hours=rng.randint(0, 430 * 24)))
              for n in range(500)] + [(500, "u1", None)]
    expected = {}
    for n, user, at in events:
        found = [(v, a) for u, v, a, b in versions if user and at and u == user and a <= at.date() and (b is None or at.date() < b)]
        expected[n] = found[0] if found else (None, None)
    result = history.dimension_as_of(spark.createDataFrame(events, "n int, user_id string, event_ts timestamp_ntz"),
                                     spark.createDataFrame(versions, "user_id string, v int, valid_from date, valid_to date"), "user_id", ("v",))
    assert {r["n"]: (r["v"], r["valid_from"]) for r in result.collect()} == expected
    assert result.count() == len(events)
