"""Sessionization compared with a brute-force version on generated timelines."""

import datetime as dt
import hashlib
import random

from earshot.operators.sessions import merge_sessions, sessionize


def brute_force(rows, gap=dt.timedelta(minutes=30)):
    out = {}
    for user in {r[0] for r in rows}:
        events = sorted((r for r in rows if r[0] == user), key=lambda r: r[1])
        number, prev = 0, None
        for _, ts, dur in events:
            if prev is None or ts - prev > gap:
                number += 1
            key = hashlib.md5(f"{user}-{number}".encode()).hexdigest()
            s = out.setdefault(key, [user, ts, ts, 0])
            s[1], s[2], s[3] = min(s[1], ts), max(s[2], ts), s[3] + (dur or 0)
            prev = ts
    return {(k, *v) for k, v in out.items()}


def test_matches_brute_force_across_bucket_boundaries(spark):
    rng = random.Random(7)
    rows = []
    start = dt.datetime(2024, 1, 1, 0, 0)
    for user in ["hot", "a", "b", "", "c d"]:
        t = start
        for _ in range(400 if user == "hot" else 60):
            # Gaps around the 30-minute limit, ties, and runs crossing hour and day boundaries.
            t += rng.choice([dt.timedelta(0), dt.timedelta(minutes=30), dt.timedelta(minutes=30, seconds=1),
                             dt.timedelta(minutes=29, seconds=59), dt.timedelta(minutes=7),
                             dt.timedelta(hours=5), dt.timedelta(microseconds=1)])
            rows.append((user, t, rng.choice([None, 0, 5, -2, 300])))
    df = spark.createDataFrame(rows, "user_id string, event_ts timestamp_ntz, duration int")
    assert {tuple(r) for r in sessionize(df).collect()} == brute_force(rows)
    # The bucket width changes only how work is spread.
    assert {tuple(r) for r in sessionize(df, bucket="minute").collect()} == brute_force(rows)
    assert {tuple(r) for r in sessionize(df, bucket="day").collect()} == brute_force(rows)


def test_input_order_and_partitioning_do_not_matter(spark):
    rows = [("u", dt.datetime(2024, 1, 1, 10) + dt.timedelta(minutes=m), 1) for m in (0, 20, 55, 56, 200)]
    df = spark.createDataFrame(rows, "user_id string, event_ts timestamp_ntz, duration int")
    a = {tuple(r) for r in sessionize(df).collect()}
    b = {tuple(r) for r in sessionize(df.repartition(5).orderBy("duration")).collect()}
    assert a == b and len(a) == 3


def test_merged_sessions_equal_a_full_cut(spark):
    rng = random.Random(11)
    rows = []
    for user in ["hot", "a", "b"]:
        t = dt.datetime(2024, 1, 1)
        for _ in range(150):
            t += rng.choice([dt.timedelta(minutes=m) for m in (0, 5, 29, 30, 31, 45, 300)])
            rows.append((user, t, rng.choice([None, 3, 10])))
    # Three sets of events, old and new mixed; the last one has none of listener b.
    sets = [[], [], []]
    for row in rows:
        sets[rng.choice([0, 0, 1, 2]) if row[0] != "b" else rng.choice([0, 1])].append(row)
    frame = lambda x: spark.createDataFrame(x, "user_id string, event_ts timestamp_ntz, duration int")
    first, second, third = (sessionize(frame(x)) for x in sets)
    merged = merge_sessions(merge_sessions(first.unionByName(third)).unionByName(second))
    assert {tuple(r) for r in merged.collect()} == {tuple(r) for r in sessionize(frame(rows)).collect()}
