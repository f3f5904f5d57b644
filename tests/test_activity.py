"""Retention curves and churn flags against brute-force versions on made-up sessions."""

import datetime as dt
from collections import defaultdict

from earshot.operators.activity import listener_churn, listener_retention

SESSIONS = [  # (user, start) on a made-up calendar; Monday 2024-01-01 starts week 0.
    ("a", dt.datetime(2024, 1, 1, 9)), ("a", dt.datetime(2024, 1, 9, 9)), ("a", dt.datetime(2024, 1, 23, 9)),
    ("b", dt.datetime(2024, 1, 3, 9)), ("b", dt.datetime(2024, 1, 4, 9)),
    ("c", dt.datetime(2024, 1, 10, 9)), ("c", dt.datetime(2024, 2, 20, 9)),
    ("d", dt.datetime(2024, 1, 11, 9)),
]
USERS = [("a", "DE"), ("b", "DE"), ("c", None), ("c", "FR")]


def _frames(spark):
    s = spark.createDataFrame([(f"{u}{i}", u, t, t + dt.timedelta(minutes=20), 60) for i, (u, t) in enumerate(SESSIONS)],
                              "session_id string, user_id string, session_start timestamp_ntz, "
                              "session_end timestamp_ntz, session_duration long")
    users = spark.createDataFrame(USERS, "user_id string, country string")
    return s, users


def test_retention_matches_brute_force(spark):
    s, users = _frames(spark)
    monday = lambda t: (t - dt.timedelta(days=t.weekday())).date()
    weeks = defaultdict(set)
    for u, t in SESSIONS:
        weeks[u].add(monday(t))
    countries = defaultdict(list)
    for u, c in USERS:
        countries[u].append(c)
    want = defaultdict(int)
    for u, ws in weeks.items():
        cohort = min(ws)
        for c in countries.get(u, [None]):
            for w in ws:
                want[(cohort, c, (w - cohort).days // 7)] += 1
    got = {(r["cohort_week"], r["country"], r["weeks_since"]): r["listeners"]
           for r in listener_retention(s, users).collect()}
    assert got == dict(want)
    shares = {(r["cohort_week"], r["country"], r["weeks_since"]): r["retention"]
              for r in listener_retention(s, users).collect()}
    assert all(v == want[k] / want[(k[0], k[1], 0)] for k, v in shares.items())


def test_churn_flags(spark):
    s, users = _frames(spark)
    rows = {(r["user_id"], r["country"]): (r["last_session_date"], r["days_inactive"], r["churned"])
            for r in listener_churn(s, users, as_of=dt.date(2024, 2, 20), inactive_days=28).collect()}
    assert rows == {
        ("a", "DE"): (dt.date(2024, 1, 23), 28, False),
        ("b", "DE"): (dt.date(2024, 1, 4), 47, True),
        ("c", None): (dt.date(2024, 2, 20), 0, False),
        ("c", "FR"): (dt.date(2024, 2, 20), 0, False),
        ("d", None): (dt.date(2024, 1, 11), 40, True),
    }
