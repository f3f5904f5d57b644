"""Approximate counts stay within 5% of the exact ones, on every row."""

import os

from earshot.plans import jobs


def _within(spark, data_dir, approx, exact, key, est, val):
    a = {r[key]: r[est] for r in getattr(jobs, approx)(spark, data_dir).collect()}
    e = {r[key]: r[val] for r in getattr(jobs, exact)(spark, data_dir).collect()}
    assert a.keys() == e.keys()
    assert all(abs(a[k] - e[k]) <= 0.05 * e[k] for k in e)


def test_daily_listeners_estimate(spark, data_root):
    _within(spark, os.path.join(data_root, "sf0.01"), "approx_daily_active_listeners", "daily_active_listeners",
            "event_date", "listeners_estimate", "listeners")


def test_unique_plays_estimate(spark, data_root):
    _within(spark, os.path.join(data_root, "sf0.01"), "approx_unique_plays", "episode_engagement",
            "episode_id", "plays_estimate", "unique_plays")
