"""Loads, streams and builds that break off, are repeated or taken back."""

import datetime as dt
import json

import pytest

from earshot.operators import fact
from earshot.plans import build
from earshot.plans.published import BuildStore, count_published, make_current, published_builds
from earshot.sources.raw import EPISODES_SCHEMA, USERS_SCHEMA


def event(n, **fields):
    """A made-up event."""
    return json.dumps({"user_id": f"u{n % 7}", "episode_id": "e1", "timestamp": f"2024-01-{1 + n % 28:02}T00:00:00", "event_type": "play"} | fields)


def test_all_names_move_between_builds_together(spark, tmp_path, raw_from_lines):
    root = str(tmp_path)
    users = spark.createDataFrame([("u1", None, "DE")], USERS_SCHEMA)
    episodes = spark.createDataFrame([], EPISODES_SCHEMA)

    def publish(lines):
        store = BuildStore(spark, root)
        build.build_models(spark, raw_from_lines(lines), users, episodes, store)
        make_current(spark, root, store.build, schema="test_builds")

    count = lambda: {row["name"]: row["rows"] for row in count_published(spark, "rows", schema="test_builds").collect()}
    publish([event(1)])
    first = count()
    assert first == {"dim_users": 1, "dim_episodes": 0, "fact_user_events": 1, "mart_top_episodes": 1, "mart_user_session_metrics": 1}
    publish([event(n) for n in range(5)])
    assert count()["fact_user_events"] == 5
    # A build that breaks off before it is made current.
    broken = BuildStore(spark, root)
    broken.save(users, "dim_users")
    assert count()["fact_user_events"] == 5 and count()["dim_users"] == 1
    for _ in range(2):
        make_current(spark, root, published_builds(spark, root)[0], schema="test_builds")
        assert count() == first and len(published_builds(spark, root)) == 3
