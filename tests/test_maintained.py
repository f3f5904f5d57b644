"""Refreshed models against models built over all rows."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from earshot.operators import dimensions, engagement, fact, quality, sessions, staging
from earshot.plans import maintained
from earshot.plans.maintained import check_models, refresh_models, repair_quarantine

START = dt.datetime(2024, 1, 1)


def made_up_loads(spark, seed=2):
    """Three loads of made-up events: late ones, repeats with other durations, broken ones."""
    rng, lines = random.Random(seed), []
    for load in range(3):
        loaded = dt.datetime(2024, 3, 1 + load, tzinfo=dt.timezone.utc)
        for _ in range((60, 60, 300)[load]):
            at = START + dt.timedelta(days=rng.choice([load, load, 0]), minutes=rng.randint(0, 500))
            event = {"user_id": f"u{rng.randint(1, 9)}", "episode_id": f"e{rng.randint(1, 5)}", "timestamp": at.isoformat(),
                     "event_type": rng.choice(["play", "complete", "pause", "stop"]), "duration": rng.choice([None, 5, 60])}
            lines += [(json.dumps(event), loaded, "f")] * rng.choice([1, 1, 2])
        # The last load joins two sessions of this listener.
        for minute in ((0, 50), (), (25,))[load]:
            event = {"user_id": "u0", "episode_id": "e1", "timestamp": f"2024-01-01T00:{minute:02}:00", "event_type": "seek"}
            lines.append((json.dumps(event), loaded, "f"))
    return spark.createDataFrame(lines, "data string, source_file_loaded_at timestamp, source_file_name string")


def all_models(raw):
    staged = staging.stage_events(raw)
    found = sessions.sessionize(staged)
    return {"fact_events": fact.fact_events(staged), "user_sessions": found, "user_session_metrics": sessions.user_session_metrics(found),
            "episode_engagement": engagement.episode_engagement(staged, ordered=False)}


def by_key(df, name):
    return {row[maintained.KEYS[name]]: tuple(row[c] for c in sorted(df.columns)) for row in df.collect()}


def full_checks(tables, users, episodes):
    """The checks over all stored rows."""
    users, episodes = staging.stage_users(users), staging.stage_episodes(episodes)
    return quality.run_checks(
        tables.read("stage_events"), tables.read("quarantine_events"), users, episodes,
        dimensions.labelled(dimensions.dim_users(users), dimensions.USER_DISPLAY_NAMES),
        dimensions.labelled(dimensions.dim_episodes(episodes), dimensions.EPISODE_DISPLAY_NAMES), fact.to_display_names(tables.read("fact_events")))


def test_partial_results_of_broken_rows_add_up(spark):
    """Staging lets no such rows through, but the checks are there to notice if it ever does."""
    day = dt.datetime(2024, 1, 1)
    rows = [("a", day, "u", "e", "play", 1), ("a", day, "u", "e", "play", 2), ("b", day, None, "e", "x", 1), ("c", day, "v", "e", "x", 1),
            (None, day, "v", None, "y", 1), (None, day + dt.timedelta(days=1), "v", "f", "y", 1)]
    table = spark.createDataFrame(rows, "event_id string, event_ts timestamp_ntz, user_id string, episode_id string, event_type string, duration int")
    quarantine = spark.createDataFrame([("new",), ("new",), ("other_issue",), (None,)], "issue_type string")
    users = spark.createDataFrame([("u", None, None)], "`User ID` string, `Signup Date` date, Country string")
    episodes = spark.createDataFrame([("e", None, None)], "`Episode ID` string, `Podcast ID` string, `Duration (seconds)` int")
    dims = spark.createDataFrame([("u",)], "user_id string"), spark.createDataFrame([("e", "p")], "episode_id string, podcast_id string"), users, episodes
    labelled = fact.to_display_names(table)
    parts = quality.partial_fact_checks(labelled.withColumn("event_date", F.to_date("`Event Timestamp`"))).drop("event_date")
    for half in "event_id is null", "event_id is not null":
        parts = parts.unionByName(quality.partial_checks(table.where(half), "stage_events"))
    for half in "issue_type = 'new'", "issue_type is null or issue_type != 'new'":
        parts = parts.unionByName(quality.partial_checks(quarantine.where(half), "quarantine_events"))
    found = {tuple(r) for r in quality.checks_from_partial(parts, *dims).collect()}
    assert found == {tuple(r) for r in quality.run_checks(table, quarantine, *dims, labelled).collect()}
    assert ("fact_events", "Event ID", "unique", 1, "fail") in found and ("fact_events", "User ID", "relationships", 3, "fail") in found


@pytest.mark.parametrize("ids", [("a-b", "c"), ("a", "b-c")])
def test_colliding_keys_give_one_fact_row(spark, raw_from_lines, ids):
    line = lambda user, episode, duration: json.dumps(
        {"user_id": user, "episode_id": episode, "timestamp": "2024-01-01T00:00:00", "event_type": "play", "duration": duration})
    staged = staging.stage_events(raw_from_lines([line(*ids, 3), line("a-b", "c", None), line("a", "b-c", 1), line("", "", 2)]))
    rows = {r["user_id"]: (r["episode_id"], r["duration"]) for r in fact.fact_events(staged).collect()}
    assert rows == {"a": ("b-c", 3), "": ("", 2)}
