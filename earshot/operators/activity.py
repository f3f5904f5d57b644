"""Listener activity reports: daily actives, country session metrics,
inactive users, retention curves and churn."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.engagement import user_countries


def daily_active_listeners(staged: DataFrame) -> DataFrame:
    """Distinct user_id texts per calendar date of event_ts (exact count).

    Spark plans the distinct count as (date, user) partial aggregates first,
    so a very active user is collapsed to one row per day before the shuffle.
    """
    return staged.groupBy(F.col("event_ts").cast("date").alias("event_date")).agg(
        F.countDistinct("user_id").alias("listeners"))


def approx_daily_active_listeners(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listeners per day, for cheap dashboards."""
    return staged.groupBy(F.col("event_ts").cast("date").alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("listeners_estimate"))


def session_metrics_by_country(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Per listener country (NULL is a group): sessions, mean session_duration
    and distinct listeners. Sessions are summed per user before the join."""
    per_user = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"),
                                               F.sum("session_duration").cast("long").alias("total"))
    mapped = per_user.join(user_countries(users), "user_id", "left")
    return mapped.groupBy("country").agg(
        F.sum("n").cast("long").alias("sessions"),
        (F.sum("total") / F.sum("n")).cast("double").alias("avg_session_duration"),
        F.count(F.lit(1)).alias("listeners"))


def inactive_users(users: DataFrame, staged: DataFrame) -> DataFrame:
    """Distinct dimension user ids with no valid event under exactly that id."""
    active = staged.select("user_id").distinct()
    known = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return known.join(active, "user_id", "left_anti")


def listener_retention(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Weekly retention curves by first-listen cohort and listener country.

    A listener's cohort is the ISO week (starting Monday) of their first
    session. For each cohort, country and week offset k >= 0, ``listeners`` is
    how many of the cohort had a session starting in week k, and ``retention``
    that number over the cohort's size. Activity is reduced to one row per
    (user, week) before anything is joined.
    """
    weekly = sessions.select("user_id", F.date_trunc("week", "session_start").cast("date").alias("week")).distinct()
    first = weekly.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    active = weekly.join(first, "user_id").withColumn(
        "weeks_since", (F.datediff("week", "cohort_week") / 7).cast("int"))
    mapped = active.join(user_countries(users), "user_id", "left")
    curve = mapped.groupBy("cohort_week", "country", "weeks_since").agg(F.count(F.lit(1)).alias("listeners"))
    # Cohort size is week 0 of the same (cohort, country) curve; a window keeps
    # the NULL-country group together, which an equi-join on country would not.
    cohort = Window.partitionBy("cohort_week", "country")
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("listeners"))).over(cohort)
    return (curve.withColumn("cohort_listeners", size)
            .withColumn("retention", F.col("listeners") / F.col("cohort_listeners"))
            .select("cohort_week", "country", "weeks_since", "cohort_listeners", "listeners", "retention"))


def listener_churn(sessions: DataFrame, users: DataFrame, as_of: dt.date | None = None,
                   inactive_days: int = 28) -> DataFrame:
    """Per listener: last session date, days inactive at ``as_of`` and whether
    they churned (no session start in the last ``inactive_days`` days).

    ``as_of`` defaults to the date of the latest session end in the data,
    taken from the same per-user figures. Listener countries come from the user
    dimension (NULL when unknown; a user with two countries gives two rows).
    """
    per_user = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("session_start").cast("date").alias("first_session_date"),
        F.max("session_start").cast("date").alias("last_session_date"), F.max("session_end").alias("last_end"))
    latest = per_user.agg(F.max("last_end").cast("date")).scalar() if as_of is None else F.lit(as_of)
    day = latest.cast("date")
    out = per_user.join(user_countries(users), "user_id", "left").withColumn(
        "days_inactive", F.datediff(day, F.col("last_session_date")))
    return out.select("user_id", "country", "sessions", "first_session_date", "last_session_date",
                      day.alias("as_of"), "days_inactive",
                      (F.col("days_inactive") > inactive_days).alias("churned"))
