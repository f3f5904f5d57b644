"""Inactivity sessions per listener and the per-listener session mart.

A session is a run of one user's events (all types and episodes together, in
event-time order) in which no gap exceeds 30 minutes; equal timestamps always
share a session. Sessions are numbered from 1 per user, and the key is
MD5(user_id || '-' || number).

The plain formulation is a window over each user's whole history, which puts
every event of a user in one task. One runaway client can send a large share
of all events, so the work is split by time instead:

1. A user's events of one moment are summed, with a partial step before the
   shuffle, so a burst shrinks to its distinct timestamps.
2. These moments are partitioned by (user, hour bucket). Within a bucket a window
   finds local gaps and cuts the bucket into *fragments*, which are
   pre-aggregated (first, last, summed duration) before anything else moves.
3. Fragments, at most a few per user-hour, are ordered per user: a fragment
   opens a session when the user's previous fragment ended more than the gap
   earlier. A running sum of those openings numbers the sessions.
4. Fragments sharing a number are merged into sessions.

Only step 1 touches every event, and each task of step 2 holds one user-hour.
Step 3 sees one row per fragment, so even a user with a third of all events
contributes at most the number of hours covered plus its session count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.keys import surrogate_key

SESSION_COLUMNS = ("session_id", "user_id", "session_start", "session_end", "session_duration")


def _numbered_fragments(events: DataFrame, gap: str, bucket: str, user_col: str, ts_col: str, duration_col: str,
                        label_col: str | None = None) -> DataFrame:
    """Fragments with the number of their session; with ``label_col`` also the distinct
    values it has in them, as ``labels`` (structs, so that NULL is one of them)."""
    limit = F.expr(f"INTERVAL {gap}")
    label = [F.struct(F.col(label_col).alias("value")).alias("label")] if label_col else []
    ev = events.select(F.col(user_col).alias("user_id"), F.col(ts_col).alias("ts"),
                       F.coalesce(F.col(duration_col).cast("long"), F.lit(0)).alias("dur"), *label)
    ev = ev.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    ev = ev.groupBy("user_id", "ts", *(["label"] if label else [])).agg(F.sum("dur").alias("dur"))
    ev = ev.withColumn("bucket", F.date_trunc(bucket, F.col("ts")))

    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("ts")
    prev = F.lag("ts").over(in_bucket)
    ev = ev.withColumn("cut", F.when(prev.isNotNull() & ((F.col("ts") - prev) > limit), 1).otherwise(0))
    ev = ev.withColumn("fragment", F.sum("cut").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    fragments = ev.groupBy("user_id", "bucket", "fragment").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.sum("dur").alias("dur"),
        *([F.collect_set("label").alias("labels")] if label else []))

    per_user = Window.partitionBy("user_id").orderBy("bucket", "fragment")
    prev_last = F.lag("last_ts").over(per_user)
    opens = F.when(prev_last.isNull() | ((F.col("first_ts") - prev_last) > limit), 1).otherwise(0)
    return fragments.withColumn("opens", opens).withColumn(
        "session_number", F.sum("opens").over(per_user.rowsBetween(Window.unboundedPreceding, 0)))


def numbered_sessions(events: DataFrame, gap: str = "30 minutes", bucket: str = "hour",
                      user_col: str = "user_id", ts_col: str = "event_ts", duration_col: str = "duration") -> DataFrame:
    """Sessions as (user_id, session_number, session_start, session_end,
    session_duration), numbered from 1 per user (see the module docstring)."""
    numbered = _numbered_fragments(events, gap, bucket, user_col, ts_col, duration_col)
    return numbered.groupBy("user_id", "session_number").agg(
        F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"),
        F.sum("dur").cast("long").alias("session_duration"))


def with_session_key(numbered: DataFrame) -> DataFrame:
    """Key numbered sessions: session_id = MD5(user_id || '-' || number)."""
    return numbered.select(surrogate_key("user_id", "session_number").alias("session_id"), "user_id",
                           "session_start", "session_end", "session_duration")


def sessionize(events: DataFrame, gap: str = "30 minutes", bucket: str = "hour",
               user_col: str = "user_id", ts_col: str = "event_ts", duration_col: str = "duration") -> DataFrame:
    """Cut each user's events into sessions (see the module docstring).

    ``gap`` is a day-time interval literal; a gap equal to it does not split.
    ``bucket`` is a ``date_trunc`` unit no shorter than needed to keep tasks
    small; it changes only how the work is spread, never the result.
    Output: session_id, user_id, session_start, session_end, session_duration
    (sum of durations, NULL as 0, negatives included).
    """
    return with_session_key(numbered_sessions(events, gap, bucket, user_col, ts_col, duration_col))


def merge_sessions(sessions: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions of all events, from the sessions that several sets of events have by themselves.

    More events can lengthen sessions, join them or add some, but never split one. So no event
    need be read again, however late others arrive: sessions that lie within ``gap`` of each
    other become one, and each user's are numbered anew.
    """
    in_order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.col("session_start") - reached > F.expr(f"INTERVAL {gap}")), 1).otherwise(0)
    numbered = sessions.withColumn("opens", opens).withColumn(
        "session_number", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return with_session_key(numbered.groupBy("user_id", "session_number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("session_duration").alias("session_duration")))


def user_session_metrics(sessions: DataFrame) -> DataFrame:
    """Per user: mean session_duration, session count, date of the first
    session_start and of the last session_end. Users without sessions are absent."""
    return sessions.groupBy("user_id").agg(
        F.avg("session_duration").cast("double").alias("avg_session_duration"),
        F.count(F.lit(1)).alias("sessions"),
        F.min("session_start").cast("date").alias("first_session_date"),
        F.max("session_end").cast("date").alias("last_session_date"))


def sessions_by_label(events: DataFrame, label: str, gap: str = "30 minutes", bucket: str = "hour") -> DataFrame:
    """Per value of the events' column ``label`` (NULL is one): the sessions with at least one
    such event, and the summed duration of those events. Columns: label, sessions, listening_seconds."""
    fragments = _numbered_fragments(events, gap, bucket, "user_id", "event_ts", "duration", label)
    counted = (fragments.select("user_id", "session_number", F.explode("labels").alias("label")).distinct()
               .groupBy("label").agg(F.count(F.lit(1)).alias("sessions")))
    seconds = events.groupBy(F.struct(F.col(label).alias("value")).alias("label")).agg(
        F.coalesce(F.sum(F.col("duration").cast("long")), F.lit(0)).alias("listening_seconds"))
    return seconds.join(counted, "label", "left").select(
        F.col("label.value").alias(label), F.coalesce("sessions", F.lit(0)).alias("sessions"), "listening_seconds")
