"""Published dimensions, derived dimensions and the star join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column labels of the stored dimension tables.
USER_DISPLAY_NAMES = {"user_id": "User ID", "signup_date": "Signup Date", "country": "Country"}
EPISODE_DISPLAY_NAMES = {
    "episode_id": "Episode ID",
    "podcast_id": "Podcast ID",
    "title": "Title",
    "release_date": "Release Date",
    "duration_seconds": "Duration (seconds)",
}


def labelled(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Rename columns to their display labels for storage."""
    return df.select(*[F.col(c).alias(label) for c, label in names.items()])


def unlabelled(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Rename display labels back to column names."""
    return df.select(*[F.col(f"`{label}`").alias(c) for c, label in names.items()])


def dim_users(staged_users: DataFrame) -> DataFrame:
    """The user dimension: every staged row, values unchanged."""
    return staged_users.select(*USER_DISPLAY_NAMES)


def dim_episodes(staged_episodes: DataFrame) -> DataFrame:
    """The episode dimension: every staged row, values unchanged."""
    return staged_episodes.select(*EPISODE_DISPLAY_NAMES)


def dim_country(users: DataFrame) -> DataFrame:
    """Distinct non-null country texts ('DE', 'de' and 'DE ' are three rows)."""
    return users.where(F.col("country").isNotNull()).select("country").distinct()


def dim_podcast(episodes: DataFrame) -> DataFrame:
    """Distinct non-null podcast ids with their number of distinct episodes."""
    return episodes.where(F.col("podcast_id").isNotNull()).groupBy("podcast_id").agg(
        F.countDistinct("episode_id").alias("episodes"))


def dim_date(fact: DataFrame) -> DataFrame:
    """A gap-free calendar from the earliest to the latest event date.

    The span is found with one aggregate and expanded with ``sequence``, so the
    output size depends on the number of days, not on the number of events.
    """
    bounds = fact.agg(F.min("event_ts").cast("date").alias("lo"), F.max("event_ts").cast("date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_day"))
    return days.select("date_day", F.year("date_day").alias("year"), F.month("date_day").alias("month"),
                       F.dayofmonth("date_day").alias("day_of_month"),
                       (F.weekday("date_day") + 1).alias("iso_weekday"))


def enrich_events(fact: DataFrame, users: DataFrame, episodes: DataFrame) -> DataFrame:
    """The fact left-joined to both dimensions on exact ids; orphan events keep
    NULL attributes and a repeated dimension id multiplies the fact row.

    Spark broadcasts a dimension only when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold``; otherwise it sort-merges, and
    adaptive execution splits the partitions of very active users.
    """
    u = users.select("user_id", "country", "signup_date")
    e = episodes.select("episode_id", "podcast_id", "title", "release_date", "duration_seconds")
    return (fact.select("event_id", "event_ts", "user_id", "episode_id", "event_type", "duration")
            .join(u, "user_id", "left").join(e, "episode_id", "left")
            .select("event_id", "event_ts", "user_id", "episode_id", "event_type", "duration", "country",
                    "signup_date", "podcast_id", "title", "release_date", "duration_seconds"))
