"""Completion KPIs: who played an episode, and which of them completed it.

A *player pair* is a distinct (episode_id, user_id) with a play event; it is
completed when the same pair also has a complete event, in any order. Pairs
are built with one grouped aggregate (two flags per pair) instead of joining
players to completers, so events are scanned and shuffled once, and Spark
combines repeated events map-side before the shuffle.

Roll-ups to podcasts and countries aggregate pairs to one row per episode or
per user first and join those small aggregates to the dimension mapping,
never the pair table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.rates import completion_rate

ENGAGEMENT_COLUMNS = ("episode_id", "unique_plays", "unique_completions", "completion_rate")


def pair_flags(staged: DataFrame) -> DataFrame:
    """(episode_id, user_id, played, completed) for every pair with a play or complete event."""
    et = F.col("event_type")
    return staged.where(et.isin("play", "complete")).groupBy("episode_id", "user_id").agg(
        F.max(F.when(et == "play", 1).otherwise(0)).alias("played"),
        F.max(F.when(et == "complete", 1).otherwise(0)).alias("completed"))


def merge_flags(flags: DataFrame) -> DataFrame:
    """One row per pair again, from flags of several sets of events."""
    return flags.groupBy("episode_id", "user_id").agg(F.max("played").alias("played"), F.max("completed").alias("completed"))


def player_pairs(staged: DataFrame) -> DataFrame:
    """(episode_id, user_id, completed) for every pair with a play event."""
    return pair_flags(staged).where(F.col("played") == 1).select("episode_id", "user_id", "completed")


def engagement_of_pairs(flags: DataFrame) -> DataFrame:
    """``episode_engagement``, unordered, from the flags of all pairs."""
    return _with_rate(_count_pairs(flags.where(F.col("played") == 1), "episode_id")).select(*ENGAGEMENT_COLUMNS)


def _with_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("completion_rate", completion_rate("unique_completions", "unique_plays"))


def _count_pairs(pairs: DataFrame, by: str) -> DataFrame:
    return pairs.groupBy(by).agg(F.count(F.lit(1)).alias("unique_plays"),
                                 F.sum("completed").cast("long").alias("unique_completions"))


def episode_engagement(staged: DataFrame, ordered: bool = True) -> DataFrame:
    """Per episode with a player: unique_plays, unique_completions and
    completion_rate, ordered by completion_rate descending then episode_id."""
    out = _with_rate(_count_pairs(player_pairs(staged), "episode_id")).select(*ENGAGEMENT_COLUMNS)
    return out.orderBy(F.desc("completion_rate"), F.asc("episode_id")) if ordered else out


def seek_hotspots(seeks: DataFrame) -> DataFrame:
    """Distinct listeners who jump to each minute of an episode: episode_id, minute, listeners."""
    aimed = seeks.where((F.col("event_type") == "seek") & F.col("seek_to").isNotNull())
    return (aimed.groupBy("episode_id", F.floor(F.col("seek_to") / 60).cast("int").alias("minute"))
            .agg(F.count_distinct("user_id").alias("listeners")))


def top_episodes(engagement: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` episodes by completion_rate, ties broken by episode_id."""
    return engagement.orderBy(F.desc("completion_rate"), F.asc("episode_id")).limit(n)


def episode_podcasts(dim_episodes: DataFrame) -> DataFrame:
    """Distinct (episode_id, podcast_id) pairs with a podcast."""
    return dim_episodes.where(F.col("podcast_id").isNotNull()).select("episode_id", "podcast_id").distinct()


def user_countries(dim_users: DataFrame) -> DataFrame:
    """Distinct (user_id, country) pairs, a NULL country included."""
    return dim_users.select("user_id", "country").distinct()


def podcast_engagement(engagement: DataFrame, dim_episodes: DataFrame) -> DataFrame:
    """Episode engagement summed per podcast; episodes without a podcast are left out."""
    mapped = engagement.select("episode_id", "unique_plays", "unique_completions") \
        .join(episode_podcasts(dim_episodes), "episode_id")
    counts = mapped.groupBy("podcast_id").agg(F.sum("unique_plays").cast("long").alias("unique_plays"),
                                              F.sum("unique_completions").cast("long").alias("unique_completions"))
    return _with_rate(counts).select("podcast_id", "unique_plays", "unique_completions", "completion_rate")


def country_engagement(staged: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Player pairs and completed pairs per listener country (NULL is a group)."""
    per_user = _count_pairs(player_pairs(staged), "user_id")
    mapped = per_user.join(user_countries(dim_users), "user_id", "left")
    counts = mapped.groupBy("country").agg(F.sum("unique_plays").cast("long").alias("unique_plays"),
                                           F.sum("unique_completions").cast("long").alias("unique_completions"))
    return _with_rate(counts).select("country", "unique_plays", "unique_completions", "completion_rate")


def top_episodes_per_podcast(engagement: DataFrame, dim_episodes: DataFrame, n: int = 3) -> DataFrame:
    """Within each podcast, its ``n`` best episodes by completion_rate, then episode_id."""
    mapped = engagement.select(*ENGAGEMENT_COLUMNS).join(episode_podcasts(dim_episodes), "episode_id")
    order = Window.partitionBy("podcast_id").orderBy(F.desc("completion_rate"), F.asc("episode_id"))
    ranked = mapped.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("podcast_id", F.col("rank").cast("int"), *ENGAGEMENT_COLUMNS)


def approx_unique_plays(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players per episode (HyperLogLog++, relative standard
    deviation ``rsd``); one small register set per episode crosses the shuffle."""
    plays = staged.where(F.col("event_type") == "play")
    return plays.groupBy("episode_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("plays_estimate"))


def episodes_never_played(dim_episodes: DataFrame, staged: DataFrame) -> DataFrame:
    """Catalog episode ids with no play event (other event types do not count)."""
    played = staged.where(F.col("event_type") == "play").select("episode_id").distinct()
    catalog = dim_episodes.where(F.col("episode_id").isNotNull()).select("episode_id").distinct()
    return catalog.join(played, "episode_id", "left_anti")
