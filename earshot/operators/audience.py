"""Audience reports for planning releases and cross-promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.engagement import episode_podcasts


def episode_launch_players(staged: DataFrame, dim_episodes: DataFrame) -> DataFrame:
    """Distinct players of each episode in the first 7 and 30 days after its release.

    The release date is the first of those days; earlier plays don't count. An episode
    listed with several release dates has a row for each, and one never played has zeros.
    """
    launches = dim_episodes.where(F.col("release_date").isNotNull()).select("episode_id", "release_date").distinct()
    plays = staged.where(F.col("event_type") == "play").select(
        "episode_id", "user_id", F.col("event_ts").cast("date").alias("played_on")).distinct()
    day = F.datediff("played_on", "release_date")
    first_day = (plays.join(launches, "episode_id").where(day.between(0, 29))
                 .groupBy("episode_id", "release_date", "user_id").agg(F.min(day).alias("day")))
    players = first_day.groupBy("episode_id", "release_date").agg(
        F.count_if(F.col("day") < 7).alias("players_7_days"), F.count(F.lit(1)).alias("players_30_days"))
    return launches.join(players, ["episode_id", "release_date"], "left").na.fill(0, ["players_7_days", "players_30_days"])


def podcast_audience_overlap(staged: DataFrame, dim_episodes: DataFrame) -> DataFrame:
    """Listeners shared by every two podcasts that share any, and all listeners of each.

    Listeners with the same set of podcasts are counted together before pairs are formed,
    and pairs are summed before the shuffle, so its size follows the number of pairs.
    """
    plays = staged.where(F.col("event_type") == "play").select("user_id", "episode_id").distinct()
    tastes = (plays.join(episode_podcasts(dim_episodes), "episode_id")
              .groupBy("user_id").agg(F.sort_array(F.collect_set("podcast_id")).alias("podcasts"))
              .groupBy("podcasts").agg(F.count(F.lit(1)).alias("listeners")))
    each = tastes.select("podcasts", "listeners", F.posexplode("podcasts").alias("place", "podcast_a"))
    totals = each.groupBy("podcast_a").agg(F.sum("listeners").alias("total"))
    later = F.slice("podcasts", F.col("place") + 2, F.size("podcasts"))
    shared = (each.select("podcast_a", "listeners", F.explode(later).alias("podcast_b"))
              .groupBy("podcast_a", "podcast_b").agg(F.sum("listeners").alias("shared_listeners")))
    return (shared.join(totals.withColumnRenamed("total", "listeners_a"), "podcast_a")
            .join(totals.select(F.col("podcast_a").alias("podcast_b"), F.col("total").alias("listeners_b")), "podcast_b")
            .select("podcast_a", "podcast_b", "shared_listeners", "listeners_a", "listeners_b"))
