"""The pipeline's models, each a function of the raw tables.

``Models`` builds every model lazily from one data folder; a job that needs
several of them shares one labelled event frame, so Catalyst sees one plan
and each JSON line is parsed where the plan reads it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import dimensions as dims
from earshot.operators import fact as fact_ops
from earshot.operators import sessions as sess
from earshot.operators import staging
from earshot.operators.engagement import episode_engagement
from earshot.session import apply_pipeline_conf
from earshot.sources import raw as raw_tables


class Models:
    """Lazily built models over the raw tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        apply_pipeline_conf(spark)
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def raw(self) -> DataFrame:
        return raw_tables.raw_event_files(self.spark, self.data_dir)

    @cached_property
    def classified(self) -> DataFrame:
        return staging.classify_lines(self.raw)

    @cached_property
    def staged(self) -> DataFrame:
        return staging.staged_from_classified(self.classified)

    @cached_property
    def quarantine(self) -> DataFrame:
        return staging.quarantine_from_classified(self.classified)

    @cached_property
    def users(self) -> DataFrame:
        return staging.stage_users(raw_tables.raw_users(self.spark, self.data_dir))

    @cached_property
    def episodes(self) -> DataFrame:
        return staging.stage_episodes(raw_tables.raw_episodes(self.spark, self.data_dir))

    @cached_property
    def dim_users(self) -> DataFrame:
        return dims.dim_users(self.users)

    @cached_property
    def dim_episodes(self) -> DataFrame:
        return dims.dim_episodes(self.episodes)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_ops.fact_events(self.staged)

    @cached_property
    def sessions(self) -> DataFrame:
        return sess.sessionize(self.staged)

    @cached_property
    def session_metrics(self) -> DataFrame:
        return sess.user_session_metrics(self.sessions)

    @cached_property
    def engagement(self) -> DataFrame:
        return episode_engagement(self.staged)
