"""Publishing whole builds under fixed SQL names, and going back to earlier ones.

Every build keeps its own folder of each table. The published names are views that read the
folder of the current build, which the last row of the small table ``current_build`` names. Adding
a row there moves all names at once.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.plans.build import PUBLISHED_TABLES
from earshot.sources.tables import TableStore

CURRENT = "current_build"
SCHEMA = "listening"


class BuildStore(TableStore):
    """The tables of one new build, beside those of earlier builds."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        # In order of time: Spark takes the columns of a folder from its first file, here the oldest build's.
        self.build = f"b{time.time_ns():020}-{uuid.uuid4().hex[:8]}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}/build={self.build}"


def published_builds(spark: SparkSession, root: str) -> list[str]:
    """Builds in the order in which they became current; one that did so twice is listed twice."""
    try:
        rows = spark.read.parquet(f"{root}/{CURRENT}").orderBy("change").collect()
    except AnalysisException:
        return []  # nothing was published here yet
    return [row["build"] for row in rows]


def make_current(spark: SparkSession, root: str, build: str, names: Sequence[str] = PUBLISHED_TABLES, schema: str = SCHEMA) -> None:
    """Let all names read a finished build. Doing so again changes nothing."""
    earlier = published_builds(spark, root)
    if earlier[-1:] != [build]:
        # A single file, which appears whole or not at all.
        spark.createDataFrame([(len(earlier), build)], "change long, build string").coalesce(1).write.mode("append").parquet(f"{root}/{CURRENT}")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name in names:
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT * EXCEPT (build) FROM parquet.`{root}/{name}` "
                  f"WHERE build = (SELECT max_by(build, change) FROM parquet.`{root}/{CURRENT}`)")


def count_published(spark: SparkSession, column: str, names: Sequence[str] = PUBLISHED_TABLES, schema: str = SCHEMA) -> DataFrame:
    """Rows that SQL finds under each published name now: name and ``column``."""
    # One count for each name; counted at once, since the names may read another build later.
    counts = [(name, spark.table(f"{schema}.{name}").agg(F.count("*")).first()[0]) for name in names]
    return spark.createDataFrame(counts, f"name string, {column} long")
