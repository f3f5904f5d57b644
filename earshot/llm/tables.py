"""Reading the document tables and storing intermediate results."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.session import scratch_dir
from earshot.sources.raw import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Later steps then see one fixed set of rows, which lost executors cannot take away.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key() -> Column:
    """Tells apart rows that share a doc_id but not a text (null equals empty)."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def squeezed(text: Column) -> Column:
    """Texts in UTF-8, compressed one by one, for joins that shuffle them; null counts as empty.

    Shuffles compress blocks fast but weakly; this takes a third less room.
    """
    @F.pandas_udf("binary")
    def squeeze(texts: pd.Series) -> pd.Series:
        compress = zstandard.ZstdCompressor(level=1).compress
        return texts.map(lambda t: compress((t or "").encode("utf-8", "surrogatepass")))

    return squeeze(text)


def unsqueezed(texts: pd.Series) -> Iterator[bytes]:
    """The texts again, one at a time."""
    return map(zstandard.ZstdDecompressor().decompress, texts)
