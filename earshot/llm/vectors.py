"""Searching vectors in blocks: every query meets every block of candidates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates searched by one task at a time, and queries sent to it together.
BLOCK_ROWS = 16_384

# (queries, query ids, candidates, candidate ids, k) -> rows (query id, candidate id, score)
BlockSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def usable(vector: Column) -> Column:
    """Not null or empty, and without null, infinite or NaN components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def nearest_in_blocks(vectors: DataFrame, is_query: Column, k: int, search: BlockSearch, score_type: str,
                      block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` best candidates of each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and vector (array of double, all ``usable``). Ids deal the rows into
    blocks of about ``block_rows``; each pair of a query block and a candidate block is one
    unit of work of bounded size, which returns at most ``k`` rows for each query. Vectors of
    different lengths aren't compared. Ties go to the smaller vec_id.
    """
    rows, queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, query_blocks = max(1, -(-rows // block_rows)), max(1, -(-queries // block_rows))
    block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int")
    query_block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(query_blocks)).cast("int")
    numbers = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    row = [F.col("vec_id").cast("long").alias("vec_id"), "vector", F.size("vector").alias("width")]
    dealt = (vectors.select(*row, F.lit(False).alias("asks"), block.alias("block"), F.explode(numbers(query_blocks)).alias("query_block"))
             .unionByName(vectors.where(is_query).select(*row, F.lit(True).alias("asks"), query_block.alias("query_block"),
                                                         F.explode(numbers(blocks)).alias("block"))))

    def search_block(pdf: pd.DataFrame) -> pd.DataFrame:
        asks = pdf["asks"].to_numpy()
        found = []
        if asks.any() and not asks.all():
            points, ids = np.stack(pdf["vector"].to_numpy()), pdf["vec_id"].to_numpy()
            found = list(search(points[asks], ids[asks], points[~asks], ids[~asks], k))
        return pd.concat([pd.DataFrame({"query_id": q, "vec_id": v, "score": s}) for q, v, s in found]
                         or [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (dealt.groupBy("block", "query_block", "width")
            .applyInPandas(search_block, f"query_id long, vec_id long, score {score_type}")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def keep_best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]
