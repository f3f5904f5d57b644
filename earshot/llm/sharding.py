"""Contiguous shards of nearly equal size, cut from global prefix sums."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.tables import stored


def _running_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number a sorted partition's rows and sum the sizes before each of them."""
    part, rows, size = TaskContext.get().partitionId(), 0, 0
    for pdf in batches:
        sums = pdf["size"].cumsum()
        yield pdf.assign(part=part, row_in_part=range(rows, rows + len(pdf)), size_in_part=size + sums - pdf["size"])
        rows, size = rows + len(pdf), size + int(sums.iloc[-1]) if len(pdf) else size


def shard_by_size(items: DataFrame, order_by: list[str], shards: int) -> DataFrame:
    """Cut ``items``, in the order of ``order_by``, into ``shards`` ranges of nearly equal total ``size``.

    Adds ``shard`` (from 0) and ``slot`` (the place in the shard, from 0 without gaps).
    An item belongs to the shard that holds its middle, so a shard misses the equal share
    by at most half an item at each end. Sorting spreads the rows by range; each partition
    contributes only its totals to the global sums, so no task sees all rows. Equal rows are
    placed one after another; items without rows give an empty result. ``size`` must be a
    non-negative long without nulls; nulls in ``order_by`` come first.
    """
    schema = ", ".join(f"`{c}` {t}" for c, t in items.dtypes) + ", part int, row_in_part long, size_in_part long"
    ranged = items.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    placed = stored(ranged.mapInPandas(_running_totals, schema), "shard-order")

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.sum("size").alias("part_size"), F.count("*").alias("part_rows"))
    # One row for each partition: small however many rows there are.
    starts = parts.select(
        "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("size_before_part"),
        F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("rows_before_part"),
        F.sum("part_size").over(Window.partitionBy()).alias("total"))
    middle = 2 * (F.col("size_before_part") + F.col("size_in_part")) + F.col("size")
    share = F.floor(middle / (2 * F.greatest("total", F.lit(1))) * shards)
    cut = placed.join(F.broadcast(starts), "part").select(
        *items.columns, F.least(share, F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before_part") + F.col("row_in_part")).alias("row"))
    firsts = cut.groupBy("shard").agg(F.min("row").alias("first_row"))
    return cut.join(F.broadcast(firsts), "shard").select(*items.columns, "shard", (F.col("row") - F.col("first_row")).alias("slot"))
