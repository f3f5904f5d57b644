"""Grouping the windows of many texts by anchors that equal windows share.

A rule chooses one place in every window from the window's content alone, its anchor. Windows
in a row with the same anchor form a stretch. Equal windows have equal anchors at the same
distance, so repeats are found among stretches of one anchor, and a text gives far fewer
stretches than windows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.tables import stored

#: doc_id and text_key name a document; anchor and hull are hashes of the anchor and of all the
#: stretch covers; at is the anchor's place, first and last are the first and last window's.
STRETCH = "doc_id long, text_key long, anchor long, hull long, at int, first int, last int"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, each to one other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RollingHash:
    """Hashes of any ranges of a sequence of 64-bit numbers."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, longest: int):
        inverse = pow(self.BASE, -1, 1 << 64)
        power = lambda base: np.cumprod(np.r_[np.uint64(1), np.full(longest, base, dtype=np.uint64)])
        self.up, self.down = power(self.BASE), power(inverse)

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.r_[np.uint64(0), np.cumsum(values * self.up[:len(values)])]

    def windows(self, sums: np.ndarray, width: int) -> np.ndarray:
        """``ranges`` of all strings of ``width`` numbers."""
        return mix((sums[width:] - sums[:-width]) * self.down[:len(sums) - width] + np.uint64(width))

    def ranges(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def match_stretches(stretches: DataFrame) -> DataFrame:
    """Compare whole stretches: the rows that have others of their anchor, as a stored table.

    Adds ``copies``, the number of equal stretches, ``first_doc``, the smallest doc_id among
    them, ``sole``, true for one of them, and ``mixed``: others of the anchor differ, so
    windows may be equal though their stretches aren't.
    """
    rows = stored(stretches.withColumn("row", F.monotonically_increasing_id()), "stretches")
    equal = rows.groupBy("anchor", "hull").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"), F.min("row").alias("one"))
    mixed = equal.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    matched = equal.join(mixed, "anchor", "left").where("copies > 1 or kinds > 1")
    return stored(rows.join(matched, ["anchor", "hull"]).select(
        "doc_id", "text_key", "at", "first", "last", "copies", "first_doc",
        (F.col("row") == F.col("one")).alias("sole"), F.col("kinds").isNotNull().alias("mixed")), "matched")


def same_document(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])
