"""Approximate nearest neighbours by few random projections and a kd-tree."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.vectors import keep_best, nearest_in_blocks, usable

PROJECTIONS = 12
LEAF = 32
#: The search ends once a nearer neighbour is left unseen with at most this probability.
MISS = 0.02


def chi_square_tail(x: float, degrees: int) -> float:
    """Probability that a chi-square variable with an even number of degrees exceeds ``x``."""
    terms = np.cumprod([1.0, *(x / 2 / i for i in range(1, degrees // 2))])
    return float(np.exp(-x / 2) * terms.sum())


def chi_square_point(probability: float, degrees: int) -> float:
    """Where the upper tail of the distribution holds ``probability``, by bisection."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_tail(middle, degrees) > probability else (low, middle)
    return high


def kd_leaves(points: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Split points at medians of their widest side; members and bounds of each leaf."""
    leaves, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        members = open_nodes.pop()
        if len(members) <= LEAF:
            leaves.append(members)
            continue
        own, half = points[members], len(members) // 2
        order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], half)
        open_nodes += [members[order[:half]], members[order[half:]]]
    return leaves, np.array([points[m].min(axis=0) for m in leaves]), np.array([points[m].max(axis=0) for m in leaves])


def projected_search(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int,
                     miss: float = MISS, seed: int = 7) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` largest cosines found for each query.

    Normal projections are stable: for points at distance d, the squared distance of their
    projections is d^2 times a chi-square variable. Leaves of the kd-tree come in the order of
    their projected distance from the query, and their points are compared in full. Once a
    point as near as the k-th found would lie beyond the next leaf with probability below
    ``miss``, the query is done.
    """
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    to, at = unit(queries), unit(candidates)
    projection = np.random.default_rng(seed).normal(size=(candidates.shape[1], PROJECTIONS))
    leaves, low, high = kd_leaves(at @ projection)
    bound = chi_square_point(miss, PROJECTIONS)
    for query, query_id, target in zip(to, query_ids, to @ projection):
        away = (np.maximum(0, np.maximum(low - target, target - high)) ** 2).sum(axis=1)
        found, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        for leaf in np.argsort(away):
            if len(found) == k and away[leaf] > bound * max(0.0, 2 - 2 * scores[-1]):
                break
            members = leaves[leaf][ids[leaves[leaf]] != query_id]
            found, scores = np.concatenate([found, ids[members]]), np.concatenate([scores, at[members] @ query])
            keep = keep_best(found, scores, k)
            found, scores = found[keep], scores[keep]
        yield np.full(len(found), query_id), found, scores


def nearest_by_cosine(vectors: DataFrame, is_query: Column, k: int, miss: float = MISS) -> DataFrame:
    """About the ``k`` nearest others of each query by cosine: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding. Every vector is indexed, and scores are exact cosines
    of the vectors found. Rows without an id, and vectors that are null, empty, zero or hold null
    or non-finite components, take no part; rows that share the query's id aren't its
    candidates. Fewer than ``k`` candidates are all returned.
    """
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    points = (vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", doubles.alias("vector"))
              .where(F.exists("vector", lambda x: x != 0)))
    return nearest_in_blocks(points, is_query, k, partial(projected_search, miss=miss), "double")
