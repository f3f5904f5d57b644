"""Exact search by inner product with cover trees over queries and candidates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.vectors import keep_best, nearest_in_blocks, usable

LEAF = 48
#: A child covers at most this share of its parent's radius, unless the parent has MOST_CHILDREN.
SHRINK = 0.7
MOST_CHILDREN = 24
#: Whole numbers up to here are exact in double precision.
EXACT = float(1 << 53)


@dataclass
class Node:
    """A point, the radius around it that covers all members, and the members or children."""

    center: np.ndarray
    radius: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)

    @property
    def length(self) -> float:
        return float(np.linalg.norm(self.center))


def cover_tree(points: np.ndarray, members: np.ndarray | None = None, center: int | None = None) -> Node:
    """Index points by nested covers.

    The centre of a node is the centre of its first child. Further children are the points
    furthest from all centres so far, so centres keep a distance of at least the radius that
    they cover.
    """
    members = np.arange(len(points)) if members is None else members
    center = members[0] if center is None else center
    own = points[members]
    nearest = np.linalg.norm(own - points[center], axis=1)
    node = Node(points[center], float(nearest.max()), members)
    if len(members) <= LEAF or node.radius == 0:
        return node
    centers, part = [center], np.zeros(len(members), dtype=int)
    while nearest.max() > SHRINK * node.radius and len(centers) < MOST_CHILDREN or len(centers) == 1:
        centers.append(members[nearest.argmax()])
        distance = np.linalg.norm(own - points[centers[-1]], axis=1)
        closer = distance < nearest
        part[closer], nearest = len(centers) - 1, np.minimum(nearest, distance)
    node.children = [cover_tree(points, members[part == i], c) for i, c in enumerate(centers)]
    return node


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact."""
    largest = np.abs(queries).max() * np.abs(candidates).max() * queries.shape[1]
    if largest < EXACT:
        return (queries @ candidates.T).astype(np.int64)
    return queries.astype(np.int64) @ candidates.astype(np.int64).T


def dual_tree_search(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray,
                     k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` largest inner products of each query, by descending both trees together.

    No product of a query in Q with a point in X exceeds that of the centres plus what the
    two radii can add. Pairs of nodes below the worst k-th score of Q's queries are left out.
    """
    top_ids = np.zeros((len(queries), 0), dtype=np.int64)
    best: list[tuple[np.ndarray, np.ndarray]] = [(top_ids[0], top_ids[0])] * len(queries)
    kth = np.full(len(queries), -np.inf)

    def limit(q: Node, x: Node) -> float:
        most = q.center @ x.center + q.radius * x.length + x.radius * q.length + q.radius * x.radius
        return most + 1e-9 * (q.length + q.radius) * (x.length + x.radius) + 1

    def visit(q: Node, x: Node, most: float) -> None:
        if most < kth[q.members].min():
            return
        if not q.children and not x.children:
            scores = _products(queries[q.members], candidates[x.members])
            for i, own in zip(q.members, scores):
                other = ids[x.members] != query_ids[i]
                all_ids = np.concatenate([best[i][0], ids[x.members][other]])
                all_scores = np.concatenate([best[i][1], own[other]])
                keep = keep_best(all_ids, all_scores, k)
                best[i] = all_ids[keep], all_scores[keep]
                if len(keep) == k:
                    kth[i] = best[i][1][-1]
            return
        if q.children and (not x.children or q.radius >= x.radius):
            pairs = [(limit(child, x), child, x) for child in q.children]
        else:
            pairs = [(limit(q, child), q, child) for child in x.children]
        for most, a, b in sorted(pairs, key=lambda p: -p[0]):
            visit(a, b, most)

    roots = cover_tree(queries), cover_tree(candidates)
    visit(*roots, limit(*roots))
    for query_id, (found, scores) in zip(query_ids, best):
        yield np.full(len(found), query_id), found, scores


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, scale: int = 1024) -> DataFrame:
    """The ``k`` largest inner products of each query's vector with all others, exactly.

    ``vectors`` has vec_id and embedding; components x count as floor(scale * x), in whole
    numbers below 2^63. Returns query_id, rank, vec_id, score. Rows without an id, and
    vectors that are null, empty or hold null or non-finite components, take no part; rows that
    share the query's id aren't its candidates. Fewer than ``k`` candidates are all returned.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    points = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("vector"))
    return nearest_in_blocks(points, is_query, k, dual_tree_search, "long")
