"""Compressing vectors to one byte per part, with distances shared along a trie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.tables import stored
from earshot.llm.vectors import usable

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are counted in steps of 1 / SCALE; those beyond LARGEST / SCALE count as that.
SCALE, LARGEST = 4096, 1 << 25
#: Parts whose distances are held at once.
ROWS = 1 << 14


def as_steps(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors * SCALE), -LARGEST, LARGEST).astype(np.int64)


def as_text(parts: np.ndarray) -> list[bytes]:
    """Rows of numbers as bytes that sort like the rows."""
    joined = (parts + LARGEST).astype(">u4").tobytes()
    width = 4 * parts.shape[1]
    return [joined[at:at + width] for at in range(0, len(joined), width)]


def from_text(parts: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(parts), dtype=">u4").astype(np.int64).reshape(-1, width) - LARGEST


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance, ties to the lower entry.

    ``parts`` are the leaves of a trie in its order: rows sorted, so that those with a common
    beginning lie together. The trie is walked depth first, a run of neighbouring subtrees at
    a time. Each node adds its own component to the distances from all entries that its parent
    has summed up, once for all the parts below it.
    """
    code, distance = np.empty(len(parts), dtype=np.int64), np.empty(len(parts), dtype=np.int64)
    for low in range(0, len(parts), ROWS):
        run = parts[low:low + ROWS]
        new, parent = np.zeros(len(run), dtype=bool), np.zeros(len(run), dtype=np.int64)
        new[:1] = True
        summed = np.zeros((1, len(codebook)), dtype=np.int64)
        for component, entries in zip(run.T, codebook.T):
            new[1:] |= component[1:] != component[:-1]
            nodes = np.flatnonzero(new)
            summed = summed[parent[nodes]] + (component[nodes, None] - entries) ** 2
            parent = np.cumsum(new) - 1
        best = summed.argmin(axis=1)
        code[low:low + ROWS], distance[low:low + ROWS] = best[parent], summed[np.arange(len(best)), best][parent]
    return code, distance


def _distinct_parts(vectors: DataFrame, width: int) -> DataFrame:
    """Every distinct part with its position and number of vectors, in the order of the trie."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            steps = as_steps(np.stack(pdf["vector"].to_numpy()))
            for place in range(PARTS):
                part = pd.Series(as_text(steps[:, place * width:(place + 1) * width])).value_counts(sort=False)
                yield pd.DataFrame({"place": place, "part": part.index, "vectors": part.to_numpy()})

    parts = vectors.select("vector").mapInPandas(cut, "place int, part binary, vectors long")
    counted = parts.groupBy("place", "part").agg(F.sum("vectors").alias("vectors"))
    return stored(counted.repartitionByRange("place", "part").sortWithinPartitions("place", "part"), "distinct-parts")


def _moved(parts: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each codebook entry replaced by the mean, rounded down, of the parts nearest to it."""
    width = codebooks.shape[2]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros(codebooks.shape, dtype=np.int64), np.zeros(codebooks.shape[:2], dtype=np.int64)
        for pdf in batches:
            for place, rows in pdf.groupby("place"):
                own, weight = from_text(rows["part"], width), rows["vectors"].to_numpy()
                code, _ = nearest_entries(own, codebooks[place])
                np.add.at(counts[place], code, weight)
                for entry in np.unique(code):
                    sums[place, entry] += (own[code == entry].T * weight[code == entry]).sum(axis=1)
        place, entry = np.nonzero(counts)
        yield pd.DataFrame({"place": place, "entry": entry, "vectors": counts[place, entry], "sums": list(sums[place, entry])})

    sums = [F.sum(F.col("sums")[at]).alias(f"sum_{at}") for at in range(width)]
    # One row for each entry of the codebooks.
    rows = (parts.mapInPandas(assign, "place int, entry int, vectors long, sums array<long>")
            .groupBy("place", "entry").agg(F.sum("vectors").alias("vectors"), *sums).collect())
    moved = codebooks.copy()
    for row in rows:
        moved[row["place"], row["entry"]] = [row[f"sum_{at}"] // row["vectors"] for at in range(width)]
    return moved


def fit_codebooks(vectors: DataFrame, width: int) -> np.ndarray:
    """Codebooks (PARTS x ENTRIES x width) for ``vectors`` (vec_id, vector), from all of them."""
    first = vectors.orderBy("vec_id", "vector").limit(ENTRIES).collect()
    codebooks = as_steps(np.array([row["vector"] for row in first])).reshape(len(first), PARTS, width).transpose(1, 0, 2)
    parts = _distinct_parts(vectors, width)
    for _ in range(ROUNDS):
        codebooks = _moved(parts, codebooks)
    return codebooks


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Replace every vector by 8 numbers, the nearest entries of 8 codebooks to its 8 equal parts.

    ``vectors`` has vec_id, embedding and other columns, which stay. Adds code (array<int>) and error
    (squared distance in steps of 1/4096). Also returns the codebooks. They start from the 16
    smallest vec_ids and move 6 times to the mean of what is nearest to them, in whole numbers,
    so every run gives the same codes.

    Rows whose vector is null, empty or holds null or non-finite components are left out. So are
    vectors whose length differs from that of the smallest vec_id. That length must be a multiple
    of 8. Components beyond 8192 count as 8192. Fewer than 16 vectors give as many entries.
    Repeated rows count each time; no vectors give no rows. Columns named vector, coded, code or error are replaced.
    """
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    kept = vectors.withColumn("vector", F.when(usable(F.col("embedding")), doubles)).where("vector is not null").drop("embedding")
    first = kept.orderBy("vec_id", "vector").select(F.size("vector")).first()
    length = first[0] if first else PARTS
    if length % PARTS:
        raise ValueError(f"vectors of {length} components can't be cut into {PARTS} equal parts")
    kept, width = kept.where(F.size("vector") == length), length // PARTS
    codebooks = fit_codebooks(kept, width) if first else np.zeros((PARTS, 0, width), dtype=np.int64)

    @F.pandas_udf("code array<int>, error long")
    def encode(column: pd.Series) -> pd.DataFrame:
        if column.empty:
            return pd.DataFrame({"code": [], "error": []})
        steps = as_steps(np.stack(column.to_numpy()))
        codes, error = np.empty((len(steps), PARTS), dtype=np.int32), np.zeros(len(steps), dtype=np.int64)
        for place in range(PARTS):
            own = steps[:, place * width:(place + 1) * width]
            order = np.lexsort(own.T[::-1])
            codes[order, place], distance = nearest_entries(own[order], codebooks[place])
            error[order] += distance
        return pd.DataFrame({"code": list(codes), "error": error})

    coded = kept.withColumn("coded", encode("vector")).drop("vector")
    return coded.select(*(c for c in coded.columns if c not in ("coded", "code", "error")), "coded.code", "coded.error"), codebooks
