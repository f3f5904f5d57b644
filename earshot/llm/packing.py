"""Packing token sequences into training sequences of fixed capacity."""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.tables import stored

# How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Closes each document in a sequence.
SEPARATOR = 2

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a ``.tiktoken`` rank file."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def cut_points(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document start: all are full but for the first."""
    first = length % capacity or capacity
    return [0, *range(first, length, capacity)]


def tokenize(docs: DataFrame, ranks_file: str, capacity: int) -> DataFrame:
    """Pieces of every document, numbered within each task and length (``part``, ``place``)."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, part, seen = load_encoding(ranks_file), TaskContext.get().partitionId(), Counter()
        for pdf in batches:
            rows = []
            for doc_id, text in zip(pdf["doc_id"].array, pdf["text"].array):
                ids = np.array([*encoding.encode(text or "", allowed_special="all"), SEPARATOR], dtype="<u4")
                starts = cut_points(len(ids), capacity)
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    length = end - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:end].tobytes()), part, seen[length]))
                    seen[length] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, f"{PIECES}, part int, place long")


@dataclass
class Packing:
    """Where the n-th piece of each length goes, as runs of equal placements.

    A run puts ``count`` pieces of one length into as many sequences in a row, all at the
    same offset. ``runs[length]`` lists (first sequence, offset, count) in the pieces' order.
    """

    capacity: int
    runs: dict[int, list[tuple[int, int, int]]] = field(default_factory=lambda: defaultdict(list))
    gaps: dict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))
    sequences: int = 0

    def _put(self, length: int, first: int, gap: int, count: int) -> None:
        self.runs[length].append((first, self.capacity - gap, count))
        self.gaps[gap - length].append((first, count))

    def _open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def add_large(self, counts: Counter) -> None:
        """Match pieces of over a third of the capacity, of which no more than two fit together."""
        large = sorted((n for n in counts if n > self.capacity // 3), reverse=True)
        for length in large:
            for partner in large:
                if not counts[length]:
                    break
                if partner > length or length + partner > self.capacity:
                    continue
                pairs = counts[length] // 2 if partner == length else min(counts[length], counts[partner])
                if pairs:
                    first = self._open(pairs)
                    self.runs[length].append((first, 0, pairs))
                    self._put(partner, first, self.capacity - length, pairs)
                    counts[length] -= pairs
                    counts[partner] -= pairs
            if alone := counts[length]:
                self._put(length, self._open(alone), self.capacity, alone)

    def add_small(self, counts: Counter) -> None:
        """Put each other piece, longest first, where the smallest gap remains."""
        for length in sorted((n for n in counts if n <= self.capacity // 3), reverse=True):
            left = counts[length]
            while left:
                gap = next((g for g in range(length, self.capacity + 1) if self.gaps[g]), 0)
                if not gap:
                    gap, count = self.capacity, -(-left // (self.capacity // length))
                    self.gaps[gap].append((self._open(count), count))
                first, count = self.gaps[gap].pop()
                used = min(count, left)
                if used < count:
                    self.gaps[gap].append((first + used, count - used))
                self._put(length, first, gap, used)
                left -= used


def plan_packing(counts: dict[int, int], capacity: int) -> Packing:
    """Pack ``counts[length]`` pieces of each length into few sequences."""
    packing = Packing(capacity)
    packing.add_large(Counter({n: c for n, c in counts.items() if n > capacity // 3}))
    packing.add_small(Counter({n: c for n, c in counts.items() if n <= capacity // 3}))
    return packing


def pack_documents(docs: DataFrame, ranks_file: str | None = None, capacity: int = 1024) -> DataFrame:
    """Place all documents in sequences of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset. Only documents
    longer than a sequence are cut. Pieces of one length are interchangeable, so the packing
    is planned from the number of pieces of each length: at most ``capacity`` rows, whatever
    the number of documents. Each piece then finds its place by its rank among those of its
    length, which comes from per-task counts.

    A null or empty text is its separator alone. Repeated rows and null ids are packed like
    any others. ``ranks_file`` must be readable on every executor; by default it is the
    byte-level vocabulary in TOKENIZER_DIR.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = stored(tokenize(docs, ranks_file, capacity), "pieces")
    counted = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    packing = plan_packing({r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}, capacity)
    runs = {length: tuple(map(np.array, zip(*found))) for length, found in packing.runs.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.empty((len(lengths), 2), dtype=np.int64)
        for length, rows in lengths.groupby(lengths).indices.items():
            first, offset, count = runs[length]
            ends, rank = np.cumsum(count), ranks.to_numpy()[rows]
            run = np.searchsorted(ends, rank, side="right")
            out[rows] = np.column_stack([first[run] + rank - (ends - count)[run], offset[run]])
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.select("part", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    return (pieces.join(offsets, ["part", "length"])
            .withColumn("at", place("length", F.col("before") + F.col("place")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"))
