"""Near copies among documents, by weighted minwise hashing of their word shingles."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.components import components
from earshot.llm.stretches import mix
from earshot.llm.tables import stored, text_key

SHINGLE = 5
SIMILAR = 0.8
# Texts that agree in all values of a band are compared. With 24 bands of 6 values, a pair of
# similarity 0.8 agrees in one with probability 0.999, one of 0.3 with 0.02.
BANDS, BAND_VALUES = 24, 6
VALUES = BANDS * BAND_VALUES
#: Each text of a bucket is first compared with so many central ones.
CENTERS = 4
#: Texts in a part of a bucket, about; two parts are compared at once. Shingles per step of that, which bounds its memory.
PART, COLUMNS = 250, 4096
#: Texts per call to the numeric code, which bounds its memory.
TEXTS = 1000


def shingle_counts(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multisets of word shingles: text number, hash of the shingle, count.

    Words are in lower case. A text of fewer than five words is one shingle; one without words
    has none.
    """
    words = texts.map(lambda t: (t or "").lower().split())
    sizes = words.map(len).to_numpy(dtype=np.int64)
    if not sizes.sum():
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    flat = np.array([w for ws in words for w in ws], dtype=object)
    hashes = pd.util.hash_array(flat, categorize=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    left = (np.cumsum(sizes)[owner] - np.arange(len(flat))).astype(np.int64)  # words up to the text's end
    whole = np.flatnonzero((left >= SHINGLE) | (left == sizes[owner]))
    padded, key = np.r_[hashes, np.zeros(SHINGLE, dtype=np.uint64)], np.zeros(len(whole), dtype=np.uint64)
    for step in range(SHINGLE):
        word = padded[whole + step]
        if step:
            word[left[whole] <= step] = step  # a text shorter than a shingle
        key = key * np.uint64(0x9E3779B97F4A7C15) + word
    owner, key = owner[whole], mix(key)
    # One number tells apart the shingles of all texts, which makes sorting cheap.
    _, first, count = np.unique(mix(key + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True, return_counts=True)
    return owner[first], key[first], count


def signatures(owner: np.ndarray, key: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """Weighted minwise values of each text; two texts agree in a value with their weighted similarity.

    The counts of a shingle are levels, and random points in time fall on each level, at
    the same times in all texts. A value is the first time at which a point falls on any level
    that the text holds. Points come from one process for each doubling of the levels, 1, 2, 3-4,
    5-8 and so on, so a high count costs no more than its share. Only points up to a time by
    which all values are very likely set are drawn; texts with gaps go on to twice that time.
    """
    weight = np.bincount(owner, count, texts)
    until = np.divide(VALUES * (np.log(VALUES) + 8), weight, out=np.zeros(texts), where=weight > 0)
    values = np.full(texts * VALUES, np.inf)
    todo = weight > 0
    while todo.any():
        level, size = 0, 1
        while (rows := np.flatnonzero(todo[owner] & (count > level))).size:
            own, top, time = owner[rows], count[rows], np.zeros(len(rows))
            state = mix(key[rows] + np.uint64(level))
            while len(own):
                state = mix(state + np.uint64(0x9E3779B97F4A7C15))
                time = time - np.log((state >> np.uint64(11)) * 2.0**-53 + 2.0**-54) * (1.0 / size)
                early = time <= until[own]
                own, top, time, state = own[early], top[early], time[early], state[early]
                drawn = mix(~state)
                held = level + (drawn >> np.uint64(32)).astype(np.int64) % size < top
                np.minimum.at(values, own[held] * VALUES + (drawn[held] % np.uint64(VALUES)).astype(np.int64), time[held])
            level, size = level + size, max(1, level + size)
        todo &= np.isinf(values.reshape(texts, VALUES)).any(axis=1)
        until = until * 2
    return values.reshape(texts, VALUES)


def band_keys(texts: pd.Series) -> list[np.ndarray]:
    """A key for each band of a text's signature; none for a text without words."""
    owner, key, count = shingle_counts(texts)
    bits = signatures(owner, key, count, len(texts)).view(np.uint64).reshape(len(texts), BANDS, BAND_VALUES)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
    for value in range(BAND_VALUES):
        keys = mix(keys * np.uint64(31) + bits[:, :, value])
    some = np.bincount(owner, minlength=len(texts)) > 0
    return [row if has else row[:0] for row, has in zip(keys.view(np.int64), some)]


@lru_cache(maxsize=64)
def _shingles(text: str) -> Counter:
    words = text.lower().split()
    return Counter(tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1)))


def similarity(one: str, other: str) -> float:
    """Common shingles over all shingles, counting repeats."""
    a, b = _shingles(one), _shingles(other)
    small, large = sorted((a, b), key=len)
    common = sum(min(n, large[s]) for s, n in small.items() if s in large)
    return common / (a.total() + b.total() - common)


def _similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            close = [similarity(x, y) >= SIMILAR for x, y in zip(pdf["text_a"], pdf["text_b"])]
            yield pdf.loc[close, ["a", "b"]]

    side = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").mapInPandas(compare, "a binary, b binary")


def _compare_with_centers(met: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links of the texts in each bucket (bucket, node) with its central ones; the buckets without these.

    Centers are the texts that share most buckets with others. They are compared with all
    texts of their bucket, so only pairs among the others are still open.
    """
    company = met.join(met.groupBy("bucket").count(), "bucket").groupBy("node").agg(F.sum("count").alias("company"))
    slot = F.pmod(F.xxhash64("node"), F.lit(CENTERS))
    centers = (met.join(company, "node").groupBy("bucket", slot.alias("slot")).agg(F.max(F.struct("company", "node")).alias("center"))
               .select("bucket", F.col("center.node").alias("center")))
    centers = stored(centers, "centers")
    pairs = met.join(centers, "bucket").where("node != center").select(F.least("node", "center").alias("a"), F.greatest("node", "center").alias("b"))
    others = met.join(centers.withColumnRenamed("center", "node"), ["bucket", "node"], "left_anti")
    return stored(_similar_pairs(pairs.distinct(), texts), "similar"), others


def _unconnected(met: DataFrame, roots: DataFrame) -> DataFrame:
    """The buckets whose texts are not all connected yet: bucket, node, root."""
    rooted = met.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    several = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return stored(rooted.join(several, "bucket", "left_semi"), "unconnected")


def _blocks(met: DataFrame) -> DataFrame:
    """Blocks of bounded size in which all unconnected texts of a bucket meet: bucket, one, other, node.

    Each bucket is cut into parts, and every two parts make a block. Texts connected with many
    others of the bucket have parts of their own, which need not meet each other.
    """
    many = met.groupBy("bucket", "root").count().where(F.col("count") >= PART).select("bucket", "root", F.col("root").alias("family"))
    grouped = met.join(many, ["bucket", "root"], "left").select("bucket", "node", F.coalesce("family", F.lit(b"")).alias("family"))
    parts = grouped.groupBy("bucket", "family").agg(F.ceil(F.count("*") / PART).alias("parts"))
    placed = stored(grouped.join(parts, ["bucket", "family"]).select(
        "bucket", "node", F.struct("family", F.pmod(F.xxhash64("node"), "parts").alias("number")).alias("part")), "parts")
    side = lambda name: placed.select("bucket", F.col("part").alias(name)).distinct()
    apart = (F.col("one.family") != F.col("other.family")) | (F.length("one.family") == 0)
    blocks = side("one").join(side("other"), "bucket").where((F.col("one") <= F.col("other")) & apart)
    return (blocks.withColumn("part", F.explode(F.array_distinct(F.array("one", "other")))).join(placed, ["bucket", "part"])
            .select(F.xxhash64("bucket", "one", "other").alias("block"), "node"))


def similar_texts(texts: pd.Series) -> np.ndarray:
    """Whether each two of the texts are similar enough, by the same measure as ``similarity``."""
    owner, key, count = shingle_counts(texts)
    # The n-th occurrence of a shingle is an item of its own, so common items count repeats.
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    owner, item = np.repeat(owner, count), mix(np.repeat(key, count) + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    total = np.bincount(owner, minlength=len(texts))
    _, column, holders = np.unique(item, return_inverse=True, return_counts=True)
    shared = holders[column] > 1
    owner, column = owner[shared], (np.cumsum(holders > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(texts), len(texts)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        first, last = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(texts), min(COLUMNS, int(column[-1]) + 1 - start)), dtype=np.float32)
        held[owner[first:last], column[first:last] - start] = 1
        common += held @ held.T
    np.fill_diagonal(common, total)
    return common / (total[:, None] + total - common.astype(np.float64)) >= SIMILAR


def connecting_links(close: np.ndarray) -> list[tuple[int, int]]:
    """Few of the links in a symmetric matrix that connect the same rows as all of them."""
    links, new = [], np.ones(len(close), dtype=bool)
    for start in range(len(close)):
        wave = [start] if new[start] else []
        new[start] = False
        while wave:
            at = wave.pop()
            reached = np.flatnonzero(close[at] & new).tolist()
            new[reached] = False
            links += [(at, to) for to in reached]
            wave += reached
    return links


def _links_in_blocks(blocks: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect the similar texts of each block."""
    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        links = np.array(connecting_links(similar_texts(pdf["text"])), dtype=np.int64).reshape(-1, 2)
        node = pdf["node"].to_numpy()
        return pd.DataFrame({"a": node[links[:, 0]], "b": node[links[:, 1]]})

    return blocks.join(texts, "node").groupBy("block").applyInPandas(compare, "a binary, b binary")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of near copies that each document belongs to: doc_id, class_id, class_text, text_key.

    Texts are near copies if their multisets of five-word shingles have a weighted Jaccard
    similarity of 0.8 or more, and classes are what such links connect. ``class_id`` is the
    smallest doc_id in the class; ``class_text`` names the class even if no document of it has an id.

    Equal texts are one node throughout. Texts that share a band of their signatures meet in a
    bucket, where all are compared with its few most connected texts. That connects most
    buckets. In the others, all texts that aren't connected yet are compared with each other, in
    blocks of bounded size. So every two texts of a bucket are compared or connected otherwise.
    A similarity of 0.8 goes unseen with a probability of 0.001.

    Null and empty texts are equal to each other. Documents without a doc_id get a class only
    through others' ids, else null. Repeated rows stay, in the same class.
    """
    text = F.coalesce("text", F.lit(""))
    node = F.unhex(F.md5(text))

    @F.pandas_udf("array<long>")
    def bands(texts: pd.Series) -> pd.Series:
        return pd.Series([keys for at in range(0, len(texts), TEXTS) for keys in band_keys(texts[at:at + TEXTS].reset_index(drop=True))])

    signed = stored(docs.select("doc_id", text_key().alias("text_key"), node.alias("node"), bands(text).alias("bands")), "signatures")
    banded = signed.select("node", F.explode("bands").alias("bucket")).distinct()
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    met = stored(banded.join(shared, "bucket").select("bucket", "node"), "buckets")
    texts = (docs.select(node.alias("node"), text.alias("text")).join(met.select("node").distinct(), "node", "left_semi"))
    texts = stored(texts.groupBy("node").agg(F.first("text").alias("text")), "texts")

    found, others = _compare_with_centers(met, texts)
    roots = components(found)
    unconnected = _unconnected(others, roots)
    if not unconnected.isEmpty():
        more = stored(_links_in_blocks(_blocks(unconnected), texts), "links-in-blocks")
        roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))
    named = signed.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = named.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return named.join(classes, "root").select("doc_id", "class_id", F.hex("root").alias("class_text"), "text_key")
