"""Removing passages that an earlier document has too, found by recompression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.stretches import STRETCH, RollingHash, match_stretches, mix, same_document
from earshot.llm.tables import squeezed, stored, text_key, unsqueezed

ROUNDS = 3
#: Anchors are so many symbols in a row.
GRAM = 4
#: Texts are scanned in parts of so many words at most.
PART = 1 << 17
#: Sorts documents without an id after all others.
LAST_ID = (1 << 63) - 1


def words_of(text: str | None) -> list[bytes]:
    """Words between spaces and the control characters from tab to carriage return, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def name_runs(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give each run of equal symbols one name; also the run that each symbol is in."""
    new = np.r_[True, (names[1:] != names[:-1]) | (text[1:] != text[:-1])]
    starts = np.flatnonzero(new)
    length = np.diff(np.r_[starts, len(names)]).astype(np.uint64)
    return np.where(length > 1, mix(names[starts] + length), names[starts]), np.cumsum(new) - 1


def name_pairs(names: np.ndarray, text: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give each pair of a left and a right symbol one name; also the new symbol that each is in."""
    joined = np.r_[False, left[:-1] & ~left[1:] & (text[1:] == text[:-1])]
    starts = np.flatnonzero(~joined)
    second = np.r_[joined[1:], False][starts]
    named = names[starts].copy()
    named[second] = mix(named[second] * np.uint64(31) + names[starts[second] + 1])
    return named, np.cumsum(~joined) - 1


def _lowest(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Minimum of each range of values, from minima of 1, 2, 4... in a row."""
    out, size = np.empty(len(start), dtype=values.dtype), 1
    while len(values):
        own = (end - start >= size) & (end - start < 2 * size)
        out[own] = np.minimum(values[start[own]], values[end[own] - size])
        if not (end - start >= 2 * size).any():
            break
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return out


def anchors(names: np.ndarray, text: np.ndarray, windows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window of ``width`` words: its name and the word at which it starts.

    Each round names the runs of equal symbols and then pairs of neighbours. Names are hashes
    of what they stand for and so agree in all documents, wherever they are made. Which symbols
    pair up follows from their names. So equal windows have the same symbols inside; only the
    outermost ones depend on what surrounds a window, and each step leaves them out. The
    anchor is the lowest of the runs of GRAM symbols inside, in the last round that has any.
    """
    start, end = windows.copy(), windows + width
    word = np.arange(len(names))
    anchor, at = np.zeros(len(windows), dtype=np.uint64), np.zeros(len(windows), dtype=np.int64)
    places = np.uint64((1 << 20) - 1)
    for level in range(ROUNDS + 1):
        grams = np.zeros(max(0, len(names) - GRAM + 1), dtype=np.uint64)
        for step in range(GRAM):
            grams = mix(grams * np.uint64(31) + names[step:step + len(grams)] + np.uint64(level))
        enough = end - start >= GRAM
        packed = grams & ~places | np.arange(len(grams), dtype=np.uint64)
        found = (_lowest(packed, start[enough], end[enough] - GRAM + 1) & places).astype(np.int64)
        anchor[enough], at[enough] = grams[found], word[found]
        if level == ROUNDS:
            return anchor, at

        names, run = name_runs(names, text)
        first = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
        some = end > start
        start, end = np.where(some, run[start.clip(max=len(run) - 1)] + 1, 0), np.where(some, run[end - 1], 0)
        word, text = word[first], text[first]

        left = (mix(names + np.uint64(level + 1)) & np.uint64(1)).astype(bool)
        start += (end > start) & ~left[start.clip(max=len(left) - 1)]
        end -= (end > start) & left[end - 1]
        names, pair = name_pairs(names, text, left)
        first = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
        some = end > start
        start, end = np.where(some, pair[start.clip(max=len(pair) - 1)], 0), np.where(some, pair[end - 1] + 1, 0)
        word, text = word[first], text[first]
    raise AssertionError("the last level returns")


def _parts(texts: list[list[bytes]], width: int) -> Iterator[list[tuple[int, int, list[bytes]]]]:
    """Texts in groups of about PART words: text number, offset, words. Long ones come in parts
    that overlap, so that each window lies in one of them."""
    group, size = [], 0
    for number, words in enumerate(texts):
        for offset in range(0, len(words) - width + 1, PART):
            group.append((number, offset, words[offset:offset + PART + width - 1]))
            size += len(group[-1][2])
            if size >= PART:
                yield group
                group, size = [], 0
    if group:
        yield group


def _hashed(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=True)


def word_stretches(parts: list[tuple[int, int, list[bytes]]], width: int, hashes: RollingHash) -> pd.DataFrame:
    """Stretches of windows of ``width`` words that share an anchor."""
    names = _hashed([word for _, _, words in parts for word in words])
    sizes = np.array([len(words) for _, _, words in parts])
    ends, part = np.cumsum(sizes), np.repeat(np.arange(len(parts)), sizes)
    windows = np.flatnonzero(np.arange(len(names)) + width <= ends[part])
    anchor, at = anchors(names, part, windows, width)
    new = np.r_[True, (at[1:] != at[:-1]) | (anchor[1:] != anchor[:-1]) | (np.diff(windows) != 1)]
    starts, stops = windows[new], windows[np.r_[new[1:], True]]
    own = part[starts]
    shift = np.array([offset for _, offset, _ in parts])[own] - (ends - sizes)[own]
    return pd.DataFrame({
        "text": np.array([number for number, _, _ in parts])[own], "anchor": anchor[new].view(np.int64),
        "hull": hashes.ranges(hashes.sums(names), starts, stops + width).view(np.int64),
        "at": at[new] + shift, "first": starts + shift, "last": stops + shift})


def _find_stretches(docs: DataFrame, width: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = RollingHash(2 * (PART + width))
        for pdf in batches:
            for parts in _parts([words_of(text) for text in pdf["text"]], width):
                found = word_stretches(parts, width, hashes)
                names = pdf[["doc_id", "text_key"]].iloc[found["text"]].reset_index(drop=True)
                yield pd.concat([names, found.drop(columns="text")], axis=1)

    return docs.mapInPandas(find, STRETCH)


def _read_windows(docs: DataFrame, needed: DataFrame, width: int) -> DataFrame:
    """Every window of some stretches with a 128-bit hash of its words."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for doc_id, key, text, places in zip(pdf["doc_id"], pdf["text_key"], unsqueezed(pdf["text"]), pdf["places"]):
                names = _hashed(text.split())
                start = np.unique(np.concatenate([np.arange(p["first"], p["last"] + 1) for p in places]))
                hashes = RollingHash(len(names))
                one, two = (hashes.ranges(hashes.sums(x), start, start + width).view(np.int64) for x in (names, mix(names)))
                yield pd.DataFrame({"doc_id": doc_id, "text_key": key, "start": start, "one": one, "two": two})

    return docs.join(needed, same_document(docs, needed)).select(docs["doc_id"], docs["text_key"], "text", "places").mapInPandas(
        read, "doc_id long, text_key long, start int, one long, two long")


def remove_repeated_words(docs: DataFrame, width: int = 50) -> DataFrame:
    """Cut out every word in a window of ``width`` words that also starts in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed and kept (the remaining words, joined by spaces). Windows are
    judged on the input, and words are compared as they are.

    High-level symbols of a recompression reveal where documents agree. Stretches of windows
    around equal symbols are settled as a whole if they are equal as a whole. The others are
    verified window by window.

    A null text has no words. Documents without a doc_id come after all others; rows that share a
    doc_id don't count as earlier than each other.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    texts = docs.select(order.alias("doc_id"), text_key().alias("text_key"), "text")
    matched = match_stretches(_find_stretches(texts, width))
    needed = (matched.where("mixed and doc_id = first_doc").groupBy("doc_id", "text_key")
              .agg(F.collect_list(F.struct("first", "last")).alias("places")))
    texts = texts.withColumn("text", squeezed(F.col("text")))
    windows = stored(_read_windows(texts, needed, width), "windows")  # read twice below
    earliest = windows.groupBy("one", "two").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    late = windows.join(earliest.drop("last_doc"), ["one", "two"]).where("doc_id > first_doc")
    found = (matched.where("doc_id > first_doc").select("doc_id", "text_key", "first", "last")
             .unionByName(late.select("doc_id", "text_key", F.col("start").alias("first"), F.col("start").alias("last"))))
    spots = found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("places"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for doc_id, text, places in zip(pdf["doc_id"].array, unsqueezed(pdf["text"]), pdf["places"]):
                words = text.split()
                covered = np.zeros(len(words) + 1, dtype=np.int64)
                for place in places if places is not None else []:
                    covered[place["first"]] += 1
                    covered[place["last"] + width] -= 1
                keep = np.cumsum(covered[:-1]) == 0
                kept = b" ".join(word for word, stays in zip(words, keep) if stays)
                rows.append((doc_id, len(words), len(words) - int(keep.sum()), kept.decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"]).astype({"doc_id": "Int64"})

    return (texts.join(spots, same_document(texts, spots), "left")
            .select(F.nullif(texts["doc_id"], F.lit(LAST_ID)).alias("doc_id"), "text", "places")
            .mapInPandas(remove, "doc_id long, n_words long, n_removed long, kept string"))
