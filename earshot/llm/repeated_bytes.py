"""Removing long byte strings that also occur elsewhere, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.stretches import STRETCH, RollingHash, match_stretches, mix, same_document
from earshot.llm.suffix_array import suffix_array
from earshot.llm.tables import squeezed, stored, text_key, unsqueezed

#: Anchors are strings of so many bytes.
GRAM = 64
#: Texts are scanned in parts of so many bytes at most.
PART = 1 << 19
#: Short parts are scanned together until they have so many bytes, which keeps the arrays in the processor's cache.
GROUP = 1 << 16
#: Windows in a row that are compared as one string around their common core.
CELL = 16
#: A suffix array holds at most so many strings of one core; more are compared window by window.
STRINGS = 2000
PLACE_BITS = np.uint64(22)

_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def _parts(texts: list[bytes], width: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts in groups of about GROUP bytes, or of one part: text number, offset, bytes. Long ones come in parts
    that overlap, so that each window lies in one of them."""
    group, size = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, len(text) - width + 1, PART):
            group.append((number, offset, text[offset:offset + PART + width - 1]))
            size += len(group[-1][2])
            if size >= GROUP:
                yield group
                group, size = [], 0
    if group:
        yield group


def _lowest_in_windows(values: np.ndarray, span: int) -> np.ndarray:
    """Minimum of each ``span`` values in a row, from running minima of blocks."""
    blocks = np.r_[values, np.full(-len(values) % span, ~np.uint64(0))].reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - span + 1
    return np.minimum(behind[:count], ahead[span - 1:span - 1 + count])


def byte_stretches(parts: list[tuple[int, int, bytes]], width: int, hashes: RollingHash) -> pd.DataFrame:
    """Stretches of windows of ``width`` bytes. The anchor is the string with the lowest hash in the window."""
    data = np.frombuffer(b"".join(part for _, _, part in parts), dtype=np.uint8)
    ends = np.cumsum([len(part) for _, _, part in parts])
    sums = hashes.sums(_BYTE[data])
    anchors = hashes.windows(sums, GRAM)
    mask = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    # The place in the low bits makes the last of equal strings the lowest.
    lowest = _lowest_in_windows(anchors & ~mask | (mask - np.arange(len(anchors), dtype=np.uint64)), width - GRAM + 1)
    # Stretches begin where the anchor changes, at the start of a part and after its last window.
    edge = np.r_[True, lowest[1:] != lowest[:-1], True]
    edge[ends[:-1]], edge[ends - width + 1] = True, True
    edges = np.flatnonzero(edge)
    part = np.searchsorted(ends, edges[:-1], side="right")
    inside = edges[:-1] + width <= ends[part]
    starts, stops, part = edges[:-1][inside], edges[1:][inside] - 1, part[inside]
    at = (mask - (lowest[starts] & mask)).astype(np.int64)
    shift = np.array([offset for _, offset, _ in parts])[part] - np.r_[0, ends[:-1]][part]
    return pd.DataFrame({
        "text": np.array([number for number, _, _ in parts])[part], "anchor": anchors[at].view(np.int64),
        "hull": hashes.ranges(sums, starts, stops + width).view(np.int64),
        "at": at + shift, "first": starts + shift, "last": stops + shift})


def _utf8(texts: pd.Series) -> list[bytes]:
    return [(text or "").encode("utf-8", "surrogatepass") for text in texts]


def _find_stretches(docs: DataFrame, width: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = RollingHash(2 * (PART + width))
        for pdf in batches:
            for parts in _parts(_utf8(pdf["text"]), width):
                found = byte_stretches(parts, width, hashes)
                names = pdf[["doc_id", "text_key"]].iloc[found["text"]].reset_index(drop=True)
                yield pd.concat([names, found.drop(columns="text")], axis=1)

    return docs.mapInPandas(find, STRETCH)


def _core_places(at: pd.Series, first: pd.Series, last: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Where the cells of some stretches have their cores: row number and place, in order and each once.

    Every row lists the anchors of a text's stretches and their first and last windows.
    """
    number = np.repeat(np.arange(len(at)), at.map(len).to_numpy(dtype=np.int64))
    at, first, last = (np.concatenate([np.zeros(0, dtype=np.int64), *places]) for places in (at, first, last))
    nearest = (at - last) // CELL
    count = (at - first) // CELL - nearest + 1
    steps = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(nearest, count)
    found = np.unique(np.repeat(number << 32 | at, count) - CELL * steps)
    return found >> 32, found & 0xFFFFFFFF


def _cut_cells(docs: DataFrame, needed: DataFrame, width: int) -> DataFrame:
    """The windows of some stretches in cells: a hash of the common core, and the bytes beside it.

    A cell holds the windows that start up to CELL - 1 bytes before its core, at the same distance
    from the anchor in every text.
    """
    core = width - CELL + 1

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, steps = RollingHash(core).up[:core], np.arange(core)
        for pdf in batches:
            number, cores = _core_places(pdf["at"], pdf["first"], pdf["last"])
            begins = np.searchsorted(number, np.arange(len(pdf) + 1))
            names, before, after, done = [], [], [], 0
            for row, text in enumerate(unsqueezed(pdf["text"])):
                data = np.frombuffer(text, dtype=np.uint8)
                for begin in range(begins[row], begins[row + 1], 1000):
                    places = cores[begin:min(begin + 1000, begins[row + 1])]
                    names.append(_BYTE[data[places[:, None] + steps]] @ weights)
                    before += [text[max(0, at - CELL + 1):at] for at in places.tolist()]
                    after += [text[at + core:at + width] for at in places.tolist()]
                    if len(before) > 20_000 or begin + len(places) == len(cores):
                        rows = slice(done, done + len(before))
                        yield pd.DataFrame({
                            "doc_id": pdf["doc_id"].astype("Int64").array[number[rows]], "text_key": pdf["text_key"].to_numpy()[number[rows]],
                            "at": cores[rows], "core": mix(np.concatenate(names)).view(np.int64), "before": before, "after": after})
                        names, before, after, done = [], [], [], rows.stop

    return docs.join(needed, same_document(docs, needed)).select(
        docs["doc_id"], docs["text_key"], "text", "places.at", "places.first", "places.last").mapInPandas(
        cut, "doc_id long, text_key long, at int, core long, before binary, after binary")


def repeated_windows(cores: np.ndarray, before: list[bytes], after: list[bytes]) -> np.ndarray:
    """Which windows of different cells are equal? Bit n stands for the window of n bytes before the core.

    Each cell becomes its bytes with one symbol for the core in between. In the sorted
    suffixes, equal windows are neighbours that agree in CELL symbols.
    """
    _, core = np.unique(cores, return_inverse=True)
    symbols, cell, ahead = [], [], []
    for number, (left, right) in enumerate(zip(before, after)):
        # 0 ends the whole, 1 ends each string, then come the bytes and the cores.
        symbols += [byte + 2 for byte in left] + [int(core[number]) + 258] + [byte + 2 for byte in right] + [1]
        cell += [number] * (len(left) + len(right) + 2)
        ahead += [*range(len(left), -1, -1), *[-1] * (len(right) + 1)]
    symbols.append(0)
    order = np.array(suffix_array(symbols))
    padded = np.r_[symbols, np.zeros(CELL, dtype=np.int64)]
    same = np.ones(len(order) - 1, dtype=bool)
    for step in range(CELL):
        own = padded[order + step]
        same &= (own[1:] == own[:-1]) & (own[1:] > 1)
    repeated = order[np.r_[False, same] | np.r_[same, False]]
    ahead, cell = np.array([*ahead, -1])[repeated], np.array([*cell, 0])[repeated]
    bits = np.zeros(len(before), dtype=np.int64)
    np.bitwise_or.at(bits, cell[ahead >= 0], 1 << ahead[ahead >= 0])
    return bits


def _sort_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Suffix arrays over the cells of a sorted partition; all cells of a core go into the same one."""
    rest = None
    for pdf in batches:
        pdf = pdf if rest is None else pd.concat([rest, pdf], ignore_index=True)
        whole = pdf["core"] != pdf["core"].iloc[-1] if len(pdf) else pd.Series(dtype=bool)
        rest, pdf = pdf[~whole], pdf[whole]
        if len(pdf):
            yield pdf.assign(windows=repeated_windows(pdf["core"].to_numpy(), list(pdf["before"]), list(pdf["after"])))
    if rest is not None and len(rest):
        yield rest.assign(windows=repeated_windows(rest["core"].to_numpy(), list(rest["before"]), list(rest["after"])))


def _compare_windows(cells: DataFrame) -> DataFrame:
    """The same result for cores with very many strings: every window is counted by its bytes."""
    ahead = F.col("ahead")
    piece = F.concat(F.expr("substring(before, length(before) - ahead + 1, ahead)"), F.expr(f"substring(after, 1, {CELL - 1} - ahead)"))
    windows = (cells.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(CELL - 1))))
               .where((F.length("before") >= ahead) & (F.length("after") >= CELL - 1 - ahead))
               .select("core", "before", "after", "ahead", piece.alias("piece")))
    several = windows.groupBy("core", "ahead", "piece").count().where("count > 1").drop("count")
    return (windows.join(several, ["core", "ahead", "piece"]).groupBy("core", "before", "after")
            .agg(F.bit_or(F.expr("shiftleft(1L, ahead)")).alias("windows")))


def _compare_cells(cells: DataFrame) -> DataFrame:
    """The repeated windows of each cell: doc_id, text_key, at, windows (bits)."""
    strings = cells.groupBy("core", "before", "after").agg(F.count("*").alias("copies"))
    counts = strings.groupBy("core").agg(F.count("*").alias("strings"))
    counted = strings.join(counts, "core")
    schema = "core long, before binary, after binary, windows long"
    few = (counted.where((F.col("strings") > 1) & (F.col("strings") <= STRINGS)).select("core", "before", "after")
           .repartition("core").sortWithinPartitions("core").mapInPandas(_sort_suffixes, schema).where("windows != 0"))
    many = _compare_windows(counted.where(F.col("strings") > STRINGS).select("core", "before", "after"))
    whole = strings.where("copies > 1").select("core", "before", "after", F.lit((1 << CELL) - 1).cast("long").alias("windows"))
    found = few.unionByName(many).unionByName(whole).groupBy("core", "before", "after").agg(F.bit_or("windows").alias("windows"))
    return cells.join(found, ["core", "before", "after"]).select("doc_id", "text_key", "at", "windows")


def merge_windows(places: list, size: int, width: int) -> list[tuple[int, int]]:
    """Spans that repeated windows cover. A place is a range of windows, or a core
    (``first``) with a bit for each repeated window."""
    starts = []
    for place in places:
        if not place["windows"]:
            starts.append((place["first"], place["last"]))
        elif place["windows"] == (1 << CELL) - 1:
            starts.append((max(0, place["first"] - CELL + 1), place["first"]))
        else:
            starts += [(place["first"] - n, place["first"] - n) for n in range(CELL) if place["windows"] >> n & 1]
    spans: list[tuple[int, int]] = []
    for first, last in sorted(starts):
        if first < 0 or first + width > size:
            continue
        last = min(last, size - width)
        if spans and first <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], last + width)
        else:
            spans.append((first, last + width))
    return spans


def remove_repeated_bytes(docs: DataFrame, width: int = 400) -> DataFrame:
    """Cut out every byte that lies in a string of ``width`` bytes which also starts elsewhere.

    Returns doc_id, n_bytes, spans (start and end of each removed run, in bytes of UTF-8) and kept
    (the remaining bytes). "Elsewhere" is any other place in any text, the same one included.
    Matches never cross documents and are judged on the input.

    Windows are grouped by their anchors first, so equal passages meet wherever they are. Stretches
    that are equal as a whole are settled at once. Only around the ends of repeats are windows
    compared in full: by suffix arrays over cells that share a core.

    A null text counts as empty and gives no spans. Repeated rows are documents of their own, so
    their texts repeat each other. Rows may share a doc_id or lack one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    matched = match_stretches(_find_stretches(texts, width))
    place = F.struct("at", "first", "last")
    needed = matched.where("mixed and sole").groupBy("doc_id", "text_key").agg(F.collect_list(place).alias("places"))
    texts = texts.withColumn("text", squeezed(F.col("text")))
    cells = stored(_cut_cells(texts, needed, width), "cells")
    found = (matched.where("copies > 1").select("doc_id", "text_key", "first", "last", F.lit(0).cast("long").alias("windows"))
             .unionByName(_compare_cells(cells).select("doc_id", "text_key", F.col("at").alias("first"), F.lit(0).alias("last"), "windows")))
    spots = found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "last", "windows")).alias("places"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for doc_id, text, places in zip(pdf["doc_id"].array, unsqueezed(pdf["text"]), pdf["places"]):
                spans = merge_windows(places if places is not None else [], len(text), width)
                edges = [0, *(edge for span in spans for edge in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc_id, len(text), [{"start": a, "end": b} for a, b in spans], kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"]).astype({"doc_id": "Int64"})

    return texts.join(spots, same_document(texts, spots), "left").select(texts["doc_id"], "text", "places").mapInPandas(
        remove, "doc_id long, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")
