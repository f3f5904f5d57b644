"""Finding test texts in training documents through an index of word positions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.tables import stored, text_key

#: Words in one segment of the index. Longer documents are cut into overlapping parts.
SEGMENT = 1 << 19
#: The most words that a phrase can span, and the gap that keeps documents of a segment apart.
REACH = 64
#: Test texts are searched for in blocks of about so many words.
BLOCK_WORDS = 1 << 20
#: Phrases looked up together, and places followed up together.
PHRASES, PLACES = 1 << 14, 1 << 21

# A segment: its documents, its distinct words as sorted hashes, where each word's list ends, and the lists.
INDEX = ("docs array<struct<doc_id:long,text_key:long,n_words:long,offset:long,start:long>>, "
         "terms binary, ends binary, postings binary")
MATCH = "doc_id long, text_key long, item long, start long, end long"

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters a to z and all characters beyond ASCII, with A to Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def _groups(texts: list[str | None], segment: int) -> Iterator[list[tuple[int, int, int, list[bytes]]]]:
    """Texts in groups of about ``segment`` words: row, words in all, offset, words of the part."""
    group, size = [], 0
    for row, text in enumerate(texts):
        words = words_of(text)
        for offset in range(0, max(1, len(words)), segment):
            part = words[offset:offset + segment + REACH]
            group.append((row, len(words), offset, part))
            size += len(part)
            if size >= segment:
                yield group
                group, size = [], 0
    if group:
        yield group


def _segment(parts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each part starts, the sorted words, the ends of their lists, and the lists of positions."""
    sizes = np.array([len(part) for part in parts])
    starts = np.cumsum(sizes + REACH) - sizes
    codes, words = pd.factorize(np.array([w for part in parts for w in part], dtype=object))
    terms = pd.util.hash_array(words, categorize=False) if len(words) else np.zeros(0, dtype=np.uint64)
    order = np.argsort(terms)
    rank = np.empty(len(terms), dtype=np.int64)
    rank[order] = np.arange(len(terms))
    positions = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(codes))
    keys = np.sort(rank[codes] << 32 | positions)
    return starts, terms[order], np.cumsum(np.bincount(keys >> 32, minlength=len(terms))), keys & 0xFFFFFFFF


def index_words(docs: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """Store the positions of every word of ``docs`` (doc_id, text), a segment of documents in a row."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist()
            for group in _groups(batch.column("text").to_pylist(), segment):
                starts, terms, ends, postings = _segment([part for *_, part in group])
                docs = [{"doc_id": ids[row], "text_key": keys[row], "n_words": total, "offset": offset, "start": int(start)}
                        for (row, total, offset, _), start in zip(group, starts)]
                yield pa.RecordBatch.from_pydict({
                    "docs": [docs], "terms": [terms.tobytes()], "ends": [ends.astype(np.int32).tobytes()],
                    "postings": [postings.astype(np.int32).tobytes()]}, schema=_arrow_index())

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    return stored(rows.mapInArrow(index, INDEX), "word-index")


def _arrow_index() -> pa.Schema:
    doc = pa.struct([(name, pa.int64()) for name in ("doc_id", "text_key", "n_words", "offset", "start")])
    return pa.schema([("docs", pa.list_(doc)), *((name, pa.binary()) for name in ("terms", "ends", "postings"))])


@dataclass
class Phrases:
    """Phrases of test texts: hashed words of all texts in a row, and each phrase's text, first word and length."""

    words: np.ndarray
    item: np.ndarray
    first: np.ndarray
    length: np.ndarray


def phrases_of(texts: list[str | None], width: int) -> Phrases:
    """Every ``width`` words in a row; a text of fewer words, but not none, is one phrase."""
    split = [words_of(text) for text in texts]
    sizes = np.array([len(words) for words in split], dtype=np.int64)
    count = np.where(sizes > 0, np.maximum(1, sizes - width + 1), 0)
    item = np.repeat(np.arange(len(texts)), count)
    first = np.arange(len(item)) + np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(count) - count), count)
    words = np.array([w for words in split for w in words], dtype=object)
    return Phrases(pd.util.hash_array(words) if len(words) else np.zeros(0, dtype=np.uint64),
                   item, first, np.minimum(sizes, width)[item])


def occurrences(terms: np.ndarray, ends: np.ndarray, postings: np.ndarray, phrases: Phrases,
                slop: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of a segment where phrases start: phrase number, position.

    The list of a phrase's rarest word, less the word's place in the phrase, gives the first
    candidates. The lists of the other words, rarer ones first, are shifted likewise and
    intersected with them; ``slop`` is how far a word may be from its place.
    """
    begins = np.r_[0, ends[:-1]]
    keys = np.repeat(np.arange(len(terms)), ends - begins) << 32 | postings
    for low in range(0, len(phrases.item) if len(terms) else 0, PHRASES):
        length = phrases.length[low:low + PHRASES]
        place = np.arange(length.max())
        used = place < length[:, None]
        wanted = phrases.words[np.where(used, phrases.first[low:low + PHRASES, None] + place, 0)]
        term = np.searchsorted(terms, wanted).clip(max=len(terms) - 1)
        count = np.where(terms[term] == wanted, (ends - begins)[term], 0)
        live = np.flatnonzero((count > 0).all(axis=1, where=used))
        order = np.argsort(np.where(used, count, len(postings) + 1)[live], axis=1, kind="stable")
        rarest = count[live, order[:, 0]]
        for chunk in np.split(np.arange(len(live)), np.flatnonzero(np.diff(np.cumsum(rarest) // PLACES)) + 1):
            own, many = live[chunk], rarest[chunk]
            phrase = np.repeat(np.arange(len(own)), many)
            anchor = order[chunk, 0]
            at = np.repeat(begins[term[own, anchor]] - (np.cumsum(many) - many), many) + np.arange(len(phrase))
            start = (postings[at] - anchor[phrase])[:, None] + np.arange(-slop, slop + 1)
            phrase, start = np.repeat(phrase, 2 * slop + 1), start.ravel()
            for nth in range(1, order.shape[1]):
                word = order[chunk, nth][phrase]
                needed = used[own[phrase], word]
                want = (term[own[phrase], word] << 32) + start + word
                near = np.searchsorted(keys, want - slop).clip(max=len(keys) - 1)
                stays = ~needed | ((keys[near] >= want - slop) & (keys[near] <= want + slop))
                phrase, start = phrase[stays], start[stays]
            yield low + own[phrase], start


def find_phrases(index: DataFrame, items: DataFrame, width: int = 10, slop: int = 0) -> DataFrame:
    """Where do phrases of the test texts ``items`` (item_id, text) occur in indexed documents?

    A phrase is ``width`` words in a row, or a whole text of fewer words. With ``slop`` 0 it must
    occur exactly. Otherwise every word may be up to ``slop`` words from its place, so inserted,
    missing and swapped words don't hide a phrase. Returns doc_id, text_key, item_id, start and
    end: words start to end - 1 of the document are in phrases of that text.

    The documents stay where their segment is; the test texts come to them in blocks of bounded
    size. Texts that are null or hold no word have no phrases.
    """
    if width + 2 * slop > REACH:
        raise ValueError(f"phrases can span {REACH} words at most")
    spark = index.sparkSession
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // (6 * BLOCK_WORDS)))
    numbered = items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"))
    found = spark.createDataFrame([], f"doc_id long, text_key long, item_id {items.schema['item_id'].dataType.simpleString()}, start long, end long")
    for block in range(blocks):
        rows = numbered.where(F.col("block") == block).select("item_id", "text").collect()
        names = spark.createDataFrame([(n, r["item_id"]) for n, r in enumerate(rows)],
                                      f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        spans = index.mapInPandas(_searcher(phrases_of([r["text"] for r in rows], width), slop), MATCH)
        found = found.unionByName(spans.join(F.broadcast(names), "item").drop("item"))
    return found


def _searcher(phrases: Phrases, slop: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for docs, terms, ends, postings in pdf.itertuples(index=False):
                hits = [np.concatenate(x) for x in zip(*occurrences(
                    np.frombuffer(terms, np.uint64), np.frombuffer(ends, np.int32).astype(np.int64),
                    np.frombuffer(postings, np.int32).astype(np.int64), phrases, slop))]
                if hits and len(hits[0]):
                    yield _spans(docs, *hits, phrases, slop)

    return search


def _spans(docs: list[dict], phrase: np.ndarray, start: np.ndarray, phrases: Phrases, slop: int) -> pd.DataFrame:
    """Join a text's overlapping phrases to spans of words of their document."""
    starts = np.array([d["start"] for d in docs])
    doc = np.searchsorted(starts, start + phrases.length[phrase] - 1 + slop, side="right") - 1
    total, offset = (np.array([d[name] for d in docs])[doc] for name in ("n_words", "offset"))
    item, first = phrases.item[phrase], start - starts[doc] + offset
    last = np.minimum(first + phrases.length[phrase], total)
    order = np.lexsort((first, item, doc))
    doc, item, first, last = doc[order], item[order], np.maximum(first, 0)[order], last[order]
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (first[1:] > last[:-1])])
    ids = pd.array([d["doc_id"] for d in docs], dtype="Int64")
    return pd.DataFrame({"doc_id": ids[doc[new]], "text_key": np.array([d["text_key"] for d in docs])[doc[new]], "item": item[new],
                         "start": first[new], "end": last[np.r_[new[1:], len(last)] - 1]})


def contaminated_words(docs: DataFrame, items: DataFrame, width: int = 10, slop: int = 0, segment: int = SEGMENT) -> DataFrame:
    """How much of each document do the test texts ``items`` (item_id, text) cover?

    Returns a row for each row of ``docs`` (doc_id, text): doc_id, n_words, n_hit (words in
    phrases that occur, see ``find_phrases``) and item_ids (sorted as strings). Other columns are
    ignored. A null text has no words; repeated rows each get the result of their text, and
    test texts without an item_id count only for n_hit. No documents give no rows.
    """
    index = index_words(docs, segment)
    known = index.select(F.inline("docs")).where("offset = 0")
    spans = F.array_sort(F.collect_set(F.struct("start", "end")))
    union = F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("reached")), lambda done, s: F.struct(
        (done["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["reached"]))).alias("hit"),
        F.greatest(done["reached"], s["end"]).alias("reached")))
    found = find_phrases(index, items, width, slop).groupBy("doc_id", "text_key").agg(
        union["hit"].alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    same = known["doc_id"].eqNullSafe(found["doc_id"]) & (known["text_key"] == found["text_key"])
    return known.join(found, same, "left").select(
        known["doc_id"], "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
