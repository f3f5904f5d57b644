"""Grouping spelling variants of words by searches in a full-text index of the vocabulary."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.tables import stored

#: Words of one index.
SHARD_WORDS = 1 << 16
#: Distinct words counted together before they are passed on.
COUNTED = 1 << 18
#: Searches followed up together.
SEARCHES = 1 << 13

_IS_LETTER = [65 <= c <= 90 or 97 <= c <= 122 or c >= 192 for c in range(256)]
_LETTERS = bytes((c + 32 if c <= 90 else c) if letter else 32 for c, letter in enumerate(_IS_LETTER))


def letter_runs(text: str | None) -> list[bytes]:
    """Runs of letters up to U+00FF in Latin-1, a byte each, with A to Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, respell: Callable[[int | None, bytes], bytes] | None = None,
                counted: int = COUNTED) -> DataFrame:
    """How often does each run of letters occur in all ``docs`` (doc_id, text)? Columns word and n.

    ``respell`` may change the words of a document before they are counted. Null texts have none.
    """
    def rows(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": [w.decode("latin-1") for w in counts], "n": list(counts.values())}, dtype=object)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for pdf in batches:
            for doc_id, text in zip(pdf["doc_id"].astype("Int64"), pdf["text"]):
                own = Counter(letter_runs(text))
                for word, n in own.items():
                    total[respell(None if doc_id is pd.NA else doc_id, word) if respell else word] += n
                if len(total) >= counted:
                    yield rows(total)
                    total = Counter()
        yield rows(total)

    return docs.select("doc_id", "text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def drop_letters(one_in: int) -> Callable[[int | None, bytes], bytes]:
    """Misspell one word in ``one_in``: a checksum of document and word says which, and which letter goes."""
    def respell(doc_id: int | None, word: bytes) -> bytes:
        utf8 = word if word.isascii() else word.decode("latin-1").encode()
        checksum = zlib.crc32(b"%s:%s" % (str(doc_id).encode(), utf8))
        at = checksum % len(word)
        return word[:at] + word[at + 1:] if checksum % one_in == 0 else word

    return respell


class WordIndex:
    """A full-text index of distinct words, each between delimiters, as ranks of suffixes.

    The suffixes of all words are sorted. Those that begin with a given text are an interval of
    ranks, and the symbols before them tell the interval of any text that is one symbol longer.
    """

    def __init__(self, words: list[str]):
        self.words = sorted(words)
        text = np.frombuffer("".join(f"\0{w}" for w in self.words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        self.letters, symbols = np.unique(text, return_inverse=True)
        # A delimiter's rank is that of the word after it. Then ranks by 1, 2, 4... symbols settle the rest.
        rank = np.where(symbols == 0, np.cumsum(symbols == 0) - 1, symbols + len(self.words))
        step, size = 1, len(text)
        while True:
            after = rank[(np.arange(size) + step) % size]
            distinct, rank = np.unique(np.where(symbols == 0, rank * (size + len(self.letters)), rank * (size + len(self.letters)) + after),
                                       return_inverse=True)
            if len(distinct) == size:
                break
            step *= 2
        before = np.empty(size, dtype=np.int64)
        before[rank] = np.roll(symbols, 1)
        self.before, self.size = before, size
        # The symbols before the suffixes, sorted with their places: the nth of them begins the suffix of rank n.
        self.places = np.sort(before * size + np.arange(size))

    def symbols(self, letters: np.ndarray) -> np.ndarray:
        """Numbers of letters; those that no word has get the number after the last."""
        at = np.searchsorted(self.letters, letters).clip(max=len(self.letters) - 1)
        return np.where(self.letters[at] == letters, at, len(self.letters))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the texts with one more symbol in front; empty ones if no word has them."""
        return np.searchsorted(self.places, symbol * self.size + low), np.searchsorted(self.places, symbol * self.size + high)

    def in_front(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All letters that stand before the suffixes of each interval: number of the interval, symbol.

        Equal intervals are looked at once. Others are disjoint, so all together take one look at the index.
        """
        distinct, which = np.unique(low * (self.size + 1) + high, return_inverse=True)
        low, width = distinct // (self.size + 1), distinct % (self.size + 1) - distinct // (self.size + 1)
        own = np.repeat(np.arange(len(low)), width)
        at = np.arange(len(own)) + np.repeat(low - (np.cumsum(width) - width), width)
        pairs = np.unique(own * len(self.letters) + self.before[at])
        pairs = pairs[pairs % len(self.letters) > 0]
        first, last = (np.searchsorted(pairs // len(self.letters), np.arange(len(low)), side=side) for side in ("left", "right"))
        count = (last - first)[which]
        state = np.repeat(np.arange(len(which)), count)
        return state, pairs[np.arange(len(state)) + np.repeat(first[which] - (np.cumsum(count) - count), count)] % len(self.letters)


def one_error_matches(index: WordIndex, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that end with the last ``exact`` letters of a query and differ from it by one error before.

    Returns numbers of queries and of words (in ``index.words``). Matching begins at the delimiter
    behind the words and goes forward through the query from its end. After the exact part, a
    letter may once be replaced, left out or put in.
    """
    length = np.array([len(q) for q in queries])
    width = length.max()
    letters = np.frombuffer("".join(q.rjust(width, "\0") for q in queries).encode("utf-32-le"), dtype=np.uint32).reshape(-1, width)
    pattern = index.symbols(letters)  # right-aligned: the letter that ``left`` others precede is at width - length + left
    query, left = np.arange(len(queries)), length.copy()
    low, high = np.zeros(len(queries), dtype=np.int64), np.full(len(queries), len(index.words))
    wrong, found = [], []
    while len(query):
        # Ways to make the error here. A letter put in at the place of an equal one is put in before it instead.
        loose = length[query] - left >= exact[query]
        free, rest, begin, end = query[loose], left[loose], low[loose], high[loose]
        state, symbol = index.in_front(begin, end)
        here = np.where(rest > 0, pattern[free, width - length[free] + rest - 1], 0)
        other = symbol != here[state]
        state, symbol = state[other], symbol[other]
        first, last = index.extend(symbol, begin[state], end[state])
        put_in = (free[state], rest[state], first, last)
        some = rest[state] > 0
        replaced = (free[state][some], rest[state][some] - 1, first[some], last[some])
        some = rest > 0
        left_out = (free[some], rest[some] - 1, begin[some], end[some])
        wrong.append([np.concatenate(x) for x in zip(put_in, replaced, left_out)])
        # The next letter as it is.
        more = left > 0
        query, left = query[more], left[more] - 1
        low, high = index.extend(pattern[query, width - length[query] + left], low[more], high[more])
        alive = high > low
        query, left, low, high = query[alive], left[alive], low[alive], high[alive]
    query, left, low, high = (np.concatenate(x) for x in zip(*wrong))
    while len(query):
        done = left == 0
        first, last = index.extend(np.zeros(done.sum(), dtype=np.int64), low[done], high[done])
        found.append((query[done][last > first], first[last > first]))
        query, left = query[~done], left[~done] - 1
        low, high = index.extend(pattern[query, width - length[query] + left], low[~done], high[~done])
        alive = high > low
        query, left, low, high = query[alive], left[alive], low[alive], high[alive]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 2


def _halves(words: DataFrame) -> DataFrame:
    """Every word under the halves it shares with near words: side, half, word, n, asks.

    Of two words that one error tells apart, one begins with the other's first half or ends with
    its second half. So a word asks under its own two halves, and waits under the beginnings and
    ends that are the halves of words up to one letter longer or shorter.
    """
    length = F.length("word")
    kept = lambda side, m: F.floor(m / 2) if side == "first" else m - F.floor(m / 2)
    cut = lambda side, k: F.substring("word", F.lit(1), k) if side == "first" else F.substring("word", length - k + 1, k)
    rows = [F.struct(F.lit(side).alias("side"), cut(side, F.col("k").cast("int")).alias("half"), (F.col("k") == kept(side, length)).alias("asks"))
            for side in ("first", "second")]
    out = None
    for side, row in zip(("first", "second"), rows):
        sizes = F.array_distinct(F.array(*(kept(side, length + d).cast("int") for d in (-1, 0, 1))))
        part = words.select("word", "n", F.explode(sizes).alias("k")).select("word", "n", row.alias("row")).select("row.*", "word", "n")
        out = part if out is None else out.unionByName(part)
    return out


def near_words(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """All pairs of ``words`` (word, n; distinct, two letters or more) that differ by one inserted,
    deleted or replaced letter: word, near, near_n. Each pair comes in both orders.

    Words that share a half meet in one shard, which indexes them in both directions of reading:
    searches match one half exactly from its end of the word, then go on through the other half
    with one error. Halves that very many words share are spread over several shards; their
    searches go to each.
    """
    rows = _halves(words)
    sizes = rows.groupBy("side", "half").agg(F.count("*").alias("size")).where(F.col("size") > shard_words // 2)
    blocks = F.coalesce(F.ceil(F.col("size") * 2 / shard_words), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    shards = max(1, -(-2 * 2 * words.count() // shard_words))
    spread = (rows.join(sizes, ["side", "half"], "left").withColumn("blocks", blocks)
              .withColumn("block", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))))
              .select("side", F.pmod(F.xxhash64("side", "half", "block"), F.lit(shards)).alias("shard"), "word", "n", "half", "asks",
                      (F.col("block") == own).alias("waits")))

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        turn = (lambda w: w[::-1]) if pdf["side"].iat[0] == "first" else (lambda w: w)
        waits = pdf[pdf["waits"]].drop_duplicates("word")
        asks = pdf[pdf["asks"]]
        found = [pd.DataFrame({"word": [], "near": [], "near_n": []})]
        if len(waits) and len(asks):
            index = WordIndex([turn(w) for w in waits["word"]])
            counts = dict(zip(waits["word"], waits["n"]))
            near = np.array([turn(w) for w in index.words], dtype=object)
            near_n = np.array([counts[w] for w in near])
            for low in range(0, len(asks), SEARCHES):
                some = asks.iloc[low:low + SEARCHES]
                query, word = one_error_matches(index, [turn(w) for w in some["word"]], some["half"].str.len().to_numpy())
                found.append(pd.DataFrame({"word": some["word"].to_numpy()[query], "near": near[word], "near_n": near_n[word]}))
        return pd.concat(found).astype({"word": object, "near": object})

    return (spread.groupBy("side", "shard").applyInPandas(search, "word string, near string, near_n long")
            .where("word != near").distinct())


def follow(forms: DataFrame) -> DataFrame:
    """Where does following ``forms`` (word, form) end for each word? Columns word and root.

    Each round doubles the distance followed, so chains of any length take few rounds. Forms must not go round in circles.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Which more common spelling does each word stand for?

    ``words`` has word and n (occurrences), each word once. A word's form is its commonest near word
    (see ``near_words``; ties: first in code-point order), if that is at least ``ratio`` times as
    common; its root is where following forms ends. Returns word, form, root, n, n_near and form_n;
    words without a form are their own root. Words of one letter have no near words here; a null word
    or an empty table gives no rows.
    """
    words = stored(words.where("word is not null").select("word", "n"), "vocabulary")
    near = near_words(words.where(F.length("word") > 1))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = F.coalesce(-F.col("best.less") >= ratio * F.col("n"), F.lit(False))
    judged = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")), "variants")
    roots = follow(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
