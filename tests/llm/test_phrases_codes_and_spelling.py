"""Phrase search, vector codes and spelling variants against brute-force versions."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from earshot.llm import phrase_index
from earshot.llm.phrase_index import contaminated_words, find_phrases, index_words
from earshot.llm.spelling import count_words, drop_letters, group_variants, near_words
from earshot.llm.vector_codes import compress_vectors


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def made_up_texts(rng):
    """Few words, so that phrases recur; some in capitals, with marks or letters of other scripts."""
    word = lambda: rng.choice(["a", "be", "See", "été", "x1", "数", "na"])
    prose = lambda n: "".join(word() + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    items = [prose(n) for n in (3, 12, 1, 25, 10, 0)] + [None, "na na", "数"]
    texts = [prose(rng.randint(0, 60)) + rng.choice(items[:5]) + prose(rng.randint(0, 20)) for _ in range(60)]
    return [*texts, texts[0], None, "", items[3].upper(), "na " * 400], [*items, items[1]]


def covered_words(words, items, width, slop):
    hit, found = set(), set()
    for item_id, text in items:
        own = words_of(text)
        size = min(width, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            for start in range(-slop, len(words) + slop):
                places = [range(max(0, start + i - slop), start + i + slop + 1) for i in range(size)]
                if all(any(p < len(words) and words[p] == w for p in near) for w, near in zip(own[at:at + size], places)):
                    hit.update(range(max(0, start), min(start + size, len(words))))
                    found.add(item_id)
    return len(hit), sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("width, slop, segment", [(10, 0, 1 << 19), (4, 0, 100), (4, 1, 1 << 19)])
def test_contamination_matches_brute_force(spark, width, slop, segment):
    texts, items = made_up_texts(random.Random(3))
    items = [(n if n != 4 else None, text) for n, text in enumerate(items)]
    rows = [(n if n % 7 else None, text, "clash") for n, text in enumerate(texts)]
    got = contaminated_words(spark.createDataFrame(rows, "doc_id long, text string, n_hit string"),
                             spark.createDataFrame(items, "item_id long, text string"), width, slop, segment).collect()
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    expected = [(doc_id, len(words_of(text)), *covered_words(words_of(text), items, width, slop)) for doc_id, text, _ in rows]
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)


def test_phrases_are_found_in_blocks_of_items(spark, monkeypatch):
    texts, items = made_up_texts(random.Random(4))
    docs = index_words(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    whole = sorted(find_phrases(docs, items).collect())
    monkeypatch.setattr(phrase_index, "BLOCK_WORDS", 10)
    assert whole and sorted(find_phrases(docs, items).collect()) == whole
    with pytest.raises(ValueError):
        find_phrases(docs, items, 60, 3)


def brute_force_codes(rows):
    """rows: (vec_id, whole-number components), in any order."""
    width = len(rows[0][1]) // 8
    cut = lambda v, p: v[p * width:(p + 1) * width]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(v, p) for _, v in sorted(rows)[:16]] for p in range(8)]
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (far(part, book[e]), e))
    for _ in range(6):
        for p, book in enumerate(books):
            own = defaultdict(list)
            for _, v in rows:
                own[nearest(cut(v, p), book)].append(cut(v, p))
            for e, parts in own.items():
                book[e] = [sum(x) // len(parts) for x in zip(*parts)]
    codes = {n: [nearest(cut(v, p), books[p]) for p in range(8)] for n, v in rows}
    return books, {n: (codes[n], sum(far(cut(v, p), books[p][codes[n][p]]) for p in range(8))) for n, v in rows}


@pytest.mark.parametrize("size", [3, 150])
def test_codes_match_brute_force(spark, size):
    rng = random.Random(size)
    vectors = [[rng.choice([rng.randint(-9000, 9000), 5, -5, 0]) / 4096 for _ in range(24)] for _ in range(size)]
    vectors += [vectors[0]] * 40
    odd = [None, [], [None] * 24, [float("nan")] * 24, [float("inf")] * 24, [1.0] * 8]
    rows = [(n, v, "clash") for n, v in enumerate(vectors + odd)]
    rng.shuffle(rows)
    coded, books = compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string"))
    expected_books, expected = brute_force_codes([(n, [int(x * 4096) for x in v]) for n, v in enumerate(vectors)])
    assert books.tolist() == expected_books
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()} == expected


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("shard_words", [1 << 16, 40])
def test_near_words_match_brute_force(spark, shard_words):
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.randint(2, 7))) for _ in range(400)} | {"pre" + "".join(rng.choices("xyz", k=3)) for _ in range(20)}
    counts = {w: rng.randint(1, 40) for w in sorted(words)}
    got = near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), shard_words).collect()
    assert sorted(map(tuple, got)) == sorted((a, b, counts[b]) for a in words for b in words if one_apart(a, b))


def test_words_are_counted_and_misspelt(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choice(["Straße", "ÉTÉ", "łódź", "a×b", "don't", "Plain", "x" * rng.randint(1, 60)]) for _ in range(50)) for _ in range(30)] + [None, ""]
    expected = Counter()
    for n, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = lowered(run)
            checksum = zlib.crc32(f"{n}:{run}".encode())
            at = checksum % len(run)
            expected[run[:at] + run[at + 1:] if checksum % 5 == 0 else run] += 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["word"]: r["n"] for r in count_words(docs, drop_letters(5), 20).collect()} == expected


def test_variants_follow_to_their_root(spark):
    counts = {"color": 100, "colour": 40, "colours": 9, "colurs": 2, "dolor": 50, "other": 7, "othar": 4, "kolor": 200}
    words = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")
    got = {r["word"]: tuple(r)[1:] for r in group_variants(words).collect()}
    assert got == {
        "color": ("kolor", "kolor", 100, 3, 200), "colour": ("color", "kolor", 40, 2, 100), "colours": ("colour", "kolor", 9, 2, 40),
        "colurs": ("colours", "kolor", 2, 1, 9), "dolor": ("kolor", "kolor", 50, 2, 200), "other": (None, "other", 7, 1, None),
        "othar": (None, "othar", 4, 1, None), "kolor": (None, "kolor", 200, 2, None)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert contaminated_words(docs, spark.createDataFrame([], "item_id long, text string")).collect() == []
    assert compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))[0].collect() == []
    assert group_variants(count_words(docs)).collect() == []
