"""Removal of repeated bytes and passages against brute-force versions."""

import random
from collections import Counter

import pytest

from earshot.llm.repeated_bytes import GROUP, _parts, remove_repeated_bytes
from earshot.llm.repeated_words import remove_repeated_words
from earshot.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, spans string, text_key int"


@pytest.mark.parametrize("letters", [1, 2, 3, 9])
def test_suffixes_are_sorted(letters):
    rng = random.Random(letters)
    for size in range(40):
        text = [rng.randint(1, letters) for _ in range(size)] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda at: text[at:])
    assert suffix_array([]) == []


def made_up_texts():
    """Texts that share passages, whole copies, long runs, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(70), prose(130), "na " * 300]
    texts = []
    for n in range(40):
        parts = [prose(rng.randint(0, 90))]
        for _ in range(rng.randint(0, 2)):
            parts += [rng.choice(passages)[rng.randint(0, 9):], prose(rng.randint(0, 30))]
        texts.append(" ".join(parts))
    return [*texts, texts[3], texts[3], None, "", "short", "x" * 1500]


def removed_bytes(texts, width):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + width] for t in texts for i in range(len(t) - width + 1))
    out = []
    for t in texts:
        covered = bytearray(len(t))
        for i in range(len(t) - width + 1):
            if seen[t[i:i + width]] > 1:
                covered[i:i + width] = b"\1" * width
        out.append(bytes(b for b, gone in zip(t, covered) if not gone))
    return out


def test_short_texts_are_scanned_in_small_groups():
    texts = [b"x" * 2000] * 400 + [b"y" * 700_000]
    groups = list(_parts(texts, 400))
    assert sum(len(part) for group in groups for _, _, part in group) == 400 * 2000 + 700_000 + 399
    assert all(len(group) == 1 or sum(len(part) for _, _, part in group[:-1]) < GROUP for group in groups)


def test_repeated_bytes_match_brute_force(spark):
    texts = made_up_texts()
    rows = [(n if n % 9 else None, t, "clash", 1) for n, t in enumerate(texts)]
    got = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = removed_bytes(texts, 400)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, bytes(r.kept)) for r in got), key=key) == sorted(((r[0], k) for r, k in zip(rows, expected)), key=key)


def kept_words(rows, width):
    rows = [(last if d is None else d, (t or "").split()) for d, t in rows for last in [1 << 60]]
    first = {}
    for d, words in sorted(rows):
        for i in range(len(words) - width + 1):
            first.setdefault(tuple(words[i:i + width]), d)
    out = []
    for d, words in rows:
        gone = set()
        for i in range(len(words) - width + 1):
            if first[tuple(words[i:i + width])] < d:
                gone.update(range(i, i + width))
        out.append(" ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def test_repeated_words_match_brute_force(spark):
    texts = made_up_texts()
    rows = [(n // 2 if n % 9 else None, t, "clash", 1) for n, t in enumerate(texts)]
    got = remove_repeated_words(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = kept_words([r[:2] for r in rows], 50)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.kept) for r in got), key=key) == sorted(((r[0], k) for r, k in zip(rows, expected)), key=key)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_no_documents(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA)).collect() == []
