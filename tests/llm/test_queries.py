"""Whole corpus jobs over a small made-up folder of tables, against brute-force versions."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from earshot.llm import queries
from tests.llm.test_phrases_codes_and_spelling import brute_force_codes, covered_words, lowered, one_apart, words_of


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    shared = "Twelve made up words stand here in a row for a test, été"
    texts = [f"{shared} harbour harbour {n}" for n in range(3)] + [None, "", "harbour harbuor harbours " * 40, "short item", shared.upper()]
    texts += ["lantern " * 30 + "lanterns " * 8 + "lantarn " * 4] * 20
    tables = {
        "documents": (list(enumerate(texts)), "doc_id long, text string"),
        "benchmark": ([(9, shared), (10, "Short, ITEM"), (11, None), (12, "not found anywhere")], "item_id long, text string"),
        "embeddings": ([(n, [((n * k) % 97 - 40) / 64 for k in range(1, 17)] if n % 9 else None, float(n % 3) if n % 4 else None) for n in range(60)],
                       "vec_id long, embedding array<float>, label double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path, {name: rows for name, (rows, _) in tables.items()}


def test_contaminated_documents(spark, folder):
    path, tables = folder
    expected = {}
    for doc_id, text in tables["documents"]:
        words = words_of(text)
        hit, items = covered_words(words, tables["benchmark"], 10, 0)
        expected[doc_id] = (len(words), hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), hit > 0)
    assert {r["doc_id"]: tuple(r)[1:] for r in queries.find_contamination(spark, path).collect()} == expected


def test_compressed_embeddings(spark, folder):
    path, tables = folder
    kept = [(n, [int(x * 4096) for x in v]) for n, v, _ in tables["embeddings"] if v]
    books, codes = brute_force_codes(kept)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    labels, errors = {n: label for n, _, label in tables["embeddings"]}, defaultdict(int)
    for n, (_, error) in codes.items():
        errors[labels[n]] += error
    expected = {n: ("".join(f"{c:02x}" for c in code), error, errors[labels[n]], digest) for n, (code, error) in codes.items()}
    assert {r["vec_id"]: tuple(r)[1:] for r in queries.compress_embeddings(spark, path).collect()} == expected


def test_spelling_groups(spark, folder):
    path, tables = folder
    counts = Counter()
    for doc_id, text in tables["documents"]:
        for run in map(lowered, re.findall("[A-Za-zÀ-ÿ]+", text or "")):
            checksum = zlib.crc32(f"{doc_id}:{run}".encode())
            at = checksum % len(run)
            counts[run if checksum % 97 else run[:at] + run[at + 1:]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, near = {}, {w: [v for v in counts if one_apart(v, w)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    root = lambda w: root(forms[w]) if forms[w] else w
    expected = {w: (forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}
    assert {r["word"]: tuple(r)[1:] for r in queries.group_spellings(spark, path).collect()} == expected
    assert any(forms.values())
