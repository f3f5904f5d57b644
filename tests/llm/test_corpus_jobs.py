"""Each stage of the corpus pipeline, and whole corpus jobs against brute-force versions, over made-up documents."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from earshot.llm import queries

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
# Made-up prose and credentials.
FILLER = ["river", "stone", "lamp", "garden", "window", "paper", "cloud", "bridge", "market", "winter", "été", "train", "letter"]
prose = lambda seed, n: " ".join(FILLER[zlib.crc32(f"{seed}.{i}".encode()) % 13] + str(zlib.crc32(f"{i}.{seed}".encode()) % 50) for i in range(n))
SECRETS = ['Password = "hunter2hunter2" and passwd:short api-key api_key: abc/def=1', "AKIA" + "B7" * 12 + " token=AKIA" + "Q" * 20,
           "0123456789abcdef" * 2 + " secret : " + "ab12" * 8 + "; TOKEN:x", "token='zzzzzz' " * 3]
TEXTS = ([None, "", " \t\n", "one"] + [prose(n, 60 + n) for n in range(25)] + [prose(3, 63)] * 4 + SECRETS
         + [prose(100, 70) + f" {n} " + prose(200 + n, 40) for n in range(3)] + [prose(300, 30000)] + ["na " * 900, "na " * 500])


def as_rows(texts):
    return [(n, t, "en", ("a", "b", None)[n % 3], None if t is None else len(t)) for n, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    vectors = [(n, [((n * k) % 23 - 11) / 7 for k in range(1, 9)] if n % 11 else None) for n in range(1, 260)]
    spark.createDataFrame(as_rows(TEXTS), COLUMNS).repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(n, n % 2, 0) for n in range(0, 40, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


def results(df):
    return {row[0]: tuple(row)[1:] for row in df.collect()}


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_secrets(spark, folder):
    assign = re.compile(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    kinds = {"assign": lambda t: [m.span() for m in assign.finditer(t) if len(m[2]) >= 6],
             "access": lambda t: [m.span() for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20],
             "hex": lambda t: [m.span() for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24]}
    found = results(queries.find_secrets(spark, folder))
    for n, text in enumerate(TEXTS):
        spans = [(start, at, kind, end) for at, (kind, find) in enumerate(kinds.items()) for start, end in find(text or "")]
        counts = Counter(kind for _, _, kind, _ in spans)
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        assert found[n][:4] == (*(counts[kind] for kind in kinds), sha256(joined)), text
        assert set(filter(None, joined.split(","))) <= set(found[n][4].split(","))


def test_repeated_bytes(spark, folder):
    texts, starts = [(t or "").encode() for t in TEXTS], Counter()
    for text in texts:
        starts.update(text[i:i + 400] for i in range(len(text) - 399))
    expected = {}
    for n, text in enumerate(texts):
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if starts[text[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        expected[n] = (len(text), sum(gone), len(re.findall(b"\1+", gone)), sha256(bytes(b for b, g in zip(text, gone) if not g)))
    assert results(queries.drop_repeated_bytes(spark, folder)) == expected
    assert sum(removed > 0 for _, removed, _, _ in expected.values()) >= 10


def test_repeated_words(spark, folder):
    words, first = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS], {}
    for n, text in enumerate(words):
        for i in range(len(text) - 49):
            first.setdefault(tuple(text[i:i + 50]), n)
    expected = {}
    for n, text in enumerate(words):
        gone = {j for i in range(len(text) - 49) if first[tuple(text[i:i + 50])] < n for j in range(i, i + 50)}
        expected[n] = (len(text), len(gone), sha256(" ".join(w for i, w in enumerate(text) if i not in gone)))
    assert results(queries.drop_repeated_words(spark, folder)) == expected


def test_shards(spark, folder):
    slots, found = defaultdict(list), results(queries.shard_documents(spark, folder))
    for n, text in enumerate(TEXTS):
        size, checksum, law, shard, slot, grown = found[n]
        data = (text or "").encode()
        assert (size, checksum, law, grown) == (len(data) + 16, zlib.crc32(data), "bytes", None) and 0 <= shard < 40
        slots[shard].append(slot)
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())


def test_largest_inner_products(spark, folder):
    vectors = {r[0]: [math.floor(x * 1024) for x in r[1]] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r[1]}
    expected = set()
    for query in (q for q in vectors if q % 100 == 0):
        scores = sorted((-sum(map(int.__mul__, vectors[query], v)), n) for n, v in vectors.items() if n != query)[:10]
        expected |= {(query, rank, n, -score) for rank, (score, n) in enumerate(scores, 1)}
    assert {tuple(r) for r in queries.most_similar_vectors(spark, folder).collect()} == expected


def test_held_out_documents(spark, folder):
    found = results(queries.score_toxicity(spark, folder))
    assert {n: held_out for n, (held_out, _, _) in found.items()} == {n: zlib.crc32(str(n).encode()) % 5 == 0 for n in range(len(TEXTS))}
    assert all(0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in found.values())


# Names that the stages use themselves.
CLASHING = ("text_key", "row", "copies", "found", "weight", "class_id", "first", "size", "score", "places")


@pytest.mark.parametrize("name,stage", pipeline.STAGES)
def test_stages_take_odd_tables(spark, folder, name, stage):
    """Nulls in every column, repeated rows, no rows, and extra columns with clashing names."""
    odd = as_rows(TEXTS[:12]) + as_rows(TEXTS[:6]) + [(None, None, None, None, None), (None, prose(7, 80), None, None, None), (70, SECRETS[0], None, "a", 1)]
    docs = spark.createDataFrame(odd, COLUMNS)
    wide = docs.select("*", *(F.lit("x").alias(c) for c in CLASHING))
    for table in docs, docs.limit(0), wide:
        result = stage(spark, table, folder)
        rows = result.collect()
        assert bool(rows) == (table.count() > 0)
        if name != "packing":
            assert result.columns == table.columns
            assert name == "secrets" or {tuple(r) for r in rows} <= {tuple(r) for r in table.collect()}


def test_one_of_each_group_of_copies_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r["doc_id"] for r in pipeline.drop_near_copies(spark, docs, folder).collect()}
    copies = {n for n, text in enumerate(TEXTS) if text == TEXTS[7]}
    assert kept & copies == {7} and set(range(4, 29)) <= kept


def test_secrets_are_hidden(spark, folder):
    docs = spark.createDataFrame(as_rows(SECRETS + [None, "plain text"]), COLUMNS)
    hidden = {r["doc_id"]: r for r in pipeline.hide_secrets(spark, docs, folder).collect()}
    assert "hunter2hunter2" not in hidden[0]["text"] and "AKIAB7B7" not in hidden[1]["text"]
    assert hidden[4]["text"] is None and hidden[5]["text"] == "plain text"
    assert all(r["text"] is None or r["n_chars"] == len(r["text"]) for r in hidden.values())
