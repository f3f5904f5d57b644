"""Credentials, toxicity and vector searches. All credentials here are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from earshot.llm.cover_tree import top_inner_products
from earshot.llm.credentials import KINDS, find_spans, redacted
from earshot.llm.projections import nearest_by_cosine
from earshot.llm.toxicity import fit_toxicity

KEY, HEX = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2


def kinds(text):
    return [(KINDS[kind], text[start:end]) for start, kind, end in find_spans(text)]


def test_strong_credentials_always_count():
    assert kinds(f"Password: 'abc-123' {KEY} and {HEX}.") == [("assign", "Password: 'abc-123"), ("access", KEY), ("hex", HEX)]
    assert kinds("token = abc, AKIAQ7, deadbeef, user@example.com") == []
    assert kinds("ſecret=abcdefg") == []  # a long s is no s
    assert find_spans(None) == find_spans("") == []
    assert redacted(f"a {KEY} b") == "a [secret] b" and redacted(None) is None


def test_weak_candidates_need_their_counterparts():
    user, mixed, address = "login: anna.b", "Zx9Zx9Zx9Zx9Zx9Zx9Zx9", "https://db.example.com/x"
    for alone in (user, mixed, address, f"{mixed} {address}"):
        assert kinds(alone) == []
    assert kinds(f"{user} {mixed} {address}") == [("identifier", user), ("secret", mixed), ("endpoint", address)]
    assert kinds(f"{user} {'far ' * 80} {mixed}") == []


def test_toxicity_learns_disguised_insults(spark):
    rng = random.Random(8)
    syllables = ["ta", "re", "no", "li", "mo", "ke", "su", "va"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    insults = ["blorgface", "grumpwit"]

    def text(toxic):
        words = [word() for _ in range(60)]
        for at in rng.sample(range(60), 3) if toxic else []:
            words[at] = rng.choice(insults)
        return " ".join(words)

    rows = [(text(n % 5 == 0), int(n % 5 == 0), "x") for n in range(400)] + [(None, 0, "x"), ("", None, "x")]
    labelled = spark.createDataFrame(rows, "text string, toxic int, word string")
    model = fit_toxicity(labelled)
    tests = [text(True), text(False), f"{text(False)} b.l.o.r.g.f.a.c.e g r u m p w i t", "", None]
    scores = [r[0] for r in spark.createDataFrame([(t,) for t in tests], "text string").select(model.score(F.col("text"))).collect()]
    assert scores[0] > 0.5 and scores[2] > 0.5
    assert max(scores[1], scores[3], scores[4]) < 0.5
    for few in (labelled.limit(0), labelled.where("toxic = 0")):
        assert 0 <= fit_toxicity(few).scores(labelled.limit(1).toPandas()["text"])[0] <= 1


def made_up_vectors(spark, count, width):
    rng = np.random.default_rng(9)
    centers = rng.normal(size=(12, width))
    points = (centers[rng.integers(0, 12, count)] + 0.4 * rng.normal(size=(count, width))).astype(np.float32).tolist()
    points[5] = points[6]
    odd = [(count, None), (count + 1, [1.0, None]), (count + 2, [float("nan")] * width), (count + 3, [0.0] * width), (None, points[0])]
    return points, spark.createDataFrame([*enumerate(points), *odd], "vec_id long, embedding array<float>").withColumn("rank", F.lit("x"))


def test_inner_products_match_brute_force(spark):
    points, vectors = made_up_vectors(spark, 1500, 16)
    whole = np.floor(np.array(points, dtype=np.float64) * 1024).astype(np.int64)
    whole = np.vstack([whole, np.zeros((1, 16), dtype=np.int64)])
    ids = np.array([*range(1500), 1503])
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_inner_products(vectors, F.col("vec_id") % 50 == 0, 10).collect()}
    assert len(got) == 300
    for query in range(0, 1500, 50):
        scores = whole @ whole[query]
        order = [n for n in np.lexsort((ids, -scores)) if n != query][:10]
        assert [got[query, rank + 1] for rank in range(10)] == [(ids[n], scores[n]) for n in order]


def test_nearest_vectors_are_mostly_found(spark):
    points, vectors = made_up_vectors(spark, 3000, 32)
    unit = np.array(points, dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    rows = nearest_by_cosine(vectors, F.col("vec_id") % 20 == 0, 5).collect()
    assert len(rows) == 750
    hits = 0
    for r in rows:
        scores = unit @ unit[r.query_id]
        assert abs(scores[r.vec_id] - r.score) < 1e-12
        hits += r.vec_id in [n for n in np.argsort(-scores)[:6] if n != r.query_id]
    assert hits >= 0.9 * len(rows)


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0])], "vec_id long, embedding array<double>")
    for search in (top_inner_products, nearest_by_cosine):
        assert [(r.query_id, r.vec_id) for r in search(vectors, F.col("vec_id") == 0, 5).collect()] == [(0, 1)]
        assert search(vectors.limit(0), F.col("vec_id") == 0, 5).collect() == []
