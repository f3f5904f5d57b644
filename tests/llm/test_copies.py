"""Near copies and connected components."""

import random

import numpy as np
import pandas as pd
import pytest

from earshot.llm import near_duplicates as module
from earshot.llm.components import components
from earshot.llm.near_duplicates import near_duplicates, shingle_counts, signatures, similar_texts, similarity


def test_components(spark):
    rng = random.Random(2)
    chain = [(n, n + 1) for n in range(100, 130)]
    star = [(n, 200) for n in range(201, 230)]
    rng.shuffle(chain)
    links = spark.createDataFrame([*chain, *star, (1, 1), (2, 3), (3, 2)], "a long, b long")
    roots = dict(map(tuple, components(links).collect()))
    assert roots == {**{n: 100 for n in range(100, 131)}, **{n: 200 for n in range(200, 230)}, 2: 2, 3: 2}
    assert components(links.where("a < 0")).collect() == []


def test_signatures_agree_as_often_as_texts_do():
    rng = random.Random(1)
    for changes in (3, 10, 30):
        words = [f"w{rng.randint(0, 60)}" for _ in range(500)] + ["again"] * 80
        other = list(words)
        for at in rng.sample(range(500), changes):
            other[at] = "changed"
        one, two = " ".join(words), " ".join(other)
        values = signatures(*shingle_counts(pd.Series([one, two])), 2)
        assert (values[0] == values[1]).mean() == pytest.approx(similarity(one, two), abs=0.13)


def test_classes(spark):
    rng = random.Random(4)
    prose = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    base, unrelated = prose(300), prose(300)
    near = [" ".join(base[:at] + ["new"] + base[at + 1:]) for at in range(20, 280, 20)]
    half = " ".join(base[:150] + prose(150))
    texts = [" ".join(base), *near, half, " ".join(unrelated), " ".join(unrelated), None, "", "one two", "One two"]
    rows = [(n + 10, t, "clash") for n, t in enumerate(texts)] + [(None, " ".join(base), "clash"), (None, "alone", None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, bands string"))
    classes = {r.doc_id: r.class_id for r in got.where("doc_id is not null").collect()}
    n = 10 + len(near)
    assert {classes[i] for i in range(10, n + 1)} == {10}
    assert [classes[i] for i in range(n + 1, n + 8)] == [n + 1, n + 2, n + 2, n + 4, n + 4, n + 6, n + 6]
    assert sorted(str(r.class_id) for r in got.where("doc_id is null").collect()) == ["10", "None"]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def variants(count: int) -> list[str]:
    """Versions of one text with 2 to 9 words changed; many are not near copies of each other."""
    rng = random.Random(9)
    base, texts = [f"w{rng.randint(0, 5000)}" for _ in range(300)], []
    for n in range(count):
        words = list(base)
        for at in rng.sample(range(300), rng.randint(2, 9)):
            words[at] = f"new{n}"
        texts.append(" ".join(words))
    return texts


def test_texts_are_compared_like_pairs():
    texts = [*variants(20), "a b c d e " * 30, "a b c d e " * 33, "a b c d e " * 50, "one two", "one two", "a"]
    expected = [[similarity(x, y) >= 0.8 for y in texts] for x in texts]
    assert np.array_equal(similar_texts(pd.Series(texts)), expected)


@pytest.mark.parametrize("part", [250, 40])
def test_families_whose_members_are_not_all_alike(spark, monkeypatch, part):
    monkeypatch.setattr(module, "PART", part, raising=False)
    texts = variants(300)
    close = similar_texts(pd.Series(texts))
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if root[a] != root[b] and close[a, b]:
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    assert 1 < len(set(root)) < len(texts)
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in got.collect()} == dict(enumerate(root))
