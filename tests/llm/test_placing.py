"""Packing, mixing and sharding."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from earshot.llm.mixing import mix_sources
from earshot.llm.packing import pack_documents, plan_packing
from earshot.llm.sharding import shard_by_size


def test_packing_is_gapless_and_tight():
    rng = random.Random(3)
    counts = Counter(min(1024, max(1, int(rng.lognormvariate(5.8, 1.2)))) for _ in range(20_000))
    packing = plan_packing(counts, 1024)
    used = defaultdict(list)
    for length, runs in packing.runs.items():
        assert sum(count for _, _, count in runs) == counts[length]
        for first, offset, count in runs:
            for sequence in range(first, first + count):
                used[sequence].append((offset, length))
    assert len(used) == packing.sequences <= 1.01 * sum(n * c for n, c in counts.items()) / 1024 + 1
    for parts in used.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert ends[-1] <= 1024 and [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]


def test_pieces_hold_the_tokens(spark):
    texts = ["Some words, and  more!\n" * n for n in (1, 300, 900)] + [None, "", "end <|endoftext|> again", "Éあ" * 700]
    docs = spark.createDataFrame([(n if n else None, t, "clash") for n, t in enumerate(texts)] * 2, "doc_id long, text string, piece string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(docs).collect()
    for number, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == (number or None))
        assert pieces[::2] == pieces[1::2]
        assert sum(length for _, _, length, _ in pieces[::2]) == len(ids)
        assert all(crc == zlib.crc32(ids[start:start + length].tobytes()) for _, start, length, crc in pieces)
    assert pack_documents(docs.limit(0)).collect() == []


def expected_targets(sizes):
    """Share by weight, cap at three times the size, and share the excess again until none is above."""
    weights = {s: (5, 2, 1)[n % 3] for n, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, capped = {}, set()
    while True:
        free = [s for s in sizes if s not in capped]
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        targets = {s: 3 * sizes[s] if s in capped else rest * weights[s] / sum(weights[x] for x in free) for s in sizes}
        over = {s for s in free if targets[s] > 3 * sizes[s]}
        if not over:
            return targets
        capped |= over


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    rows = [(n, " ".join("w" * rng.randint(0, 9)), rng.choice(["a", "b", "b", "b", "é", None, "tiny"] if n % 40 else ["tiny2"]), "x")
            for n in range(4000)]
    docs = spark.createDataFrame([*rows, (None, None, None, "x"), rows[0]], "doc_id long, text string, source string, size string")
    quality = spark.createDataFrame([(1, 2.0), (1, None), (2, -1.0), (None, 3.0)], "doc_id long, weight double")
    got, again = mix_sources(docs, quality).collect(), mix_sources(docs.repartition(5), quality).collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == docs.count()
    words = lambda t: len((t or "").split())
    sizes = Counter()
    for _, text, source, _ in [*rows, rows[0]]:
        sizes[source] += words(text)
    wanted = expected_targets(sizes)
    taken, target = Counter(), {}
    for r in got:
        assert r.taken <= 3 * r.size
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    for source, size in sizes.items():
        assert target[size] == pytest.approx(wanted[source])
        assert taken[size] == pytest.approx(wanted[source], abs=5)
    assert mix_sources(docs.limit(0), quality).collect() == []


def test_short_documents_fill_the_room_that_a_long_one_leaves(spark):
    # "a" gives its 1000 words once and has room for 428 more; the long document needs 450.
    rows = [(0, "w " * 900, "a"), *((n, "w " * 10, "a") for n in range(1, 11)), *((n, "w " * 10, "b") for n in range(11, 111))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    quality = spark.createDataFrame([(0, 1000.0)], "doc_id long, weight double")
    copies = {r.doc_id: r.copies for r in mix_sources(docs, quality).collect()}
    assert [copies[n] for n in range(11)] == [1] + [2] * 10
    assert sum(copies[n] for n in range(11, 111)) == 57


def test_shards_are_contiguous_and_even(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50) or None, rng.randint(0, 100), "x") for _ in range(3000)]
    items = spark.createDataFrame(rows, "key long, size long, part string").drop("part")
    got = shard_by_size(items, ["key", "size"], 7).collect()
    assert sorted((r.key or 0, r.size) for r in got) == sorted((k or 0, s) for k, s, _ in rows)
    order = sorted(got, key=lambda r: (r.shard, r.slot))
    assert [(r.key or 0, r.size) for r in order] == sorted((r.key or 0, r.size) for r in got)
    for shard in range(7):
        own = [r for r in order if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert sum(r.size for r in own) == pytest.approx(sum(s for _, s, _ in rows) / 7, abs=101)
    assert shard_by_size(items.limit(0), ["key"], 7).collect() == []
