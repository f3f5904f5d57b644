"""Landing JSON-lines files: per-load times, terminators, blanks and dead letters."""

import os
import tempfile

from earshot.sources.landing import land_event_files
from earshot.sources.tables import TableStore


def test_each_load_lands_once_with_its_own_time(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    a, b = os.path.join(folder, "listening-a.jsonl"), os.path.join(folder, "listening b+1.jsonl")
    # Made-up event lines: a CR LF line, a blank line, a truncated object and an array.
    with open(a, "w", newline="") as fh:
        fh.write('{"user_id":"u1","x":1}\r\n\n{"user_id":"u2"}\n{"user_id":\n')
    with open(b, "w", newline="") as fh:
        fh.write('[1,2]\n \t \n')
    store = TableStore(spark, os.path.join(folder, "tables"))
    counts = land_event_files(spark, [a, b, a], store).collect()
    assert sorted((r["source_file_name"], r["rows"]) for r in counts) == [
        ("listening b+1.jsonl", 1), ("listening-a.jsonl", 2), ("listening-a.jsonl", 2)]
    landed = store.load("raw_event_files").collect()
    assert sorted(r["data"] for r in landed) == sorted(['{"user_id":"u1","x":1}', '{"user_id":"u2"}'] * 2 + ["[1,2]"])
    times = sorted({(r["source_file_name"], r["source_file_loaded_at"]) for r in landed}, key=lambda x: x[1])
    assert [n for n, _ in times] == ["listening-a.jsonl", "listening b+1.jsonl", "listening-a.jsonl"]
    dead = store.load("dead_letters").collect()
    assert [r["data"] for r in dead] == ['{"user_id":', '{"user_id":']
