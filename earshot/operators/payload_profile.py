"""Which fields raw event payloads carry, and of which JSON types.

Payloads nest to any depth, which column expressions can't follow, so lines are read in
Python. Each batch of lines is reduced to one row per field and type before the shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.staging import JSON

JSON_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
COLUMNS = ["path", "json_type", "rows", "first", "last"]


def payload_fields(line: str) -> set[tuple[str, str]]:
    """(path, JSON type) of every field of a JSON object, nested objects included; none for other values."""
    found: set[tuple[str, str]] = set()
    top = json.loads(line, strict=False, parse_int=float)
    waiting = [("", top)] if isinstance(top, dict) else []
    while waiting:
        prefix, fields = waiting.pop()
        for key, value in fields.items():
            # Half of a surrogate pair can't be stored as text.
            path = prefix + key.encode("utf-8", "replace").decode("utf-8")
            found.add((path, JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                waiting.append((path + ".", value))
    return found


def _profile_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen: dict[tuple[str, str], tuple[int, int, int]] = {}
        for line, loaded in zip(batch["data"], batch["loaded"].tolist()):
            for field in payload_fields(line):
                rows, first, last = seen.get(field, (0, loaded, loaded))
                seen[field] = rows + 1, min(first, loaded), max(last, loaded)
        yield pd.DataFrame([(*field, *counts) for field, counts in seen.items()], columns=COLUMNS)


def payload_field_profile(classified: DataFrame) -> DataFrame:
    """Per field path and JSON type: the payloads that have it, and when they were first and last loaded."""
    lines = classified.where(F.col("line_kind") == JSON).select("data", F.unix_micros("source_file_loaded_at").alias("loaded"))
    parts = lines.mapInPandas(_profile_batches, "path string, json_type string, rows long, first long, last long")
    return parts.groupBy("path", "json_type").agg(
        F.sum("rows").alias("rows"), F.timestamp_micros(F.min("first")).alias("first_loaded_at"),
        F.timestamp_micros(F.max("last")).alias("last_loaded_at"))
