"""Surrogate keys: MD5 hex of the key parts joined by '-'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text hashed in place of a NULL key part, so that NULL and '' give different keys.
NULL_PART = "_dbt_utils_surrogate_key_null_"
PART_SEPARATOR = "-"


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case MD5 hex of the parts cast to text and joined by '-'.

    ``concat_ws`` would silently skip NULL parts, so each part is replaced by a
    fixed placeholder first. Ids that themselves contain '-' can collide
    (``a-b``,``c`` and ``a``,``b-c``); the formula keeps that property so keys stay
    comparable with keys already issued.
    """
    cols = [F.coalesce(F.col(p).cast("string") if isinstance(p, str) else p.cast("string"), F.lit(NULL_PART))
            for p in parts]
    return F.md5(F.concat_ws(PART_SEPARATOR, *cols))
