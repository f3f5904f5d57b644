"""Finding credentials in texts, weak ones only beside their counterparts."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: In lower case; a text without any of them has no assignment.
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")

# Parts that say little alone: account names, long mixed strings, and addresses of services.
WEAK_IDENTIFIER = re.compile(
    r"""\b(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}|\bA(?:SIA|IDA|ROA)[A-Z0-9]{12,}""",
    re.A | re.I)
WEAK_SECRET = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}={0,2}(?![A-Za-z0-9+/_=-])")
ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+|\b\d{1,3}(?:\.\d{1,3}){3}:\d{2,5}\b""", re.A | re.I)

KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
BASE_KINDS = KINDS[:3]
#: Parts belong together if at most so many characters lie between them.
SCOPE = 200

Span = tuple[int, int, int]  # start, place in KINDS, end


def _base_spans(text: str) -> list[Span]:
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(spans)


class _Spans:
    """Sorted spans that answer whether one of them is near another span."""

    def __init__(self, spans: Iterable[Span]):
        ordered = sorted(spans)
        self.starts = [start for start, _, _ in ordered]
        self.furthest = list(accumulate((end for _, _, end in ordered), max))

    def near(self, span: Span, gap: int = SCOPE) -> bool:
        """Is there one with at most ``gap`` characters in between?"""
        last = bisect_right(self.starts, span[2] + gap)
        return last > 0 and self.furthest[last - 1] >= span[0] - gap

    def overlap(self, span: Span) -> bool:
        return self.near(span, -1)


def find_spans(text: str | None) -> list[Span]:
    """All credentials of a text in order.

    Assignments, access identifiers and long hexadecimal strings always count. Weaker
    candidates count only where complementary parts share a scope: an account name needs a
    secret, a mixed string needs an identifier, an address needs both.
    """
    text = text or ""
    base = _base_spans(text)
    taken = _Spans(base)
    identifiers = [s for s in _matches(WEAK_IDENTIFIER, 3, text) if not taken.overlap(s)]
    id_parts = _Spans(identifiers + [s for s in base if s[1] == 1])
    if not id_parts.starts:
        return base
    endpoints = [s for s in _matches(ENDPOINT, 5, text) if not taken.overlap(s)]
    taken = _Spans(base + identifiers + endpoints)
    secrets = [s for s in _matches(WEAK_SECRET, 4, text) if id_parts.near(s) and not taken.overlap(s)]
    secret_parts = _Spans(secrets + [s for s in base if s[1] != 1])
    return sorted(base + secrets + [s for s in identifiers if secret_parts.near(s)]
                  + [s for s in endpoints if id_parts.near(s) and secret_parts.near(s)])


def _matches(pattern: re.Pattern, kind: int, text: str) -> list[Span]:
    return [(m.start(), kind, m.end()) for m in pattern.finditer(text)]


def redacted(text: str | None) -> str | None:
    """The text with each credential replaced by ``[secret]``."""
    spans = find_spans(text)
    if not spans:
        return text
    kept, at = [], 0
    for start, _, end in spans:
        if start >= at:
            kept += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end) in order; places count characters, the end is exclusive.

    Scopes never leave a text, so the parts are joined where the text is, without a shuffle.
    A null or empty text has no spans.
    """
    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(t)])

    return spans(text)


def redact_secrets(text: Column) -> Column:
    """The text with its credentials replaced; null stays null."""
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(redacted)

    return redact(text)
