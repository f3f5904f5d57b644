"""Column expressions shared by the operators (all built-in Spark functions)."""

from earshot.functions.keys import surrogate_key
from earshot.functions.payload import (
    EVENT_TYPES,
    ISSUE_TYPES,
    event_fields,
    is_blank_line,
    is_single_json_value,
    strip_trailing_cr,
)
from earshot.functions.rates import completion_rate

__all__ = [
    "EVENT_TYPES",
    "ISSUE_TYPES",
    "completion_rate",
    "event_fields",
    "is_blank_line",
    "is_single_json_value",
    "strip_trailing_cr",
    "surrogate_key",
]
