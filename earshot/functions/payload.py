"""Reading and judging one raw event line.

A landed line is sorted in three steps:

* blank: only whitespace, never landed;
* dead letter: not exactly one JSON value (RFC 8259) with optional surrounding
  whitespace, such as truncated or single-quoted objects;
* event fields: five top-level keys read case-sensitively; the last of a
  repeated key wins; a JSON string gives its content, any other value its JSON
  text, absence or JSON null gives NULL. Lines that are JSON but not objects
  (arrays, bare null) simply have no fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The event types a listening client may send.
EVENT_TYPES = ("play", "pause", "seek", "complete")

# Quarantine reasons, in the order they are tested; the first that applies wins.
ISSUE_TYPES = (
    "missing_event_type",
    "invalid_event_type",
    "missing_timestamp",
    "malformed_timestamp",
    "missing_user_id",
    "missing_episode_id",
    "other_issue",
)

# A timestamp must begin with an ISO-8601 date and time: dddd-dd-ddTdd:dd:dd.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"

# A duration is an optional minus sign and decimal digits (and must fit 32 bits).
INTEGER_TEXT = r"^-?[0-9]+\z"

WHITE_SPACE = " \t\r\n"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

PAYLOAD_FIELDS = ("user_id", "episode_id", "timestamp", "event_type", "duration")

PAYLOAD_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in PAYLOAD_FIELDS])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank_line(data: Column | str) -> Column:
    """True when the line has no non-whitespace character (empty, spaces, tabs)."""
    return ~_col(data).rlike(r"\S")


def is_single_json_value(data: Column | str) -> Column:
    """True when the text is exactly one JSON value with optional whitespace around it.

    Spark's JSON readers stop after the first complete value and ignore what
    follows, so the line is parsed wrapped twice: as the only element of an
    array, ``[line]``, and as the value of an object, ``{"k":line}``. Trailing
    text after a value breaks the array form unless it starts with ``]`` or
    adds elements (the size check), and a ``]`` breaks the object form, so a
    line passes both exactly when it is one value. The object form only runs
    for lines that contain ``]``. Repeated keys are allowed by the session
    setting ``spark.sql.variant.allowDuplicateKeys``.
    """
    d = _col(data)
    as_array = F.try_parse_json(F.concat(F.lit("["), d, F.lit("]")))
    one_element = F.coalesce(F.array_size(as_array.cast("array<variant>")) == 1, F.lit(False))
    as_object = F.try_parse_json(F.concat(F.lit('{"k":'), d, F.lit("}")))
    return F.when(~one_element, F.lit(False)) \
        .when(~d.contains("]"), F.lit(True)) \
        .otherwise(as_object.isNotNull())


def nothing_after_value(data: Column | str) -> Column:
    """For text that starts with a valid JSON object: True when nothing but
    whitespace follows it.

    That is certain when the only closing brace ends the text. Other texts take the same two wrappings as ``is_single_json_value``, counted by Spark's
    token-streaming JSON functions, which skip over values without building
    them and so cost a fraction of a full parse.
    """
    d = _col(data)
    one_element = F.coalesce(F.json_array_length(F.concat(F.lit("["), d, F.lit("]"))) == 1, F.lit(False))
    as_object = F.json_object_keys(F.concat(F.lit('{"k":'), d, F.lit("}")))
    return F.when(F.instr(d, "}") == F.length(F.rtrim(d, F.lit(WHITE_SPACE))), F.lit(True)) \
        .when(~one_element, F.lit(False)) \
        .when(~d.contains("]"), F.lit(True)) \
        .otherwise(as_object.isNotNull())


# Strict RFC 8259 reading for the field parse: no single quotes, no NaN, no
# raw control characters; anything else is reported in CORRUPT.
CORRUPT = "_corrupt_record"
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}


def event_fields_checked(data: Column | str) -> Column:
    """The payload fields as text plus ``_corrupt_record``, which is NULL
    exactly when the text starts with a well-formed JSON object."""
    schema = T.StructType([*PAYLOAD_SCHEMA.fields, T.StructField(CORRUPT, T.StringType())])
    return F.from_json(_col(data), schema, STRICT_JSON_OPTIONS)


def event_fields(data: Column | str) -> Column:
    """Struct of the five payload fields as text (see the module docstring)."""
    return F.from_json(_col(data), PAYLOAD_SCHEMA)


def device_os(data: Column | str) -> Column:
    """The field ``os`` of the top-level object ``device``, read like the event fields.

    NULL when ``device`` is absent or not an object. A string that holds JSON text is no
    object, which only the typed parse can tell; the text parse keeps a repeated key's last value.
    """
    is_object = F.from_json(_col(data), "device struct<os string>")["device"].isNotNull()
    device = F.from_json(_col(data), "device string")["device"]
    return F.when(is_object, F.from_json(device, "os string")["os"])


def seek_target(data: Column | str) -> Column:
    """The field ``seek_to`` in seconds, read like the event fields; NULL unless it is a 32-bit integer in digits."""
    target = F.from_json(_col(data), "seek_to string")["seek_to"]
    return F.when(target.rlike(r"^[0-9]+\z"), target.try_cast("int"))


def respelt_event_type(event_type: Column) -> Column:
    """Without outer white space and in lower case (A to Z only)."""
    return F.translate(F.btrim(event_type, F.lit(WHITE_SPACE)), UPPER, UPPER.lower())


def respelt_timestamp(ts: Column) -> Column:
    """Without outer white space, in upper case (A to Z only) and with T between date and time, unless it can be read as it is."""
    upper = F.translate(F.btrim(ts, F.lit(WHITE_SPACE)), UPPER.lower(), UPPER)
    joined = F.when(F.substring(upper, 11, 1) == " ", F.overlay(upper, F.lit("T"), F.lit(11))).otherwise(upper)
    return F.when(has_timestamp_shape(ts) & parse_event_ts(ts).isNotNull(), ts).otherwise(joined)


def strip_trailing_cr(data: Column | str) -> Column:
    """The line without one trailing carriage return (CR LF files)."""
    return F.regexp_replace(_col(data), r"\r\z", "")


def has_timestamp_shape(ts: Column) -> Column:
    return ts.rlike(TIMESTAMP_SHAPE)


def parse_event_ts(ts: Column) -> Column:
    """The written local date-time; fractional seconds kept, zone or offset ignored.

    NULL for text that is not a real date-time (2024-02-30).
    """
    return ts.try_cast("timestamp_ntz")


def is_valid_duration(duration: Column) -> Column:
    """NULL, or a 32-bit integer written as optional minus and digits."""
    return duration.isNull() | (duration.rlike(INTEGER_TEXT) & duration.try_cast("int").isNotNull())
