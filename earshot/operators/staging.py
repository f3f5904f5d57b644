"""Validate raw event lines, stage the good ones and quarantine the rest.

One classification pass labels every raw row. Everything else (staged
events, quarantine, dead letters, per-file load reports) is a filter and a
projection of that labelled frame, so a job that needs several of them can
persist or write the labelled frame once and parse each line only once.
No step shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.keys import surrogate_key
from earshot.functions.payload import (
    CORRUPT,
    EVENT_TYPES,
    device_os,
    event_fields_checked,
    nothing_after_value,
    has_timestamp_shape,
    is_blank_line,
    is_single_json_value,
    is_valid_duration,
    parse_event_ts,
    respelt_event_type,
    respelt_timestamp,
    seek_target,
    strip_trailing_cr,
)

BLANK = "blank"
DEAD_LETTER = "dead_letter"
JSON = "json"
# Label of a row that breaks no quarantine rule but cannot be typed (an
# impossible date or a non-integer duration) under the strict failure mode.
FATAL = "fatal"

STAGED_COLUMNS = ("event_id", "user_id", "episode_id", "event_ts", "event_type", "duration")
QUARANTINE_COLUMNS = ("data", "user_id", "episode_id", "timestamp", "event_type", "duration", "issue_type")
RAW_COLUMNS = ("data", "source_file_loaded_at", "source_file_name")


def issue_type(fields: Column, strict: bool = False) -> Column:
    """The first quarantine rule the payload breaks, NULL when it breaks none.

    In the default mode an impossible date-time is ``malformed_timestamp`` and
    a duration that is not 32-bit integer text is ``other_issue``. In strict
    mode both are labelled ``fatal`` instead, and only if every earlier rule
    passed.
    """
    et, ts = fields["event_type"], fields["timestamp"]
    uid, eid, dur = fields["user_id"], fields["episode_id"], fields["duration"]
    real_ts = parse_event_ts(ts).isNotNull()
    rule = (F.when(et.isNull(), "missing_event_type")
            .when(~et.isin(*EVENT_TYPES), "invalid_event_type")
            .when(ts.isNull() | (ts == ""), "missing_timestamp"))
    if strict:
        rule = rule.when(~has_timestamp_shape(ts), "malformed_timestamp")
    else:
        rule = rule.when(~has_timestamp_shape(ts) | ~real_ts, "malformed_timestamp")
    rule = rule.when(uid.isNull(), "missing_user_id").when(eid.isNull(), "missing_episode_id")
    if strict:
        return rule.when(~real_ts | ~is_valid_duration(dur), FATAL)
    return rule.when(~is_valid_duration(dur), "other_issue")


def _evaluated_once(df: DataFrame, *exprs: Column) -> DataFrame:
    """Add columns computed by a generator over a one-element array.

    Catalyst pushes filters below projections by copying the projected
    expressions into the filter; for a JSON parse that means parsing a line
    once per referenced field, and again in the projection. Filters are never
    pushed below a generator's output, so expressions computed here run once
    per row, wherever later filters sit.
    """
    return df.select("*", F.inline(F.array(F.struct(*exprs))))


def classify_lines(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Label each raw row: ``line_kind`` (blank, dead_letter, json), ``f`` (the
    payload fields as text) and ``issue_type`` (NULL for a valid event).

    Raw columns are kept, so file-level reports can group the labels. Each
    line is parsed once in full, for its fields; that parse also tells
    whether the line starts with a well-formed object. For those, a cheap
    token count confirms that nothing follows the object; only lines that are
    not objects (arrays, bare null, broken text) take the full validity test.
    """
    data = F.col("data")
    parsed = _evaluated_once(raw, event_fields_checked(data).alias("f"))
    f = F.col("f")
    json_ok = F.when(f[CORRUPT].isNull(), nothing_after_value(data)).otherwise(is_single_json_value(data))
    kind = (F.when(is_blank_line(data), F.lit(BLANK))
            .when(~json_ok, F.lit(DEAD_LETTER))
            .otherwise(F.lit(JSON)))
    labelled = _evaluated_once(parsed, kind.alias("line_kind"), issue_type(f, strict).alias("__rule"))
    return labelled.withColumn("issue_type", F.when(F.col("line_kind") == JSON, F.col("__rule"))).drop("__rule")


def without_valid_text(classified: DataFrame, *also: str) -> DataFrame:
    """Labelled lines to keep for staged and quarantined events, with the columns ``also``: only quarantined ones need their text."""
    text = F.when(F.col("issue_type").isNotNull(), F.col("data")).alias("data")
    return classified.where(F.col("line_kind") == JSON).select(text, "f", "line_kind", "issue_type", *also)


def _typed_event_columns() -> list[Column]:
    f = F.col("f")
    return [
        surrogate_key(f["user_id"], f["episode_id"], f["timestamp"], f["event_type"]).alias("event_id"),
        f["user_id"].alias("user_id"),
        f["episode_id"].alias("episode_id"),
        parse_event_ts(f["timestamp"]).alias("event_ts"),
        f["event_type"].alias("event_type"),
        f["duration"].try_cast("int").alias("duration"),
    ]


def staged_from_classified(classified: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Valid events, typed and keyed; repeated lines and reloads stay."""
    valid = classified.where((F.col("line_kind") == JSON) & F.col("issue_type").isNull())
    extra = [F.col(c) for c in RAW_COLUMNS[1:]] if keep_raw else []
    return valid.select(*_typed_event_columns(), *extra)


def sorted_events(classified: DataFrame, *also: str) -> DataFrame:
    """Every JSON line as a staged event (``valid``) or a quarantined one (``invalid``), the other being
    NULL, with the columns ``also``: events to keep that several builds read, typed and keyed once."""
    valid = F.col("issue_type").isNull()
    return classified.where(F.col("line_kind") == JSON).select(
        F.when(valid, F.struct(*_typed_event_columns())).alias("valid"),
        F.when(~valid, F.struct(*_quarantine_columns())).alias("invalid"), *also)


def staged_with_device(classified: DataFrame) -> DataFrame:
    """Valid events with the operating system of the listening device (``device_os``)."""
    valid = classified.where((F.col("line_kind") == JSON) & F.col("issue_type").isNull())
    return valid.select(*_typed_event_columns(), device_os("data").alias("device_os"))


def staged_with_seek_target(classified: DataFrame) -> DataFrame:
    """Valid events with the position they jump to (``seek_target``)."""
    valid = classified.where((F.col("line_kind") == JSON) & F.col("issue_type").isNull())
    return valid.select(*_typed_event_columns(), seek_target("data").alias("seek_to"))


def repair_quarantined(quarantine: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events that are only misspelt, and the quarantined rows that stay.

    Letter case and outer white space of event type and timestamp are mended, and the separator
    of date and time. Rows that are valid then come back typed and keyed as if sent
    correctly, with the reason for which they were quarantined.
    """
    fields = F.struct("user_id", "episode_id", respelt_timestamp(F.col("timestamp")).alias("timestamp"),
                      respelt_event_type(F.col("event_type")).alias("event_type"), "duration")
    judged = _evaluated_once(_evaluated_once(quarantine, fields.alias("f")), issue_type(F.col("f")).alias("left"))
    return (judged.where(F.col("left").isNull()).select(*_typed_event_columns(), "issue_type"),
            judged.where(F.col("left").isNotNull()).select(*quarantine.columns))


def _quarantine_columns() -> list[Column]:
    f = F.col("f")
    return [strip_trailing_cr("data").alias("data"),
            *[f[c].alias(c) for c in ("user_id", "episode_id", "timestamp", "event_type", "duration")],
            F.col("issue_type")]


def quarantine_from_classified(classified: DataFrame) -> DataFrame:
    """Invalid JSON rows with their fields as text and the first broken rule."""
    bad = classified.where((F.col("line_kind") == JSON) & F.col("issue_type").isNotNull())
    return bad.select(*_quarantine_columns())


def dead_letters_from_classified(classified: DataFrame) -> DataFrame:
    """Rows with text that is not one JSON value, all raw columns unchanged."""
    return classified.where(F.col("line_kind") == DEAD_LETTER).select(*RAW_COLUMNS)


def landed_from_classified(classified: DataFrame) -> DataFrame:
    """Rows a loader keeps: one JSON value each."""
    return classified.where(F.col("line_kind") == JSON).select(*RAW_COLUMNS)


def stage_events(raw: DataFrame) -> DataFrame:
    """Valid, typed, keyed events (event_id, user_id, episode_id, event_ts,
    event_type, duration); duplicates kept. Rows that are not JSON are left to
    the dead-letter table; invalid events to the quarantine."""
    return staged_from_classified(classify_lines(raw))


def quarantine_events(raw: DataFrame) -> DataFrame:
    """Every invalid event payload with its fields as text and its reason."""
    return quarantine_from_classified(classify_lines(raw))


def dead_letters(raw: DataFrame) -> DataFrame:
    """Raw rows whose text is not exactly one JSON value."""
    return dead_letters_from_classified(classify_lines(raw))


def stage_events_strict(raw: DataFrame, dead_letter: bool = True) -> DataFrame:
    """Stage events, failing the job on any row that passes the quarantine rules
    but cannot be typed (an impossible date, a duration that is not a 32-bit
    integer). With ``dead_letter=False`` a line that is not JSON fails it too.

    The check sits in the row filter, so it runs however the result is used
    (even a bare ``count()``); a failed job writes nothing.
    """
    classified = classify_lines(raw, strict=True)
    label = F.col("issue_type")
    kind = F.col("line_kind")
    fatal = (kind == JSON) & (label == FATAL)
    if not dead_letter:
        fatal = fatal | (kind == DEAD_LETTER)
    keep = F.when(fatal, F.raise_error(F.concat(F.lit("event row cannot be typed: "), F.col("data")))) \
        .otherwise((kind == JSON) & label.isNull())
    return classified.where(keep).select(*_typed_event_columns())


def stage_users(raw_users: DataFrame) -> DataFrame:
    """Typed user seed rows; no trimming, case change, filtering or de-duplication."""
    return raw_users.select(F.col("user_id").cast("string"), F.col("signup_date").cast("date"),
                            F.col("country").cast("string"))


def stage_episodes(raw_episodes: DataFrame) -> DataFrame:
    """Typed episode seed rows, values exactly as given."""
    return raw_episodes.select(F.col("episode_id").cast("string"), F.col("podcast_id").cast("string"),
                               F.col("title").cast("string"), F.col("release_date").cast("date"),
                               F.col("duration_seconds").cast("int"))
