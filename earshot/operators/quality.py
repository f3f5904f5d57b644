"""Data-quality checks and load reports.

The generic checks return the offending rows (a check passes when there are
none). The suite runs the declared checks of one build and returns one row per
check, computing all row-level checks of a table in a single aggregate and
pre-aggregating child keys before relationship anti-joins, so a hot key costs
one row rather than one task's worth of rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.payload import EVENT_TYPES, ISSUE_TYPES
from earshot.operators.staging import BLANK, DEAD_LETTER, JSON

RESULT_COLUMNS = ("table", "column", "check", "failures", "status")

# Earliest accepted event time of the fact.
ACCEPTED_START = "2024-01-01 00:00:00"

# The checks on single rows of the event tables.
ROW_CHECKS = {
    "stage_events": {"not_null_cols": ("event_id", "user_id", "episode_id", "event_ts"), "values": {"event_type": EVENT_TYPES}},
    "quarantine_events": {"values": {"issue_type": ISSUE_TYPES}},
    "fact_events": {"not_null_cols": ("Event ID", "Event Timestamp", "User ID", "Episode ID"), "values": {"Event Type": EVENT_TYPES},
                    "below": {"Event Timestamp": ACCEPTED_START}},
}
FACT_KEY = "Event ID"
# Ids of the fact that a dimension must have, under the same name.
FACT_REFERENCES = ("User ID", "Episode ID")


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _wall_clock(text: str) -> Column:
    """A time without a zone, the same wherever the job runs."""
    return F.lit(text).cast("timestamp_ntz")


# ---- generic checks: offending rows -------------------------------------------------------

def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(_c(column).isNull())


def unique(df: DataFrame, column: str, *within: str) -> DataFrame:
    """One row per repeated non-null value (within the same ``within``, if given), with its count."""
    return df.where(_c(column).isNotNull()).groupBy(*within, _c(column)).count().where(F.col("count") > 1)


def accepted_values(df: DataFrame, column: str, values: tuple[str, ...]) -> DataFrame:
    """One row per disallowed non-null value, with its count."""
    c = _c(column)
    return df.where(c.isNotNull() & ~c.isin(*values)).groupBy(c).count()


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null key has no parent row with that exact key."""
    keys = parent.where(_c(field).isNotNull()).select(_c(field).alias("__parent_key")).distinct()
    rows = child.where(_c(column).isNotNull())
    return rows.join(keys, _c(column) == F.col("__parent_key"), "left_anti")


def accepted_range(df: DataFrame, column: str, min_time: str) -> DataFrame:
    """Rows before ``min_time`` (inclusive bound; NULL passes)."""
    return df.where(_c(column) < _wall_clock(min_time))


# ---- the suite ---------------------------------------------------------------------------------

def _result(table: str, column: str, check: str, failures: Column) -> Column:
    return F.struct(F.lit(table).alias("table"), F.lit(column).alias("column"), F.lit(check).alias("check"),
                    failures.cast("long").alias("failures"))


def _row_checks(df: DataFrame, table: str, not_null_cols=(), values: dict | None = None,
                below: dict | None = None) -> DataFrame:
    """All NULL, disallowed-value and range checks of one table in one aggregate."""
    parts = [_result(table, c, "not_null", F.count_if(_c(c).isNull())) for c in not_null_cols]
    for c, allowed in (values or {}).items():
        bad = F.when(_c(c).isNotNull() & ~_c(c).isin(*allowed), _c(c))
        parts.append(_result(table, c, "accepted_values", F.count_distinct(bad)))
    for c, bound in (below or {}).items():
        parts.append(_result(table, c, "accepted_range", F.count_if(_c(c) < _wall_clock(bound))))
    return df.agg(F.array(*parts).alias("r")).select(F.explode("r").alias("r")).select("r.*")


def _unique_check(df: DataFrame, table: str, column: str) -> DataFrame:
    repeated = unique(df, column)
    return repeated.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table"), F.lit(column).alias("column"), F.lit("unique").alias("check"),
        F.col("failures").cast("long"))


def _relationship_check(child: DataFrame, column: str, parent: DataFrame, field: str, table: str) -> DataFrame:
    per_key = child.where(_c(column).isNotNull()).groupBy(_c(column).alias("__key")).count()
    keys = parent.where(_c(field).isNotNull()).select(_c(field).alias("__key")).distinct()
    missing = per_key.join(keys, "__key", "left_anti")
    return missing.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("failures")).select(
        F.lit(table).alias("table"), F.lit(column).alias("column"), F.lit("relationships").alias("check"),
        "failures")


def run_checks(staged: DataFrame, quarantine: DataFrame, staged_users: DataFrame, staged_episodes: DataFrame,
               dim_users_stored: DataFrame, dim_episodes_stored: DataFrame, fact_stored: DataFrame) -> DataFrame:
    """The 24 declared checks of one build, one row each:
    (table, column, check, failures, status).

    Dimensions and the fact are given as stored, with their display labels.
    """
    return _with_status([
        *(_row_checks(df, table, **ROW_CHECKS[table]) for table, df in
          (("stage_events", staged), ("quarantine_events", quarantine), ("fact_events", fact_stored))),
        *_dimension_checks(staged_users, staged_episodes, dim_users_stored, dim_episodes_stored),
        _unique_check(fact_stored, "fact_events", FACT_KEY),
        *(_relationship_check(fact_stored, c, parent, c, "fact_events") for c, parent in
          zip(FACT_REFERENCES, (dim_users_stored, dim_episodes_stored))),
    ])


def _dimension_checks(staged_users: DataFrame, staged_episodes: DataFrame, dim_users_stored: DataFrame,
                      dim_episodes_stored: DataFrame) -> list[DataFrame]:
    return [
        _row_checks(staged_users, "stage_users", ("user_id",)),
        _row_checks(staged_episodes, "stage_episodes", ("episode_id", "podcast_id")),
        _unique_check(dim_episodes_stored, "dim_episodes", "Episode ID"),
        _row_checks(dim_episodes_stored, "dim_episodes", ("Episode ID", "Podcast ID", "Duration (seconds)")),
        _unique_check(dim_users_stored, "dim_users", "User ID"),
        _row_checks(dim_users_stored, "dim_users", ("User ID",)),
    ]


def _with_status(pieces: list[DataFrame]) -> DataFrame:
    status = F.when(F.col("failures") == 0, "pass").otherwise("fail")
    return reduce(DataFrame.unionByName, pieces).withColumn("status", status).select(*RESULT_COLUMNS)


# ---- checks from partial results ---------------------------------------------------------------

def partial_checks(df: DataFrame, table: str, per: Sequence[str] = ()) -> DataFrame:
    """What rows of an event table mean for its checks, one row per column, check and value:
    (``per``..., table, column, check, value, n).

    Partial results of separate rows add up, so those of new rows are enough to bring
    earlier ones up to date, and rows that are gone count negatively. ``value`` names a disallowed value or, for
    relationships, each id that the rows refer to: dimensions may lose or gain it later.
    """
    rules = ROW_CHECKS[table]
    found = [_finding(c, "not_null", _c(c).isNull()) for c in rules.get("not_null_cols", ())]
    found += [_finding(c, "accepted_values", ~_c(c).isin(*allowed), _c(c)) for c, allowed in rules.get("values", {}).items()]
    found += [_finding(c, "accepted_range", _c(c) < _wall_clock(bound)) for c, bound in rules.get("below", {}).items()]
    if table == "fact_events":
        found += [_finding(c, "relationships", _c(c).isNotNull(), _c(c)) for c in FACT_REFERENCES]
    findings = df.select(*per, F.inline(F.filter(F.array(*found), lambda x: x.isNotNull())))
    parts = findings.groupBy(*per, "column", "check", "value").agg(F.count("*").alias("n"))
    return parts.select(*per, F.lit(table).alias("table"), "column", "check", "value", "n")


def _finding(column: str, check: str, fails: Column, value: Column | None = None) -> Column:
    return F.when(fails, F.struct(F.lit(column).alias("column"), F.lit(check).alias("check"),
                                  (F.lit(None) if value is None else value).cast("string").alias("value")))


def partial_fact_checks(fact: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Partial results per day of the fact (with display labels and a date). Copies of an event share
    its date, so repeated keys are found within each day."""
    repeated = unique(fact, FACT_KEY, date_col).select(
        date_col, F.lit("fact_events").alias("table"), F.lit(FACT_KEY).alias("column"), F.lit("unique").alias("check"),
        _c(FACT_KEY).alias("value"), F.col("count").alias("n"))
    return partial_checks(fact, "fact_events", (date_col,)).unionByName(repeated)


def merge_partial(parts: DataFrame) -> DataFrame:
    """Add up partial results."""
    return parts.groupBy("table", "column", "check", "value").agg(F.sum("n").alias("n")).where("n != 0")


def checks_from_partial(parts: DataFrame, staged_users: DataFrame, staged_episodes: DataFrame,
                        dim_users_stored: DataFrame, dim_episodes_stored: DataFrame) -> DataFrame:
    """The same rows as ``run_checks``, from partial results of the event tables instead of their rows."""
    declared = [("fact_events", FACT_KEY, "unique"), *(("fact_events", c, "relationships") for c in FACT_REFERENCES)]
    for table, rules in ROW_CHECKS.items():
        for check, columns in zip(("not_null", "accepted_values", "accepted_range"), (rules.get(k, ()) for k in ("not_null_cols", "values", "below"))):
            declared += [(table, c, check) for c in columns]
    known = reduce(DataFrame.unionByName, (
        parent.select(F.lit(c).alias("column"), F.lit("relationships").alias("check"), _c(c).alias("value")).distinct()
        for c, parent in zip(FACT_REFERENCES, (dim_users_stored, dim_episodes_stored))))
    failing = merge_partial(parts).join(known, ["column", "check", "value"], "left_anti")
    # These two count values, the others rows.
    weight = F.when(F.col("check").isin("accepted_values", "unique"), 1).otherwise(F.col("n"))
    counts = failing.groupBy("table", "column", "check").agg(F.sum(weight).alias("failures"))
    events = parts.sparkSession.createDataFrame(declared, "table string, column string, check string").join(
        counts, ["table", "column", "check"], "left").withColumn("failures", F.coalesce("failures", F.lit(0)).cast("long"))
    return _with_status([events, *_dimension_checks(staged_users, staged_episodes, dim_users_stored, dim_episodes_stored)])


# ---- reports over the raw table and the models -------------------------------------------------

def invalid_counts(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per reason (reasons without rows are absent)."""
    return quarantine.groupBy("issue_type").agg(F.count(F.lit(1)).alias("rows"))


def invalid_event_type_values(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per distinct disallowed, non-null event_type text."""
    et = F.col("event_type")
    return quarantine.where(et.isNotNull() & ~et.isin(*EVENT_TYPES)).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("rows"))


def duplicate_event_keys(staged: DataFrame) -> DataFrame:
    """Event keys occurring in two or more staged rows, with the count."""
    return staged.groupBy("event_id").agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def orphan_fact_events(fact: DataFrame, users: DataFrame, episodes: DataFrame) -> DataFrame:
    """One row per fact row and side ('user', 'episode') whose non-null id has
    no dimension row with exactly that id; missing_key is the id.

    The fact is read once: it is left-joined to the distinct ids of each
    dimension (one match at most, so no row is multiplied) and each row emits
    the sides that found no match.
    """
    u = users.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("__u")).distinct() \
        .withColumn("__u_found", F.lit(True))
    e = episodes.where(F.col("episode_id").isNotNull()).select(F.col("episode_id").alias("__e")).distinct() \
        .withColumn("__e_found", F.lit(True))
    flagged = (fact.select("event_id", "user_id", "episode_id")
               .join(u, F.col("user_id") == F.col("__u"), "left")
               .join(e, F.col("episode_id") == F.col("__e"), "left"))
    sides = F.array(
        F.when(F.col("user_id").isNotNull() & F.col("__u_found").isNull(),
               F.struct(F.lit("user").alias("side"), F.col("user_id").alias("missing_key"))),
        F.when(F.col("episode_id").isNotNull() & F.col("__e_found").isNull(),
               F.struct(F.lit("episode").alias("side"), F.col("episode_id").alias("missing_key"))))
    missing = F.filter(sides, lambda x: x.isNotNull())
    return flagged.select("event_id", F.inline(missing))


def events_before_range(fact: DataFrame, start: str = ACCEPTED_START) -> DataFrame:
    """Fact rows dated before ``start`` (a row at exactly ``start`` is accepted)."""
    return accepted_range(fact, "event_ts", start).select("event_id", "event_ts")


def source_freshness(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per source file: rows over all loads, latest load time and its age at
    ``as_of`` in whole seconds, rounded down. A naive ``as_of`` is taken as UTC."""
    instant = as_of if as_of.tzinfo is not None else as_of.replace(tzinfo=dt.timezone.utc)
    per_file = raw.groupBy("source_file_name").agg(F.count(F.lit(1)).alias("rows"),
                                                   F.max("source_file_loaded_at").alias("last_loaded_at"))
    age = F.floor((F.unix_micros(F.lit(instant)) - F.unix_micros("last_loaded_at")) / F.lit(1_000_000))
    return per_file.select("source_file_name", "rows", "last_loaded_at", age.cast("long").alias("age_seconds"))


def replayed_files(raw: DataFrame) -> DataFrame:
    """Source files loaded at two or more distinct times."""
    per_load = raw.groupBy("source_file_name", "source_file_loaded_at").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_load.groupBy("source_file_name").agg(
        F.count(F.lit(1)).alias("loads"), F.sum("n").cast("long").alias("rows"),
        F.min("source_file_loaded_at").alias("first_loaded_at"),
        F.max("source_file_loaded_at").alias("last_loaded_at"))
    return per_file.where(F.col("loads") >= 2)


def file_load_report(classified: DataFrame) -> DataFrame:
    """Per file load: lines, and how many were blank, dead letters, staged or quarantined."""
    kind, issue = F.col("line_kind"), F.col("issue_type")
    return classified.groupBy("source_file_name", "source_file_loaded_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == BLANK).alias("blank"),
        F.count_if(kind == DEAD_LETTER).alias("dead_letters"),
        F.count_if((kind == JSON) & issue.isNull()).alias("staged"),
        F.count_if((kind == JSON) & issue.isNotNull()).alias("quarantined"))


def load_volume_anomalies(classified: DataFrame, days: int = 14, deviations: float = 3) -> DataFrame:
    """Per load date, without gaps, and metric ('lines', 'quarantined'): its value, and mean and
    sample deviation of the ``days`` dates before (NULL until there are so many).

    A date is an anomaly if its value is more than ``deviations`` deviations from the mean.
    """
    date = F.col("source_file_loaded_at").cast("date").alias("load_date")
    counts = classified.groupBy(date).agg(
        F.count("*").alias("lines"), F.count_if((F.col("line_kind") == JSON) & F.col("issue_type").isNotNull()).alias("quarantined"))
    dates = counts.agg(F.min("load_date").alias("first"), F.max("load_date").alias("last")).where("first is not null")
    filled = dates.select(F.explode(F.sequence("first", "last")).alias("load_date")).join(counts, "load_date", "left")
    values = filled.select("load_date", F.inline(F.array(*(
        F.struct(F.lit(metric).alias("metric"), F.coalesce(metric, F.lit(0)).cast("long").alias("value")) for metric in ("lines", "quarantined")))))
    # One row per date: a window over all of them stays small.
    before = Window.partitionBy("metric").orderBy("load_date").rowsBetween(-days, -1)
    total, squares = F.sum("value").over(before), F.sum(F.col("value").cast("decimal(19,0)") * F.col("value")).over(before)
    known = F.count("*").over(before) == days
    spread = F.sqrt((days * squares - total.cast("decimal(19,0)") * total).cast("double") / (days * (days - 1)))
    judged = values.select("metric", "load_date", "value", F.when(known, total / days).alias("expected"), F.when(known, spread).alias("deviation"))
    return judged.withColumn("anomaly", F.coalesce(F.abs(F.col("value") - F.col("expected")) > deviations * F.col("deviation"), F.lit(False)))


def late_events(staged_with_files: DataFrame, threshold_seconds: int = 86_400) -> DataFrame:
    """Staged rows loaded more than ``threshold_seconds`` after their event time.

    The load time (an instant) is compared with the event's written local time
    read as UTC, in whole seconds rounded down. The session time zone is UTC
    (see ``earshot.session``), so casting the local time to an instant reads it
    as UTC.
    """
    lateness = F.floor((F.unix_micros("source_file_loaded_at")
                        - F.unix_micros(F.col("event_ts").cast("timestamp"))) / F.lit(1_000_000))
    out = staged_with_files.withColumn("lateness_seconds", lateness.cast("long"))
    return out.where(F.col("lateness_seconds") > threshold_seconds).select(
        "event_id", "source_file_name", "source_file_loaded_at", "event_ts", "lateness_seconds")
