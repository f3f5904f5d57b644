"""Models kept up to date load by load, at a cost that follows the new rows.

Each model is stored in buckets. A load brings new events; these are merged into the stored
rows of the buckets they fall into, and nothing else is read or written: neither the raw text
nor typed events of earlier loads. All models of a load become visible together.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators import dimensions as dims
from earshot.operators import engagement, quality, staging
from earshot.operators import fact as fact_ops
from earshot.operators import sessions as sess
from earshot.sources.versions import Change, Version, VersionedTables, merge_small_parts

#: The first load decides how many buckets of listeners and of episodes there are.
EVENTS_PER_BUCKET = 2_000_000
BUCKET = "bucket"
KEYS = {"fact_events": "event_id", "user_sessions": "session_id", "episode_engagement": "episode_id", "user_session_metrics": "user_id"}
CHANGES = "model string, row_key string, change string"
# Partial check results: of staged and quarantined events, and of the fact by day.
EVENT_CHECKS, FACT_CHECKS = "event_checks", "fact_checks"
# Marks of the stored tables.
LOADED_UNTIL, BUCKETS = "loaded_until", "buckets"


def refresh_models(tables: VersionedTables, raw: DataFrame, models: Collection[str] = tuple(KEYS)) -> DataFrame:
    """Take in the rows of ``raw`` that were loaded after all rows taken in so far.

    Returns the model rows this changes: model, row_key and change ('added', 'changed' or
    'removed'). ``models`` names those to keep, the same ones in every refresh. Repeating a refresh changes nothing, also after one that broke off.
    """
    base = tables.latest()
    loaded = F.unix_micros("source_file_loaded_at")
    fresh = raw.where(loaded > base.marks.get(LOADED_UNTIL, -1 << 63))
    until = fresh.agg(F.max(loaded)).first()[0]
    if until is None:
        return tables.spark.createDataFrame([], CHANGES)
    change = tables.change()
    change.marks[LOADED_UNTIL] = until
    labelled = staging.without_valid_text(staging.classify_lines(fresh)).persist(StorageLevel.DISK_ONLY)
    quarantined = change.append("quarantine_events", staging.quarantine_from_classified(labelled))
    changed = _take_in(change, base, staging.staged_from_classified(labelled), quality.partial_checks(quarantined, "quarantine_events"), models)
    labelled.unpersist()
    change.commit()
    for name in "stage_events", "quarantine_events":
        merge_small_parts(tables, name)
    merge_small_parts(tables, EVENT_CHECKS, combine=quality.merge_partial)
    return changed


def repair_quarantine(tables: VersionedTables) -> DataFrame:
    """Bring misspelt events from the stored quarantine into every model (see ``staging.repair_quarantined``).

    Returns them as staged, with the reason for which they were quarantined. Rows that can't be
    repaired stay in quarantine, so repairing again finds nothing.
    """
    base, change = tables.latest(), tables.change()
    repaired, left = staging.repair_quarantined(tables.read("quarantine_events", base))
    repaired = change.append("repaired_events", repaired)
    if not repaired.isEmpty():
        change.replace_parts("quarantine_events", base.parts["quarantine_events"], left)
        gone = quality.partial_checks(repaired, "quarantine_events").withColumn("n", -F.col("n"))
        _take_in(change, base, repaired.drop("issue_type"), gone)
        change.commit()
    return repaired


def _take_in(change: Change, base: Version, staged: DataFrame, quarantine_checks: DataFrame, models: Collection[str] = tuple(KEYS)) -> DataFrame:
    """Add events to all models, and what they mean for the checks; the model rows this changes."""
    events = change.append("stage_events", staged)
    buckets = change.marks[BUCKETS] = base.marks.get(BUCKETS) or events.count() // EVENTS_PER_BUCKET + 1
    hashed = lambda key: F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    changed = [change.tables.spark.createDataFrame([], CHANGES)]
    if "fact_events" in models:
        day = lambda time: F.datediff(F.col(time).cast("date"), F.lit("1970-01-01").cast("date"))
        rows, changes = _merge(change, base, "fact_events", events, day("event_ts"), lambda stored: fact_ops.fact_events(stored.unionByName(events)))
        changed.append(changes)
        labelled = fact_ops.to_display_names(rows).withColumn("event_date", F.col("`Event Timestamp`").cast("date"))
        _merge(change, base, FACT_CHECKS, fact_ops.with_event_date(events), day("event_date"), lambda _: quality.partial_fact_checks(labelled))
        change.append(EVENT_CHECKS, quality.partial_checks(events, "stage_events").unionByName(quarantine_checks))
    if "user_sessions" in models:
        own = sess.sessionize(events)
        sessions, rows = _merge(change, base, "user_sessions", own, hashed("user_id"), lambda stored: sess.merge_sessions(stored.unionByName(own)))
        changed.append(rows)
        if "user_session_metrics" in models:
            changed.append(_merge(change, base, "user_session_metrics", own, hashed("user_id"), lambda _: sess.user_session_metrics(sessions))[1])
    if "episode_engagement" in models:
        flags = engagement.pair_flags(events)
        pairs, _ = _merge(change, base, "pair_flags", flags, hashed("episode_id"), lambda stored: engagement.merge_flags(stored.unionByName(flags)))
        changed.append(_merge(change, base, "episode_engagement", flags, hashed("episode_id"), lambda _: engagement.engagement_of_pairs(pairs))[1])
    return reduce(DataFrame.unionByName, changed)


def _merge(change: Change, base: Version, name: str, new: DataFrame, bucket: Column, merged_with) -> tuple[DataFrame, DataFrame | None]:
    """Replace the buckets that ``new`` falls into; the rows they have then, and what changed of them."""
    # As many rows as there are buckets, at most.
    touched = {row[0] for row in new.select(bucket.alias(BUCKET)).distinct().collect()}
    stored = change.tables.read(name, base, touched) if name in base.schemas else None
    before = stored if stored is not None else new.limit(0)
    after = change.replace_buckets(name, merged_with(before).withColumn(BUCKET, bucket), BUCKET, base, touched)
    return after, changed_rows(name, stored, after) if name in KEYS else None


def changed_rows(name: str, before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Compare two states of a model by its key."""
    key, values = KEYS[name], [c for c in after.columns if c != KEYS[name]]
    packed = lambda df, alias: df.select(F.col(key).alias("row_key"), F.struct(*values).alias(alias))
    new = packed(after, "new")
    both = new.withColumn("old", F.lit(None)) if before is None else packed(before, "old").join(new, "row_key", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(F.lit(name).alias("model"), "row_key", change.alias("change"))


def check_models(tables: VersionedTables, raw_users: DataFrame, raw_episodes: DataFrame) -> DataFrame:
    """Run the 24 checks over the models as they are stored now, and keep the results beside them.

    Every refresh stores what its events mean for the checks, for the fact once per day. So no event is
    read here. Needs all models to be kept.
    """
    version = tables.latest()
    users, episodes = staging.stage_users(raw_users), staging.stage_episodes(raw_episodes)
    parts = tables.read(FACT_CHECKS, version).drop("event_date").unionByName(tables.read(EVENT_CHECKS, version))
    results = quality.checks_from_partial(
        parts, users, episodes,
        dims.labelled(dims.dim_users(users), dims.USER_DISPLAY_NAMES), dims.labelled(dims.dim_episodes(episodes), dims.EPISODE_DISPLAY_NAMES))
    change = tables.change()
    stored = change.append("check_results", results.withColumn("version", F.lit(version.number)))
    change.commit()
    return stored
