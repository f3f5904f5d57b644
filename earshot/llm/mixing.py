"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.tables import stored, text_key

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
# A source's rows are ordered in this many ranges of sampling keys, so that no task sorts a whole source.
KEY_RANGES = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source: (source_key, source_size, target).

    All words are shared out by weight. No source gives more than ``max_epochs`` times its
    size; what it can't give is shared by weight among the others. With a common level L,
    target = min(cap, L * weight). Every choice of capped sources gives a lower bound of L,
    and the right one gives L itself, so L is the largest of the bounds.
    """
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    # From here on there is one row for each source.
    place = F.row_number().over(Window.orderBy("source_key")) - 1
    weighted = (sources.withColumn("weight", F.array(*map(F.lit, weights))[place % len(weights)])
                .withColumn("cap", max_epochs * F.col("source_size")))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    bound = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
    return (weighted.withColumn("bound", bound).withColumn("level", F.max("bound").over(everything))
            .select("source_key", "source_size", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _fill_gaps(placed: DataFrame) -> DataFrame:
    """The documents that fill what the first one passed over leaves open: source_key, before, size.

    Room only shrinks, so of each size the first few documents are taken, as many as fit. Only the
    key ranges that hold these are looked through, which are few however large the source is.
    """
    gaps = placed.where("not fits").groupBy("source_key").agg(F.max(F.col("room") - F.col("before")).alias("gap"))
    later = placed.where("not fits and size > 0").join(F.broadcast(gaps), "source_key").where(F.col("size") <= 2 * F.col("gap"))
    earlier = Window.partitionBy("source_key", "size").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    first = (later.groupBy("source_key", "size", "key_range").agg(F.count("*").alias("count"), F.first("gap").alias("gap"))
             .withColumn("earlier", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
             .where(F.col("earlier") <= F.col("gap") / F.col("size") + 0.5).select("source_key", "size", "key_range"))

    def fill(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, taken = pdf.sort_values("before"), []
        gap = pdf["gap"].iloc[0]
        for size in pdf["size"]:
            taken.append(size <= 2 * gap)
            gap -= size * taken[-1]
        return pdf.loc[taken, ["source_key", "before", "size"]]

    return (later.join(first, ["source_key", "size", "key_range"], "left_semi").select("source_key", "before", "size", "gap")
            .groupBy("source_key").applyInPandas(fill, "source_key string, before long, size long"))


def mix_sources(docs: DataFrame, quality: DataFrame, seed: int = 17) -> DataFrame:
    """How many words a mix takes from each document: doc_id, text_key, size, source_size, target, taken, copies.

    ``docs`` has doc_id, text and source; ``quality`` has doc_id and a positive ``weight`` for
    some documents (others weigh 1). A source whose target exceeds its size is first taken
    whole, as often as it fits. The rest is filled with documents in the order of
    exponential keys divided by the weight, so better documents are likelier to come first.
    A document is taken whole, and only if at least half of it fits. One that is too long is passed
    over, and those after it fill the room; documents without words fill none and are then left out.

    A null text has no words and is never short of a copy: size and taken are 0. A null
    source is a source of its own, last in order. Keys depend on doc_id, text and ``seed``
    alone, so reruns agree; repeated rows count as documents of their own. Weights of a
    repeated doc_id in ``quality``: the largest holds; null or non-positive ones are ignored.
    """
    weights = (quality.where(F.col("weight") > 0).groupBy(F.col("doc_id").alias("weighted_id"))
               .agg(F.max("weight").cast("double").alias("weight")))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    # Stored, since three steps need the sizes and counting words means reading all texts.
    sized = stored(docs.select(
        "doc_id", text_key().alias("text_key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("source_key"), (-F.log(uniform)).alias("exponential")), "sizes")
    keyed = (sized.join(weights, sized["doc_id"] == weights["weighted_id"], "left")
             .withColumn("key", F.col("exponential") / F.coalesce("weight", F.lit(1.0)))
             .withColumn("key_range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES))
             .select("doc_id", "text_key", "size", "source_key", "key", "key_range"))

    in_source = Window.partitionBy("source_key").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (keyed.groupBy("source_key", "key_range").agg(F.sum("size").alias("range_size"))
              .withColumn("before_range", F.coalesce(F.sum("range_size").over(in_source), F.lit(0)))
              .join(source_targets(sized), "source_key").drop("range_size"))
    in_range = (Window.partitionBy("source_key", "key_range").orderBy("key", "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, -1))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    before = F.col("before_range") + F.coalesce(F.sum("size").over(in_range), F.lit(0))
    placed = (keyed.join(ranges, ["source_key", "key_range"]).withColumn("before", before).withColumn("epochs", epochs)
              .withColumn("room", F.col("target") - F.col("epochs") * F.col("source_size"))
              .withColumn("fits", F.col("before") + F.col("size") / 2 <= F.col("room")))
    placed = stored(placed.drop("key", "before_range"), "placed")
    filled = stored(_fill_gaps(placed), "filled").withColumn("fills", F.lit(True))
    once_more = (F.col("fits") | F.col("fills").isNotNull()) & (F.col("epochs") < MAX_EPOCHS)
    # Documents with words all begin at different places of their source.
    return (placed.join(filled, ["source_key", "before", "size"], "left")
            .withColumn("copies", F.col("epochs") + F.when(once_more, 1).otherwise(0))
            .select("doc_id", "text_key", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    F.col("copies").cast("int").alias("copies")))
