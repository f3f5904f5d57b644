"""Jobs over the document and vector tables, each taking (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import credentials
from earshot.llm.cover_tree import top_inner_products
from earshot.llm.mixing import mix_sources
from earshot.llm.near_duplicates import near_duplicates
from earshot.llm.packing import pack_documents
from earshot.llm.phrase_index import contaminated_words
from earshot.llm.projections import nearest_by_cosine
from earshot.llm.repeated_bytes import remove_repeated_bytes
from earshot.llm.repeated_words import remove_repeated_words
from earshot.llm.sharding import shard_by_size
from earshot.llm.spelling import count_words, drop_letters, group_variants
from earshot.llm.tables import documents
from earshot.llm.toxicity import ToxicityModel, fit_toxicity
from earshot.llm.vector_codes import compress_vectors
from earshot.sources.raw import read_table

#: What a document takes in a shard besides its text.
ROW_BYTES = 16
SHARDS = 40
# Labelled documents of good quality are four times as likely to come early as poor ones.
QUALITY_WEIGHTS = {1: 2.0, 0: 0.5}
# One word in so many loses a letter, so that every vocabulary has known misspellings.
MISSPELT_ONE_IN = 97


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which credentials does each document hold, and where?"""
    found = documents(spark, data_dir).select("doc_id", credentials.secret_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*credentials.BASE_KINDS))
    return found.select("doc_id", *(_count_kind(kind) for kind in credentials.BASE_KINDS),
                        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def _count_kind(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each document's tokens go in sequences of 1024 tokens?"""
    return pack_documents(documents(spark, data_dir))


def quality_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling weight of each document whose quality is labelled."""
    weight = F.create_map(*(F.lit(x) for pair in QUALITY_WEIGHTS.items() for x in pair))[F.col("quality")]
    return read_table(spark, data_dir, "labels").select("doc_id", weight.alias("weight"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words does a mix of the sources at their target weights take from each document?"""
    return mix_sources(documents(spark, data_dir), quality_weights(spark, data_dir)).drop("copies", "text_key")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of 40 shards of nearly equal bytes gets each document? Equal texts lie side by side."""
    text = F.coalesce("text", F.lit(""))
    items = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"))
    return (shard_by_size(items, ["text_key", "doc_id"], SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def most_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the five nearest embeddings, by cosine, of every fiftieth one."""
    return nearest_by_cosine(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def _held_out() -> Column:
    """A fifth of the documents is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """What those of ``docs`` that are labelled and not held out say about toxic ones."""
    labels = read_table(spark, data_dir, "labels").where(~_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic is each document?"""
    docs = documents(spark, data_dir)
    score = toxicity_model(spark, docs, data_dir).score(F.col("text"))
    return (docs.select("doc_id", _held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other? One class id for each document."""
    return near_duplicates(documents(spark, data_dir)).select("doc_id", "class_id")


def drop_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that also occur elsewhere?"""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeated_bytes(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-word windows that an earlier one has too?"""
    return (remove_repeated_words(documents(spark, data_dir))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten words in a row of a benchmark text, and how many of their words does that cover?"""
    hits = contaminated_words(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding in eight bytes, with the error that this makes, also summed over its label."""
    coded, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digits = F.transform("code", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0"))
    entries = ",".join(map(str, codebooks.ravel().tolist())).encode()
    return (coded.join(errors, coded["label"].eqNullSafe(errors["label"]))
            .select("vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
                    F.sha2(F.lit(entries), 256).alias("codebooks_sha256")))


def group_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which more common spelling does each word of five letters or more stand for?"""
    words = count_words(documents(spark, data_dir), drop_letters(MISSPELT_ONE_IN))
    return group_variants(words.where((F.length("word") >= 5) & (F.col("n") >= 3)))
