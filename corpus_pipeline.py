"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir), where docs has the columns of ``documents`` and
data_dir holds the tables it learns from. All but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.credentials import redact_secrets
from earshot.llm.mixing import mix_sources
from earshot.llm.near_duplicates import near_duplicates
from earshot.llm.packing import pack_documents
from earshot.llm.queries import quality_weights, toxicity_model
from earshot.llm.stretches import same_document
from earshot.llm.tables import documents, stored, text_key


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not; those without a text stay."""
    return docs.where(toxicity_model(spark, docs, data_dir).score(F.col("text")) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies: the one with the smallest doc_id.

    Documents without a doc_id are kept only if none of their class has one.
    """
    found = near_duplicates(docs)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")).alias("first")
    kept = found.groupBy("class_text").agg(first).select("first.doc_id", "first.text_key")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", text_key().alias("text_key"))
    return rows.join(kept, same_document(rows, kept), "left_semi").dropDuplicates(["doc_id", "text_key"]).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return docs.withColumn("text", redact_secrets(F.col("text"))).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix of the sources does, or not at all. Equal rows are taken equally often."""
    taken = (mix_sources(docs, quality_weights(spark, data_dir)).groupBy("doc_id", "text_key")
             .agg(F.max("copies").alias("copies")).where("copies > 0"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", text_key().alias("text_key"))
    return (rows.join(taken, same_document(rows, taken)).select("row", F.explode(F.sequence(F.lit(1), "copies")))
            .select("row.*"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents in sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one keeps."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
