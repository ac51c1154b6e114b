"""Turn raw documents into token ids, one stored stage after another.

Stages, in order: keep documents in a recognised language, keep one document of
each near-duplicate class, drop documents contaminated with benchmark passages,
replace personal data, and encode the texts.  Each stage reads all that the one
before it kept.  ``run`` stores every stage's result in the cluster's shared
folder, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmart.llm import byte_pair, decontamination, jaccard_join, language_id, personal_data
from basketmart.llm.common import read_table
from basketmart.llm.jobs import tokenizer_file
from basketmart.operators.joins import broadcast_if_bounded
from basketmart.session import ensure_checkpoint_dir, fresh_folder


def keep_recognised_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the language model rejects: no letters, or no language likely enough."""
    identify = language_id.language_of(language_id.train_language_model(docs))
    return docs.where(identify("text")["accepted"])


def stored_with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows, stored with a ``row_key`` of their own, as document ids may repeat or be missing."""
    folder = fresh_folder(spark, "keyed")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def without_rows(spark: SparkSession, keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """``keyed`` without the rows whose ``row_key`` is in ``dropped``.

    Up to 100,000 keys go to every task, so that the texts stay where they are; more are joined by a shuffle.
    """
    ensure_checkpoint_dir(spark)
    return keyed.join(broadcast_if_bounded(dropped.checkpoint()), "row_key", "left_anti").drop("row_key")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate class, that with the smallest id; rows without an id come last."""
    keyed = stored_with_row_keys(spark, docs)
    classes = jaccard_join.similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "text"), n=5, similarity=0.8)
    classes = classes.select(F.col("doc_id").alias("row_key"), "class_id")
    # Stored, so that the join below shuffles both sides anew and can split a large class.
    members = keyed.select("row_key", "doc_id").join(classes, "row_key").checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias("first")
    kept = members.groupBy("class_id").agg(first, F.count("*").alias("size")).where("size > 1")
    repeated = members.join(kept, "class_id").where("row_key <> first").select("row_key")
    return without_rows(spark, keyed, repeated)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in benchmark windows."""
    keyed = stored_with_row_keys(spark, docs)
    texts = keyed.select(F.col("row_key").alias("doc_id"), "text")
    found = decontamination.find_benchmark_passages(texts, read_table(spark, sf_dir, "benchmark"))
    contaminated = found.where(decontamination.is_contaminated(one_in=20)).select(F.col("doc_id").alias("row_key"))
    return without_rows(spark, keyed, contaminated)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a placeholder for every email, address, card and phone number; ``n_chars`` follows the text."""
    clean = personal_data.redacted(personal_data.train_field(docs))
    docs = docs.withColumn("text", clean("text"))
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts as token ids (little-endian unsigned 32-bit integers)."""
    return byte_pair.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language", keep_recognised_languages),
    ("near duplicates", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, storing each result before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
