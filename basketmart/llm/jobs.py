"""Corpus jobs: each reads its tables from a folder, runs one operator and returns its rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmart.llm import (
    byte_pair,
    decontamination,
    jaccard_join,
    language_id,
    license_scan,
    merge_tree,
    metric_search,
    personal_data,
    repeated_passages,
    shard_packing,
    token_alignment,
    token_files,
    whitening,
)
from basketmart.llm.common import read_table
from basketmart.session import fresh_folder


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest inner products with every hundredth vector, over all other vectors."""
    vectors = read_table(spark, source_dir, "embeddings").select(
        "vec_id", metric_search.scaled_floor("embedding").alias("vector")
    )
    return metric_search.top_k_by_product(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every license notice in the documents, with how much of its wording is there."""
    return license_scan.scan_licenses(read_table(spark, source_dir, "documents"))


def token_file_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as packed token files, read them back and give each one's place and checksum."""
    folder = fresh_folder(spark, "token-files")
    docs = read_table(spark, source_dir, "documents")
    token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), folder, end_id=2)
    return token_files.read_token_files(spark, folder).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark windows, and of which items."""
    found = decontamination.find_benchmark_passages(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated(one_in=20).alias("contaminated"),
        "spans",
    )


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; a digest of what each document keeps."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every document in one of 40 shards of near-equal bytes, words and rows."""
    packed = shard_packing.pack_documents(read_table(spark, source_dir, "documents"), shards=40)
    return packed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "words",
    )


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes of documents whose five-word sequences agree to four fifths, and each document's links."""
    return jaccard_join.similar_documents(read_table(spark, source_dir, "documents"), n=5, similarity=0.8)


def byte_pair_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document, decode the ids again and give digests of both."""
    docs = read_table(spark, source_dir, "documents")
    encoded = byte_pair.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), decode=True)
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out() -> Column:
    """The quarter of the documents that the language model never learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn languages from three quarters of the documents and predict that of every one."""
    docs = read_table(spark, source_dir, "documents")
    model = language_id.train_language_model(docs.where(~held_out()))
    predicted = docs.select("doc_id", held_out().alias("held_out"), language_id.language_of(model)("text").alias("found"))
    return predicted.select("doc_id", "held_out", "found.*")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and place the personal data in every document."""
    docs = read_table(spark, source_dir, "documents")
    spans = personal_data.personal_spans(personal_data.train_field(docs))
    found = docs.select("doc_id", spans("text").alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["certain"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    certain = F.filter("found", lambda s: s["certain"])
    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(listed(certain).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )


def segment_tree_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document by tree-ordered merges, decode the ids again and give digests of both."""
    docs = read_table(spark, source_dir, "documents")
    return merge_tree.encode_by_merges(docs, tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector on the sixteen strongest principal components of the distinct vectors, scaled to variance 1."""
    whole = F.transform(metric_search.scaled_floor("embedding", 64), lambda x: x + 1_000_000)
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", whole.alias("vector"))
    return whitening.whiten(vectors, components=16)


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common the linked id pairs are."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    aligned = token_alignment.align_tokens(read_table(spark, source_dir, "documents"), definition, model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    # The digest takes the place of the groups before the rows are stored.
    aligned = aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256")
    found = token_alignment.with_link_support(aligned)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
