"""Corpus jobs: read the tables of a data folder and apply one operation to all their rows.

Each job takes `(spark, data_dir)`. Jobs that need a tokenizer find its file in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.byte_repeats import remove_repeated_bytes
from ridelens.llm.centroid_clusters import cluster_vectors
from ridelens.llm.near_duplicates import near_duplicate_groups
from ridelens.llm.page_text import extract_main_text
from ridelens.llm.pair_encoding import encoding_digests
from ridelens.llm.quality_classifier import learn_quality, score_quality
from ridelens.llm.quality_rules import judge_documents
from ridelens.llm.source_mix import mix_sources
from ridelens.llm.token_counts import count_tokens
from ridelens.llm.toxicity import learn_grammar, score_toxicity
from ridelens.llm.vector_search import top_inner_products
from ridelens.llm.word_repeats import remove_repeated_passages

TOXIC_SCORE = 0.7
GOOD_SCORE = 0.3
MAX_TOKENS = 512


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for each document, with the word vocabulary."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return encoding_digests(docs, tokenizer_file("word_bpe_49k.json")).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict for each document, judged with its source as the host."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = judge_documents(docs).drop("text")
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; a third of the documents, by a hash of the id, teaches nothing."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    grammar = learn_grammar(docs, table(spark, data_dir, "labels").filter(~held_out))
    scored = score_toxicity(docs, grammar)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "n_toxic_clauses"
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of each document; a fifth of the documents, by a hash of the id, teaches nothing."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_quality(docs, learn_quality(docs, table(spark, data_dir, "labels").filter(~held_out)))
    score = F.col("quality_score")
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= GOOD_SCORE).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and byte-level tokens of each document, and whether it exceeds the context length."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), MAX_TOKENS).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document in an order that lifts small sources: block of its source and slot."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "n_chars")
    return mix_sources(docs)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    vectors = table(spark, data_dir, "embeddings")
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of each embedding, with its squared distance to the centroid and the sums of these distances."""
    vectors, centroids = cluster_vectors(table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    centroids = centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
    return vectors.join(F.broadcast(centroids), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of each document."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that belong to passages found elsewhere, and a digest of the others."""
    docs = remove_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that belong to strings found elsewhere, and a digest of the others."""
    docs = remove_repeated_bytes(table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
