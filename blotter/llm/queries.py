"""The corpus operators applied to the tables of a folder, each with its production parameters."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    byte_bpe,
    decontamination,
    embedding_duplicates,
    language_id,
    license_scan,
    main_text,
    near_duplicates,
    quality,
    ranked_search,
    surrogates,
    token_counts,
    toxicity,
)

TOKEN_LIMIT = 1024
TOXIC_FROM = 0.3


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key() -> str:
    """The secret in SURROGATE_KEY; without one a new random key, so that nobody can turn surrogates back."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def held_out() -> Column:
    """A quarter of the documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 4-word shingles."""
    return near_duplicates.near_duplicate_groups(table(spark, root, "documents"), width=4, percent=85)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with the lexicon learned from the labelled documents not held out."""
    docs = table(spark, root, "documents")
    model = toxicity.train_toxicity(toxicity.labelled_texts(docs, table(spark, root, "labels").filter(~held_out())))
    scores = toxicity.toxicity_scores(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.license_notices(table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the documents not held out."""
    docs = table(spark, root, "documents")
    model = language_id.train_language_model(docs.filter(~held_out()))
    return language_id.predict_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def personal_data_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return surrogates.with_surrogates(table(spark, root, "documents"), surrogate_key())


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they pass the context limit."""
    counts = token_counts.token_counts(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items whose 10-word windows occur in each document."""
    hits = decontamination.benchmark_hits(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every archived page."""
    return main_text.extract_main_text(table(spark, root, "pages"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts and the quality verdict of every document, against references from all of them."""
    docs = table(spark, root, "documents")
    return quality.quality_verdicts(docs, quality.language_references(docs))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode_and_decode(table(spark, root, "documents"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of equal label with a cosine of 0.98 or more."""
    return embedding_duplicates.embedding_groups(table(spark, root, "embeddings"), cosine=0.98)


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.ranked_search(table(spark, root, "documents"), table(spark, root, "benchmark"), top=50)
