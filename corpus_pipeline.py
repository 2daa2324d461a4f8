"""Prepares the documents of a folder for training, stage by stage.

Each stage takes (spark, docs, root) and works on all rows the one before it
kept. Its result is written as Parquet and read again, so a lost executor
never costs more than the running stage.

Spark hands texts to its Python workers in batches. Both hold a whole batch at
once, so the stages keep batches small, unless the session sets a size itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import byte_bpe, decontamination, language_id, near_duplicates, surrogates
from blotter.llm.queries import held_out, surrogate_key, table, tokenizer_file
from blotter.sources.storage import materialize, new_run_dir

BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Have the session send 4 MB at a time to Python workers, not 64 MB; a size set before stays."""
    if spark.conf.get(BATCH_SIZE, None) is None:
        spark.conf.set(BATCH_SIZE, "4m")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    use_small_batches(spark)
    return language_id.known_language(docs, language_id.train_language_model(docs.filter(~held_out())))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its 5-word shingles."""
    use_small_batches(spark)
    return near_duplicates.one_per_group(docs, width=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    use_small_batches(spark)
    return decontamination.without_benchmark(docs, table(spark, root, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by surrogates; n_chars follows the new text."""
    use_small_batches(spark)
    return surrogates.replace_in_column(docs, surrogate_key()).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with the text decoded from them."""
    use_small_batches(spark)
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    decoded = byte_bpe.encode_and_decode(docs, ranks)
    return decoded.select("doc_id", "ids", F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", replace_personal_data),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the documents of ``root``."""
    docs = table(spark, root, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"{folder}/{name}")
    return docs
