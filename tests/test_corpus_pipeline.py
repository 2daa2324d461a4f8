"""The stages of the corpus pipeline keep the memory of Python workers bounded."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

import corpus_pipeline


def largest_batch(session):
    def count(batches):
        for batch in batches:
            yield pd.DataFrame({"n": [batch["text"].str.len().sum()]})

    texts = session.range(0, 4000, 1, 1).select(F.repeat(F.lit("word "), 800).alias("text"))
    return texts.mapInPandas(count, "n long").agg(F.max("n")).first()[0]


def run_stage(session, folder):
    session.createDataFrame([("a", "one two three")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = session.createDataFrame([(1, "none of these"), (2, "has one two three in it")], "doc_id long, text string")
    return [r["doc_id"] for r in corpus_pipeline.drop_benchmark_passages(session, docs, folder).collect()]


def test_stages_send_small_batches_to_python_workers(spark, tmp_path):
    session = spark.newSession()
    assert run_stage(session, str(tmp_path)) == [1]
    assert largest_batch(session) < 5_000_000


def test_a_batch_size_of_the_session_stays(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(corpus_pipeline.BATCH_SIZE, "1m")
    assert run_stage(session, str(tmp_path)) == [1]
    assert session.conf.get(corpus_pipeline.BATCH_SIZE) == "1m"
