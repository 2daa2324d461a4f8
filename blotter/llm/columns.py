"""Adds the results of a Python function on one column, leaving other columns to Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import small
from blotter.sources.packaging import ship_package
from blotter.sources.storage import Scratch

# Characters a Python worker works on at a time; a longer text stands alone.
PIECE_CHARS = 2_000_000


def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The same texts in the same order, in runs of bounded length, so that results stay small in memory."""
    for batch in batches:
        run = np.cumsum([len(t) if t else 0 for t in batch]) // PIECE_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.iloc[start:end].reset_index(drop=True)


# Ids sent to every task at most, some 16 MB.
SENT_IDS = 2_000_000


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is among ``ids`` (doc_id); rows without an id stay.

    The ids go to the documents, so texts are not shuffled unless there are too many ids to send.
    """
    found = Scratch(docs.sparkSession, "rejected_ids").keep(ids.select("doc_id").distinct(), "ids")
    return docs.join(small(found, SENT_IDS), "doc_id", "left_anti").select(*docs.columns)


def with_results(docs: DataFrame, keep: list[str], column: str, function: Callable, schema: str) -> DataFrame:
    """``keep`` columns of every row, and the columns of ``schema`` that ``function`` makes.

    ``function`` takes an iterator of Series and yields a frame of equal length
    for each. Kept columns never pass through Python, so ids stay exact.
    """

    ship_package(docs.sparkSession)

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from function(pieces(batches))

    made = F.pandas_udf(apply, schema)(F.col(column)).alias("made_columns")
    return docs.select(*keep, made).select(*keep, "made_columns.*")
