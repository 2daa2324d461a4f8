"""The flagship job: load the record batches, then rank campuses by incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import reports as O
from blotter.plans.load import run_load
from blotter.sources.storage import new_run_dir


def top_campuses_after_load(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Which campuses have the most incidents once every record batch is loaded?"""
    result = run_load(spark, root, out=new_run_dir(spark, "flagship"))
    tables = result.tables
    return O.top_campuses(O.incidents_by_campus(tables.incidents, tables.campuses), k)
