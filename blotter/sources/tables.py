"""Reading tables laid out as ``<root>/<name>.parquet`` with fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.schemas import SCHEMAS, WAREHOUSE_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its fixed schema; filters and projections reach the scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


@dataclass(frozen=True)
class Warehouse:
    """The four warehouse tables as DataFrames."""

    campuses: DataFrame
    incidents: DataFrame
    offense_types: DataFrame
    incident_offenses: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}


def read_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(*(read_table(spark, root, name) for name in WAREHOUSE_TABLES))
