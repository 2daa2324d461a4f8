"""Warehouse versions as a base root plus committed deltas.

Loads only append rows, so a new version is stored as the rows each table
gained (a delta folder) plus one commit record naming it. The committed
warehouse is the base tables unioned with every committed delta in commit
order; deltas without a commit record are never read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from blotter.operators.load import STEP
from blotter.sources.schemas import SCHEMAS, WAREHOUSE_TABLES
from blotter.sources.storage import CommitLog, path_exists, write_tables
from blotter.sources.tables import Warehouse, empty_table, read_warehouse, table_path


def committed_paths(log: CommitLog) -> list[str]:
    """Distinct delta folders of the committed versions, in commit order."""
    return list(dict.fromkeys(r["path"] for r in log.records()))


def committed_deltas(spark: SparkSession, log: CommitLog, name: str) -> list[DataFrame]:
    """The committed rows of one table, one frame per delta folder.

    A folder written by a multi-batch run holds each table partitioned by
    ``STEP``; only partitions named by a commit record are read (partition
    pruning), so rows of a batch that was never committed stay invisible.
    """
    steps: dict[str, list] = {}
    for r in log.records():
        steps.setdefault(r["path"], []).append(r.get("step"))
    frames = []
    for path, parts in steps.items():
        table = f"{path}/{name}.parquet"
        if all(p is None for p in parts):
            frames.append(spark.read.schema(SCHEMAS[name]).parquet(table))
        else:
            tagged = StructType(SCHEMAS[name].fields + [StructField(STEP, LongType(), True)])
            wanted = [p for p in parts if p is not None]
            keep = F.col(STEP).isin(wanted)
            frames.append(spark.read.schema(tagged).parquet(table).where(keep).select(*SCHEMAS[name].names))
    return frames


def committed_warehouse(spark: SparkSession, root: str, log: CommitLog) -> Warehouse:
    """Base tables under ``root`` plus every committed delta of ``log``.

    Where none of the base tables exists, the warehouse starts empty. A base
    that has only some of them is damaged, and reading it fails.
    """
    if any(path_exists(spark, table_path(root, name)) for name in WAREHOUSE_TABLES):
        base = read_warehouse(spark, root).as_dict()
    else:
        base = {name: empty_table(spark, name) for name in WAREHOUSE_TABLES}
    tables = {}
    for name in WAREHOUSE_TABLES:
        parts = [base[name].select(*SCHEMAS[name].names)] + committed_deltas(spark, log, name)
        tables[name] = reduce(DataFrame.unionByName, parts)
    return Warehouse(**tables)


def append_steps(spark: SparkSession, log: CommitLog, before: Warehouse, result, batches: list[int], commit: bool = True) -> str:
    """Write a multi-batch load's added rows once, partitioned by batch, and commit one version per batch.

    ``result`` comes from ``load_steps``. Campuses seeded by the run belong to
    its first batch. All versions are committed with one record file, after
    every table is complete.
    """
    latest = log.latest()
    first = (latest["version"] if latest else 0) + 1
    path = log.version_dir(first)
    seeded = result.tables.campuses.join(before.campuses.select("campus_id"), "campus_id", "left_anti")
    tables = {
        "campuses": seeded.withColumn(STEP, F.lit(batches[0]).cast("long")),
        "incidents": result.inserted_incidents,
        "offense_types": result.new_offense_types,
        "incident_offenses": result.new_links,
    }
    for name, df in tables.items():
        df.select(*SCHEMAS[name].names, STEP).write.partitionBy(STEP).mode("errorifexists").parquet(f"{path}/{name}.parquet")
    result.outcomes.write.mode("errorifexists").parquet(f"{path}/load_outcomes.parquet")
    if commit:
        log.commit_many(
            [
                {"version": first + i, "path": path, "last_batch_id": b, "note": "batch", "step": b}
                for i, b in enumerate(batches)
            ]
        )
    return path


def append_delta(
    spark: SparkSession,
    log: CommitLog,
    before: Warehouse,
    result,
    last_batch_id: int | None = None,
    note: str = "load",
    commit: bool = True,
    version: int | None = None,
) -> str:
    """Write a load's appended rows as the next version, or as ``version``, and commit it (unless ``commit`` is False)."""
    latest = log.latest()
    version = version or (latest["version"] if latest else 0) + 1
    path = log.version_dir(version)
    seeded = result.tables.campuses.join(before.campuses.select("campus_id"), "campus_id", "left_anti")
    write_tables(
        {
            "campuses": seeded,
            "incidents": result.inserted_incidents,
            "offense_types": result.new_offense_types,
            "incident_offenses": result.new_links,
        },
        path,
    )
    result.outcomes.write.mode("errorifexists").parquet(f"{path}/load_outcomes.parquet")
    if commit:
        log.commit(version, path, last_batch_id=last_batch_id, note=note)
    return path
