"""Where jobs write: a shared work folder, versioned table sets and commit logs.

Parquet tables cannot be updated in place, so every load or cleanup writes a
complete new version of its tables into a fresh folder and then appends one
small commit record. Readers only ever open versions that have a commit
record, so a job that dies half way leaves nothing visible, and a retry
simply writes the next version again.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from blotter.sources.schemas import SCHEMAS

COMMIT_SCHEMA = StructType(
    [
        StructField("version", LongType(), False),
        StructField("path", StringType(), False),
        StructField("last_batch_id", LongType(), True),
        StructField("note", StringType(), True),
        # Set when a version is one batch's rows of a delta shared by several versions.
        StructField("step", LongType(), True),
    ]
)


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    When the setting is absent and Spark runs in local mode, a private folder
    is created and registered; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="blotter-work-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job under the shared work folder."""
    return f"{work_root(spark)}/blotter/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame once and read it back, cutting its lineage.

    Used where a result feeds several later steps or must stay identical
    when recomputed (for example after generated ids).
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one run, in a fresh folder under the shared work folder.

    ``drop`` deletes a table after its last use, so a long job never holds all
    its steps on disk at once. It only knows tables that this run has written.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self.folder = new_run_dir(spark, job)
        self._written: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back, cutting its lineage."""
        path = f"{self.folder}/{len(self._written):03d}_{name}"
        self._written[name] = path
        return materialize(df, path)

    def keep_parts(self, parts: Iterable[DataFrame], name: str) -> DataFrame:
        """Write frames of equal columns one after another and read them as one table.

        The shuffle files of a part are removed while the next one runs, so the
        disk never holds those of all parts at once.
        """
        path = f"{self.folder}/{len(self._written):03d}_{name}"
        self._written[name] = path
        schema = None
        for number, part in enumerate(parts):
            schema = part.schema
            part.write.mode("errorifexists").parquet(f"{path}/{number:03d}")
            del part
            self.release_shuffles()
        return self._spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)

    def release_shuffles(self) -> None:
        """Have Spark remove the shuffle files of finished steps, which it does once the driver's JVM has collected their plans."""
        self._spark.sparkContext._jvm.System.gc()

    def drop(self, *names: str) -> None:
        """Delete tables that no unfinished step reads any more, and the shuffle files of finished steps."""
        for name in names:
            path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._written[name])
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self.release_shuffles()


def write_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Write a set of tables as ``<folder>/<name>.parquet``; fails if any exists."""
    for name, df in tables.items():
        df.select(*SCHEMAS[name].names).write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")


class CommitLog:
    """Append-only log of committed versions of a table set under one folder.

    ``<folder>/versions/<n>/`` holds version n; ``<folder>/commits/<n>-<id>/``
    is its commit record, written only after every table of the version is
    complete. Version folders without a commit record are ignored, and a commit
    that was cut short never stands in the way of the next one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._records: list[dict] | None = None

    def version_dir(self, version: int) -> str:
        return f"{self.folder}/versions/{version:08d}-{uuid.uuid4().hex[:8]}"

    def commits(self) -> DataFrame:
        path = f"{self.folder}/commits"
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").json(path)

    def records(self) -> list[dict]:
        """All commit records in version order (one small read, then kept in memory).

        One writer owns a log at a time, so records it appends are tracked
        without reading the log again.
        """
        if self._records is None:
            rows = self.commits().orderBy("version").collect()
            self._records = [r.asDict() for r in rows]
        return self._records

    def latest(self) -> dict | None:
        """The newest committed version as a dict, or None."""
        recs = self.records()
        return recs[-1] if recs else None

    def commit(self, version: int, path: str, last_batch_id: int | None = None, note: str | None = None) -> None:
        self.commit_many([{"version": version, "path": path, "last_batch_id": last_batch_id, "note": note}])

    def commit_many(self, records: list[dict]) -> None:
        """Commit consecutive versions with one record file, so they become visible together.

        Each record has ``version``, ``path`` and optionally ``last_batch_id``,
        ``note`` and ``step``.
        """
        rows = [dict({"last_batch_id": None, "note": None, "step": None}, **r) for r in records]
        frame = self.spark.createDataFrame([tuple(r[f] for f in COMMIT_SCHEMA.names) for r in rows], COMMIT_SCHEMA)
        frame.coalesce(1).write.mode("errorifexists").json(f"{self.folder}/commits/{rows[0]['version']:08d}-{uuid.uuid4().hex[:8]}")
        self.records().extend(rows)


def _exists(spark: SparkSession, path: str) -> bool:
    if "://" not in path or path.startswith("file:"):
        return os.path.exists(path.removeprefix("file:"))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's file system."""
    return _exists(spark, path)


def read_tables_if_present(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    out = {}
    for name in names:
        path = f"{folder}/{name}.parquet"
        if _exists(spark, path):
            out[name] = spark.read.schema(SCHEMAS[name]).parquet(path)
    return out
