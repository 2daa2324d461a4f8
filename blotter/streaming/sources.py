"""Streaming reads of landed tables and exactly-once micro-batch commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.schemas import SCHEMAS
from blotter.sources.storage import CommitLog


def read_stream(spark: SparkSession, root: str, name: str, max_bytes: int | None = None) -> DataFrame:
    """Stream a table as it lands under ``root``.

    ``<root>/<name>.parquet`` may be a landing folder that receives one file
    per export or crawl, or a single file; files are taken in arrival order.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # A pattern, since Spark then lists a file and a folder alike, in any file system.
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


class EpochCommits:
    """Idempotent micro-batch output: one commit record per epoch id.

    ``foreachBatch`` may run an epoch again after a restart; an epoch whose
    commit record exists is skipped, and output of an epoch that died before
    its commit sits in a folder nobody reads.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.log = CommitLog(spark, folder)
        self.spark = spark

    def done(self, epoch_id: int) -> bool:
        return any(r["version"] == epoch_id + 1 for r in self.log.records())

    def new_dir(self, epoch_id: int) -> str:
        return self.log.version_dir(epoch_id + 1)

    def commit(self, epoch_id: int, path: str, last_batch_id: int | None = None) -> None:
        self.log.commit(epoch_id + 1, path, last_batch_id=last_batch_id, note=f"epoch {epoch_id}")

    def paths(self) -> list[str]:
        return [r["path"] for r in self.log.records()]
