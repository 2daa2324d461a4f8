"""Hands the record batches of a stream on whole, however its files cut them up.

Export runs land in ascending ``batch_id``, but one run may fill several files,
and a micro-batch may end within it. Rows of the newest run therefore wait until
a later one has begun, or until everything that has landed is read. Jobs see
complete runs only, so grouping files differently changes no result, and copies
within a run need no state to be recognised.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.schemas import SCHEMAS
from blotter.sources.storage import CommitLog, materialize
from blotter.streaming.sources import EpochCommits, read_stream

# Data that one micro-batch reads at most; a single file may hold more.
MAX_BYTES = 50 * 2**30


class WholeBatches:
    """Reads ``log_records`` as a stream and applies a job to its complete runs, step by step.

    ``apply(records, version)`` must commit ``version`` to ``steps``, the job's
    own log, once its output is complete. A step that a restart repeats is
    applied only if it has no such commit.
    """

    def __init__(self, spark: SparkSession, folder: str, steps: CommitLog, apply: Callable[[DataFrame, int], None]):
        self.spark = spark
        self.folder = folder
        self.steps = steps
        self.apply = apply
        self.landed = EpochCommits(spark, f"{folder}/landed")

    def run(self, root: str, max_bytes: int = MAX_BYTES) -> None:
        """Read everything that has landed since the last run, and apply the job to all of it."""
        stream = read_stream(self.spark, root, "log_records", max_bytes=max_bytes)
        writer = stream.writeStream.foreachBatch(self._land).option("checkpointLocation", f"{self.folder}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()
        latest = self.landed.log.latest()
        if latest:
            self._apply_once(self._waiting(), 2 * latest["version"] + 1)

    def _waiting(self) -> DataFrame | None:
        """Landed rows of the newest run, unless an earlier call has ended with them."""
        records = self.landed.log.records()
        applied = {r["version"] for r in self.steps.records()}
        closed = max((r["version"] for r in records if 2 * r["version"] + 1 in applied), default=0)
        newest = records[-1]["last_batch_id"] if records else None
        paths = [r["path"] for r in records if r["version"] > closed and r["last_batch_id"] == newest]
        if not paths:
            return None
        rows = self.spark.read.schema(SCHEMAS["log_records"]).parquet(*[f"{p}/records.parquet" for p in paths])
        return rows.where(F.col("batch_id") == newest)

    def _land(self, batch: DataFrame, epoch_id: int) -> None:
        if self.landed.done(epoch_id):
            return
        path = self.landed.new_dir(epoch_id)
        rows = materialize(batch, f"{path}/records.parquet")
        latest = self.landed.log.latest()
        before = latest["last_batch_id"] if latest else None
        newest = max((b for b in (rows.agg(F.max("batch_id")).first()[0], before) if b is not None), default=None)
        complete = [rows.where(F.col("batch_id") < newest)] if newest is not None else []
        waiting = self._waiting() if newest != before else None
        if waiting is not None:
            complete.append(waiting)
        if complete:
            self._apply_once(reduce(DataFrame.unionByName, complete), 2 * (epoch_id + 1))
        self.landed.commit(epoch_id, path, last_batch_id=newest)

    def _apply_once(self, rows: DataFrame | None, version: int) -> None:
        if rows is None or any(r["version"] == version for r in self.steps.records()) or rows.isEmpty():
            return
        self.apply(rows, version)
