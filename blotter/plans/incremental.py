"""Incremental loading: record batches applied one at a time, restartable.

Loads are insert-only, so each step's new version is stored as a delta: the
rows the step appended to each table. The committed warehouse is the base
tables plus every committed delta, in commit order.

Applying batches one by one in ascending order adds the same rows as one load
over all of them, except for each batch's own ``created_at``
(``blotter.operators.load.load_steps``). So a run plans every pending batch
as one job (one scan of the records, one shuffle per rule) and writes the
added rows once, partitioned by batch; it then commits one version per batch,
naming the batch's partition, with a single commit file. A run that dies
before that file leaves partitions nobody reads, and a restart continues
after the last committed batch with a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import load as L
from blotter.sources.schemas import SCHEMAS
from blotter.sources.storage import CommitLog, new_run_dir
from blotter.sources.tables import read_table
from blotter.sources.versions import append_steps, committed_deltas, committed_warehouse


def pending_batches(spark: SparkSession, records: DataFrame, log: CommitLog) -> list[int]:
    """Batch ids after the last committed one, ascending (one row per batch reaches the driver)."""
    latest = log.latest()
    done = latest["last_batch_id"] if latest else None
    ids = records.select("batch_id").where(F.col("batch_id").isNotNull())
    if done is not None:
        ids = ids.where(F.col("batch_id") > F.lit(done))
    return [r[0] for r in ids.distinct().orderBy("batch_id").collect()]


def apply_batches(
    spark: SparkSession,
    root: str,
    records: DataFrame,
    codes: DataFrame,
    log: CommitLog,
    batches: list[int],
    commit: bool = True,
) -> str:
    """Load ``batches`` (ascending, all after the last committed one) as one job; one version per batch.

    With ``commit=False`` the rows are written but not committed, which is
    what a stop between writing and committing leaves behind.
    """
    before = committed_warehouse(spark, root, log)
    todo = records.where(F.col("batch_id").between(batches[0], batches[-1]))
    stamps = L.batch_load_times(todo, spark.conf.get("spark.sql.session.timeZone"))
    result = L.load_steps(todo, before, codes, stamps, new_run_dir(spark, "incremental_work"), batches=len(batches))
    return append_steps(spark, log, before, result, batches, commit=commit)


def run_incremental(spark: SparkSession, root: str, folder: str, max_batches: int | None = None) -> CommitLog:
    """Apply pending batches in ascending order (at most ``max_batches`` this run)."""
    log = CommitLog(spark, f"{folder}/warehouse")
    records = read_table(spark, root, "log_records")
    codes = read_table(spark, root, "campus_codes")
    todo = pending_batches(spark, records, log)
    if max_batches is not None:
        todo = todo[:max_batches]
    if todo:
        apply_batches(spark, root, records, codes, log, todo)
    return log


def inserted_incidents(spark: SparkSession, log: CommitLog) -> DataFrame:
    frames = committed_deltas(spark, log, "incidents")
    if not frames:
        return spark.createDataFrame([], SCHEMAS["incidents"])
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_batches_incrementally(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply every batch in order; returns all incident rows the steps inserted."""
    folder = out or new_run_dir(spark, "incremental_load")
    return inserted_incidents(spark, run_incremental(spark, root, folder))


def resume_load_after_stop(spark: SparkSession, root: str, k: int = 1, out: str | None = None) -> DataFrame:
    """Stop after k committed batches with the next step written but not committed,
    then restart; returns the whole incidents table after the restart."""
    folder = out or new_run_dir(spark, "resumed_load")
    log = run_incremental(spark, root, folder, max_batches=k)
    records = read_table(spark, root, "log_records")
    remaining = pending_batches(spark, records, log)
    if remaining:
        apply_batches(spark, root, records, read_table(spark, root, "campus_codes"), log, remaining[:1], commit=False)
    log = run_incremental(spark, root, folder)
    return committed_warehouse(spark, root, log).incidents
