"""Dense, ordered surrogate keys without a single-task window.

A global ``row_number()`` runs in one task, and ``monotonically_increasing_id``
alone leaves gaps. Here rows are range-partitioned on the (unique) order key
and sorted within partitions, so each partition holds one contiguous slice
of the order. The in-partition position is taken from
``monotonically_increasing_id`` (partition index in the upper bits, row
index in the lower 33), the result is written once so recomputation cannot
change it, and a tiny table of per-partition counts turns positions into
global ids. Partition sizes stay balanced whatever the key skew, because the
range bounds are sampled from the order key itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.sources.storage import materialize

_ROW_BITS = 33


def assign_ordered_ids(
    df: DataFrame,
    order: list[str],
    id_col: str,
    start: int | DataFrame,
    scratch: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... following ``order``.

    ``order`` must identify rows uniquely. ``start`` is an int or a one-row,
    one-column DataFrame holding it (so the max of an existing key can stay on
    the cluster). ``scratch`` is a fresh folder for the materialized rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    staged = materialize(staged, scratch)
    part = F.shiftright("_pos", _ROW_BITS)
    counts = staged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    if isinstance(start, DataFrame):
        offsets = offsets.crossJoin(start.select(F.coalesce(F.col(start.columns[0]), F.lit(0)).cast("long").alias("_start")))
    else:
        offsets = offsets.withColumn("_start", F.lit(int(start)).cast("long"))
    # One row per partition of this job: bounded by ``n``, safe to broadcast.
    row_in_part = F.col("_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        staged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(id_col, (F.col("_start") + F.col("_off") + row_in_part + F.lit(1)).cast("long"))
        .drop("_pos", "_part", "_off", "_start")
    )


def max_key(df: DataFrame, col: str) -> DataFrame:
    """One-row frame with the largest value of ``col`` (0 when empty)."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("long").alias("_max"))
