"""Join helpers.

Dimension tables (campuses, codes, aliases, the offense type list) are small
in practice, but nothing guarantees it. ``small`` broadcasts a side only
after counting it below a row bound; above the bound the join stays a
shuffle join that adaptive execution can still convert or split for skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, known_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    Pass ``known_rows`` when the caller already holds a bound on the row count
    (for example one row per batch it is about to load), so no count job runs.
    A side aggregated from a large table is better left unhinted: its count
    would cost a pass over the table, while adaptive execution measures the
    aggregate once it is computed and broadcasts it only if it is small.
    """
    n = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
