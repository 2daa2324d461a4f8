"""Finding a record's warehouse campus.

A record names its campus twice: a code (read from the incident number, or
defaulted from the page label) and the page label itself. The code wins when
the warehouse knows it; otherwise the label is looked up in the code list,
where the last-listed code for a name is the default (so a campus with an
alias defaults to its alias).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import DEFAULT_BROADCAST_ROWS, small


def default_code_by_name(codes: DataFrame) -> DataFrame:
    """(campus_name, default_code): the code with the highest ordinal per name."""
    return codes.groupBy("campus_name").agg(F.max_by("campus_code", "ordinal").alias("default_code"))


class CampusLookup:
    """The two campus lookups (code -> id, label -> id), size-checked once and reused."""

    def __init__(self, campuses: DataFrame, codes: DataFrame):
        ids = small(campuses.select("campus_id", "campus_code"))
        self.by_code = ids.select(F.col("campus_code").alias("_code"), F.col("campus_id").alias("_by_code"))
        # One row per name whose default code is stored (codes are unique in the campus
        # table), so never more rows than the code list; that list is counted with a
        # plain scan instead of counting the grouped and joined frame.
        code_rows = codes.limit(DEFAULT_BROADCAST_ROWS + 1).count()
        self.by_label = small(
            default_code_by_name(codes)
            .join(ids, F.col("default_code") == F.col("campus_code"))
            .select(F.col("campus_name").alias("_label"), F.col("campus_id").alias("_by_label")),
            known_rows=code_rows,
        )


def resolve_campus(records: DataFrame, campuses: DataFrame | CampusLookup, codes: DataFrame | None = None) -> DataFrame:
    """Add ``campus_id`` and ``method`` ('code', 'label' or 'none').

    Expects '' instead of null in ``campus`` and ``campus_code``. Both lookups
    are joins against dimension tables, broadcast after a size check. Pass a
    ``CampusLookup`` to reuse the checked lookups across several resolutions.
    """
    lookup = campuses if isinstance(campuses, CampusLookup) else CampusLookup(campuses, codes)
    by_code, by_label = lookup.by_code, lookup.by_label
    out = (
        records.join(by_code, F.col("campus_code") == F.col("_code"), "left")
        .join(by_label, F.col("campus") == F.col("_label"), "left")
        .withColumn("campus_id", F.coalesce("_by_code", "_by_label"))
        .withColumn(
            "method",
            F.when(F.col("_by_code").isNotNull(), "code").when(F.col("_by_label").isNotNull(), "label").otherwise("none"),
        )
    )
    return out.drop("_code", "_by_code", "_label", "_by_label")


def default_code_for_label(df: DataFrame, codes: DataFrame, label_col: str = "campus") -> DataFrame:
    """Add ``default_code``: the last-listed code for the label, '' when unknown."""
    lookup = small(default_code_by_name(codes)).withColumnRenamed("campus_name", "_label_name")
    return (
        df.join(lookup, F.col(label_col) == F.col("_label_name"), "left")
        .withColumn("default_code", F.coalesce("default_code", F.lit("")))
        .drop("_label_name")
    )
