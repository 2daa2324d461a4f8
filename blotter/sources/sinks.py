"""CSV and JSON sources and sinks, snapshots and atomic publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from blotter.sources.schemas import RECORD_FIELDS, SCHEMAS
from blotter.sources.storage import CommitLog, read_tables_if_present, write_tables

# CSV dialect of the exports: header line, fields quoted only when they hold a
# comma, quote or newline, quotes doubled, null and '' both an empty field,
# values never trimmed.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true"}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def export_csv(spark: SparkSession, tables: dict[str, DataFrame], folder: str, suffix: str = "") -> DataFrame:
    """Write each table as a CSV data set ``<folder>/<name><suffix>`` and report rows written.

    Counts come from reading each CSV back, and must equal the source counts.
    """
    rows = []
    for name, df in tables.items():
        target = f"{folder}/{name}{suffix}"
        write_csv(df, target)
        written = spark.read.schema(df.schema).options(**CSV_READ_OPTIONS).csv(target).count()
        expected = df.count()
        if written != expected:
            raise RuntimeError(f"CSV export of {name} read back {written} rows, expected {expected}")
        rows.append((f"{name}{suffix}", written))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


# One scraper export: a JSON array of record objects with these text fields.
RECORD_ARRAY = ArrayType(StructType([StructField(f, StringType(), True) for f in RECORD_FIELDS]))


def read_records_json(spark: SparkSession, path: str, batch_id: int, scraped_at=None) -> DataFrame:
    """Records of one scraper export, a UTF-8 JSON array of objects, in array order.

    Returns ``log_records`` rows: ``seq`` is the 0-based position in the
    array, missing keys and nulls read as null, and ``scraped_at`` is the
    given time (null when absent). An array is one JSON value, so the file is
    read whole by one task; exports landed as JSON Lines are read with
    ``spark.read.json`` instead and split freely.
    """
    text = spark.read.text(path, wholetext=True)
    rows = text.select(F.posexplode(F.from_json("value", RECORD_ARRAY)).alias("seq", "r"))
    return rows.select(
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.col("seq").cast("long"),
        *[F.col(f"r.{f}").alias(f) for f in RECORD_FIELDS],
        F.lit(scraped_at).cast("timestamp").alias("scraped_at"),
    )


JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_records_json(records: DataFrame, path: str) -> None:
    """Records as JSON Lines, UTF-8, non-ASCII text unescaped, one object per record, nulls and fractions of seconds kept."""
    records.write.mode("errorifexists").options(encoding="UTF-8", ignoreNullFields="false", timestampFormat=JSON_TIME_FORMAT).json(path)


def snapshot(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> bool:
    """Write an immutable snapshot; returns False (writing nothing) if one already exists.

    Each attempt writes to a folder of its own, which its commit record names, so
    what a crashed attempt left behind is never part of a snapshot.
    """
    log = CommitLog(spark, folder)
    if log.latest():
        return False
    path = log.version_dir(1)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}.parquet")
    log.commit(1, path, note="snapshot")
    return True


def read_snapshot(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """Those of the named tables that the snapshot under ``folder`` holds."""
    return read_tables_if_present(spark, CommitLog(spark, folder).latest()["path"], names)


def publish(spark: SparkSession, tables: dict[str, DataFrame], folder: str, note: str = "publish") -> str:
    """Write all tables as the next version under ``folder``; switch readers only after all succeed."""
    log = CommitLog(spark, folder)
    latest = log.latest()
    version = (latest["version"] if latest else 0) + 1
    path = log.version_dir(version)
    write_tables(tables, path)
    log.commit(version, path, note=note)
    return path


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    latest = CommitLog(spark, folder).latest()
    if latest is None:
        raise FileNotFoundError(f"nothing published under {folder}")
    return spark.read.schema(SCHEMAS[name]).parquet(f"{latest['path']}/{name}.parquet")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) for each table, computed on the cluster."""
    frames = [df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
