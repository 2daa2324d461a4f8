"""Extraction of listing records from archived pages, as a Spark job.

Pages are parsed where they are read: one ``mapInArrow`` pass turns each
page's HTML into its block fields (one output row per page, so pages without
blocks still appear), and the HTML itself never crosses a shuffle. Page-level
de-duplication, campus codes and all page-run rules then run as built-in
DataFrame operations on the small parsed rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from blotter.functions.codes import code_from_number
from blotter.operators.html_blocks import FIELDS, parse_blocks
from blotter.operators.resolve import default_code_for_label
from blotter.sources.packaging import ship_package

PAGE_KEY = ["crawl_id", "campus", "page"]

# Marker text of the title field, used to recognise listing markup that no
# longer matches the block selector.
TITLE_MARKER = "field--name-title"

# Pages a Python worker holds as parsed blocks at a time, however many Spark hands it at once.
PAGES_AT_ONCE = 100

BLOCK_TYPE = StructType([StructField("block", IntegerType(), False)] + [StructField(f, StringType(), False) for f in FIELDS])

PARSED_PAGE_SCHEMA = StructType(
    [
        StructField("crawl_id", LongType(), True),
        StructField("campus", StringType(), True),
        StructField("campus_ord", IntegerType(), True),
        StructField("page", IntegerType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField("ok", BooleanType(), True),
        StructField("has_html", BooleanType(), False),
        StructField("chars", IntegerType(), True),
        StructField("has_title_marker", BooleanType(), False),
        StructField("blocks", ArrayType(BLOCK_TYPE, False), False),
    ]
)

_ARROW_BLOCK = pa.struct([pa.field("block", pa.int32(), False)] + [pa.field(f, pa.string(), False) for f in FIELDS])


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield _parse_batch(batch.slice(start, PAGES_AT_ONCE))


def _parse_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    blocks, chars, has_html, marker = [], [], [], []
    for html, good in zip(batch.column("html"), batch.column("ok").to_pylist()):
        text = html.as_py()
        has_html.append(text is not None)
        chars.append(len(text) if text is not None else None)
        marker.append(text is not None and TITLE_MARKER in text)
        parsed = parse_blocks(text) if (good and text is not None) else []
        blocks.append([{"block": i, **b} for i, b in enumerate(parsed)])
    return pa.RecordBatch.from_arrays(
        [
            batch.column("crawl_id"),
            batch.column("campus"),
            batch.column("campus_ord"),
            batch.column("page"),
            batch.column("fetched_at"),
            batch.column("ok"),
            pa.array(has_html, pa.bool_()),
            pa.array(chars, pa.int32()),
            pa.array(marker, pa.bool_()),
            pa.array(blocks, pa.list_(pa.field("element", _ARROW_BLOCK, False))),
        ],
        schema=pa.schema([pa.field(f.name, _arrow_type(f), f.nullable) for f in PARSED_PAGE_SCHEMA.fields]),
    )


def _arrow_type(field: StructField) -> pa.DataType:
    t = field.dataType
    if isinstance(t, LongType):
        return pa.int64()
    if isinstance(t, IntegerType):
        return pa.int32()
    if isinstance(t, StringType):
        return pa.string()
    if isinstance(t, BooleanType):
        return pa.bool_()
    if isinstance(t, TimestampType):
        return pa.timestamp("us", tz="UTC")
    return pa.list_(pa.field("element", _ARROW_BLOCK, False))


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per page copy with its parsed blocks (``PARSED_PAGE_SCHEMA``).

    Pages that failed or have no HTML get no blocks. Only the listing columns
    are read; the HTML is dropped inside the same task that parses it.
    """
    spark = pages.sparkSession
    ship_package(spark)
    cols = ["crawl_id", "campus", "campus_ord", "page", "fetched_at", "ok", "html"]
    pages = pages.select(*cols)
    if not pages.isStreaming:
        # Parsing is CPU-bound Python: a scan coarser than the cluster (a few big
        # files) is spread out first. An archive of many files is parsed in place.
        slots = spark.sparkContext.defaultParallelism
        if pages.rdd.getNumPartitions() < slots:
            pages = pages.repartition(slots)
    return pages.mapInArrow(_parse_batches, PARSED_PAGE_SCHEMA)


def distinct_parsed_pages(pages: DataFrame) -> DataFrame:
    """Parsed pages, one per (crawl_id, campus, page); exact archive copies collapse
    after parsing, so only the small parsed rows are shuffled."""
    return parse_pages(pages).dropDuplicates(PAGE_KEY)


def kept_block(block) -> F.Column:
    """A block is kept when it has a number, a reported time or a nature."""
    return (block["incident_number"] != "") | (block["reported_datetime"] != "") | (block["nature_of_incident"] != "")


def with_counts(parsed: DataFrame) -> DataFrame:
    """Add ``block_count`` (all blocks) and ``records`` (kept blocks) per page."""
    return parsed.withColumn("block_count", F.size("blocks").cast("long")).withColumn(
        "records", F.size(F.filter("blocks", kept_block)).cast("long")
    )


def page_records(parsed: DataFrame, codes: DataFrame) -> DataFrame:
    """One record per kept block: page key, block index, the six fields and campus code.

    The code is read from the number when it carries one, else it is the
    campus label's default code (the last-listed code for that name), else ''.
    """
    rows = parsed.select(*PAGE_KEY, "campus_ord", F.explode("blocks").alias("b")).select(*PAGE_KEY, "campus_ord", "b.*")
    rows = rows.where(
        (F.col("incident_number") != "") | (F.col("reported_datetime") != "") | (F.col("nature_of_incident") != "")
    )
    rows = default_code_for_label(rows, codes, "campus")
    number_code = code_from_number("incident_number")
    return rows.withColumn(
        "campus_code", F.when(number_code != "", number_code).otherwise(F.col("default_code"))
    ).drop("default_code")
