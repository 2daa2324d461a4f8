"""Files written and read by the tasks that hold or need their contents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from blotter.sources.packaging import ship_package
from blotter.sources.storage import materialize, new_run_dir

# Files that one task reads, and that a Python worker holds at a time.
FILES_PER_TASK = 5_000
FILES_AT_ONCE = 100


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or of an address such as ``hdfs://``, ``s3://`` or ``file://``, and the path in it."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write each row of (subfolder, file name, text) as a UTF-8 file below ``folder``; yields how many per batch."""
    files, top = _file_system(folder)
    made: set[str] = set()
    for batch in batches:
        for row in zip(*batch.columns):
            subfolder, name, text = (value.as_py() for value in row)
            if subfolder not in made:
                files.create_dir(f"{top}/{subfolder}", recursive=True)
                made.add(subfolder)
            with files.open_output_stream(f"{top}/{subfolder}/{name}") as out:
                out.write(text.encode())
        yield pa.RecordBatch.from_pydict({"files": pa.array([batch.num_rows], pa.int64())})


def read_files(spark: SparkSession, folder: str, suffix: str, below: bool) -> DataFrame:
    """(path, text) of every UTF-8 file in ``folder`` whose name ends in ``suffix``; with ``below`` also of those in its subfolders.

    Tasks list the subfolders and read the files, so the driver never holds more
    than the names of the subfolders, and many small files make few tasks.
    """
    ship_package(spark)
    files, top = _file_system(folder)
    inside = [i.path for i in files.get_file_info(fs.FileSelector(top, allow_not_found=True)) if i.type == fs.FileType.Directory] if below else []
    places = [(top, False), *[(path, True) for path in inside]]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = _file_system(folder)[0]
        for batch in batches:
            for place in batch.to_pylist():
                found = store.get_file_info(fs.FileSelector(place["path"], allow_not_found=True, recursive=place["below"]))
                yield pa.RecordBatch.from_pydict({"path": pa.array([i.path for i in found if i.is_file and i.path.endswith(suffix)], pa.string())})

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = _file_system(folder)[0]
        for batch in batches:
            for start in range(0, batch.num_rows, FILES_AT_ONCE):
                paths = batch.column("path").slice(start, FILES_AT_ONCE)
                texts = []
                for path in paths.to_pylist():
                    with store.open_input_stream(path) as file:
                        texts.append(file.read().decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays([paths, pa.array(texts, pa.string())], ["path", "text"])

    slots = spark.sparkContext.defaultParallelism
    listing = spark.createDataFrame(places, "path string, below boolean").repartition(min(len(places), 4 * slots))
    names = materialize(listing.mapInArrow(listed, "path string"), f"{new_run_dir(spark, 'file_names')}/names")
    tasks = max(slots, -(-names.count() // FILES_PER_TASK))
    return names.repartition(tasks).mapInArrow(contents, "path string, text string")
