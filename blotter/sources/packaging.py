"""Makes this package importable in Spark's Python workers."""

from __future__ import annotations

import os
import tempfile
import weakref
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: weakref.WeakSet = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per Spark context.

    Jobs whose functions run in Python workers call it first, so they also work
    where only the driver has the package on its path.
    """
    sc = spark.sparkContext
    if sc in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    folder = tempfile.mkdtemp(prefix="blotter-pyfiles-")
    archive = os.path.join(folder, "blotter.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("blotter", os.path.relpath(full, pkg_dir)))
    # Spark serves the archive from this path for the life of the context.
    sc.addPyFile(archive)
    _SHIPPED.add(sc)
