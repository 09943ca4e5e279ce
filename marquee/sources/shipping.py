"""Distribute the library's code to the executors."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from marquee.sources.folders import create_bytes, scratch_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in the executors' Python workers, whether or not it is installed there."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parents[1]
        if package_dir.is_dir():
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for module_path in package_dir.rglob("*.py"):
                    archive.writestr(
                        module_path.relative_to(package_dir.parent).as_posix(),
                        module_path.read_bytes(),
                    )
            zip_path = f"{scratch_folder(spark, 'code')}/marquee-tasks.zip"
            create_bytes(spark, zip_path, zip_buffer.getvalue())
            spark.sparkContext.addPyFile(zip_path)
        _shipped_contexts.add(spark.sparkContext)
