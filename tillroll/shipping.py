"""Distribute the library so Python tasks can import it on executors where it isn't installed."""

import io
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from tillroll.sources import files
from tillroll.sources.scratch import create_scratch_dir

_shipped_contexts = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source to all current and future executors, once per application."""
    with _lock:
        if spark.sparkContext not in _shipped_contexts:
            path = files.qualify_path(
                spark, f"{create_scratch_dir(spark)}/tillroll-{uuid4().hex}.zip"
            )
            files.create_file(spark, path, _zip_source())
            spark.sparkContext.addPyFile(path)
            _shipped_contexts.add(spark.sparkContext)


def _zip_source() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()
