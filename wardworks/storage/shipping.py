"""Distribute this package so that executors can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from wardworks.storage import paths
from wardworks.storage.scratch import create_scratch_dir

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-sources.zip"
_SHIPPING_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so it does not have to be installed on them."""
    with _SHIPPING_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            archive_path = f"{create_scratch_dir(spark, 'code')}/{_ARCHIVE_NAME}"
            paths.write_bytes(spark, archive_path, _zip_sources())
            spark.sparkContext.addPyFile(paths.to_uri(spark, archive_path))


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
