"""Distribute this library to executors so their Python workers can import it."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import SparkSession

from roadledger.sources import files
from roadledger.sources.scratch import get_application_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_applications: set[str] = set()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and call ``addPyFile`` once per application. Skip if running from an archive (already shipped)."""
    with _lock:
        if (
            spark.sparkContext.applicationId in _shipped_applications
            or not _PACKAGE_DIR.is_dir()
        ):
            return
        with ZipFile(buffer := BytesIO(), "w", strict_timestamps=False) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        path = f"{get_application_folder(spark)}/{_PACKAGE_DIR.name}-modules.zip"
        files.write_bytes_atomic(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_applications.add(spark.sparkContext.applicationId)
