"""Make the library available to the Python workers of a session."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from loadgate.sources.location import Location
from loadgate.sources.scratch import app_scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the workers as a zip, so they can import it without installing it."""
    if spark.sparkContext.applicationId in _shipped_app_ids:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
    zip_location = Location(spark, f"{app_scratch_path(spark, 'library')}.zip")
    zip_location.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(str(zip_location))
    _shipped_app_ids.add(spark.sparkContext.applicationId)
