"""Distribution of the farelens package to Spark executors."""

import io
import os
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from farelens.files import FileSystemClient
from farelens.scratch import is_local, new_scratch_path


@cache
def ship_package(spark: SparkSession) -> None:
    """Make the library importable in Python workers, whether or not it is installed on the worker nodes."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent
    if is_local(spark):
        paths = [str(package_dir.parent), sc.environment.get("PYTHONPATH")]
        sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
        return
    if not package_dir.is_dir():
        # The package was imported from an archive already submitted with the application.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    staging_dir = new_scratch_path(spark, "code")
    fs = FileSystemClient(spark, staging_dir)
    fs.make_temporary_folder(staging_dir)
    zip_path = f"{staging_dir}/{staging_dir.rpartition('/')[2]}.zip"
    fs.write_bytes(zip_path, zip_buffer.getvalue())
    sc.addPyFile(fs.qualified(zip_path))
