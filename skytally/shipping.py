"""Distribute this package to executors for jobs whose tasks run its Python code."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from skytally.session import make_scratch_path
from skytally.sources.files import Location

_PACKAGE_ARCHIVE_NAME = "skytally-tasks.zip"


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in every Python worker, once per application.

    A package loaded from an archive is skipped, as `--py-files` has already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(_PACKAGE_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_location = Location(
        spark, f"{make_scratch_path(spark, 'code')}/{_PACKAGE_ARCHIVE_NAME}"
    )
    with archive_location.replacing() as output_stream:
        output_stream.write(buffer.getvalue())
    sc.addPyFile(archive_location.full_path())
