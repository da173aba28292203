"""Binary file I/O on shared storage for Spark tasks.

Each task attempt writes uniquely named files and lists them in a manifest, which Spark commits as
Parquet. Files from failed or duplicate attempts never appear in a manifest and are never read.
"""

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.table import Table
from tillroll.sources.warehouse import Warehouse


def create_unique_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file; return its path relative to `folder` and an output stream."""
    filesystem, root = _locate(folder)
    filesystem.create_dir(f"{root}/data")
    relative_path = f"data/{uuid.uuid4().hex}{suffix}"
    return relative_path, filesystem.open_output_stream(
        f"{root}/{relative_path}", compression=None
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads, given its URI or absolute path."""
    filesystem, location = _locate(path)
    return filesystem.open_input_file(location)


def commit_manifest(files: DataFrame, folder: str, manifest: Table) -> None:
    """Run the job that writes `files` and commit them to the manifest.

    A failed write can be retried in the same folder, but a committed one is never overwritten.
    """
    if is_committed(files.sparkSession, folder, manifest):
        raise FileExistsError(f"A manifest already exists in {folder}")
    Warehouse(files.sparkSession, folder).replace(manifest, files)


def is_committed(spark: SparkSession, folder: str, manifest: Table) -> bool:
    """Return whether `folder` has a committed manifest."""
    return Warehouse(spark, folder).exists(manifest)


def read_manifest(spark: SparkSession, folder: str, manifest: Table) -> DataFrame:
    """Read the manifest in `folder`, raising `MissingTableError` if none has been committed."""
    return Warehouse(spark, folder).read(manifest)


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve the filesystem and path. Spark paths have a URI scheme but are not URL-encoded."""
    return FileSystem.from_uri(path if path.startswith("/") else quote(path, "/:@"))
