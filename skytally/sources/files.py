"""File utilities for any file system Spark is configured to access.

Only `Scratch` paths created by the current run are ever deleted. A published directory is archived
when it is replaced, and cleanup is left to a retention policy.
"""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

from skytally.session import make_scratch_path

# Archive directory for replaced outputs. Spark's readers skip names that begin with an underscore.
SUPERSEDED_DIR = "_superseded"


class FileEntry(NamedTuple):
    """Metadata for one entry in a directory listing."""

    name: str
    path: str
    size: int
    modified: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip this entry."""
        return self.name.startswith((".", "_"))


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = self._class("fs.Path")(self.path)
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._storage = self._path.getFileSystem(self._settings)
        self._gateway = spark.sparkContext._gateway
        if is_instance_of(
            self._gateway, self._storage, "org.apache.hadoop.fs.ChecksumFileSystem"
        ):
            # Avoid writing a hidden checksum file next to every published file.
            self._storage = self._storage.getRawFileSystem()

    def _class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{name}")

    def full_path(self) -> str:
        """Return the fully qualified path, which resolves identically in other applications."""
        return self._storage.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._storage.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._storage.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._storage.getContentSummary(self._path).getLength()

    def row_groups(self) -> int:
        """Return the number of row groups in a Parquet file."""
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(self._path, self._settings)
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return reader.getRowGroups().size()

    def entries(self) -> list[FileEntry]:
        """List the directory's contents, or the file itself, sorted by name."""
        statuses = (
            (status.getPath(), status)
            for status in self._storage.listStatus(self._path)
        )
        return sorted(
            FileEntry(
                path.getName(),
                path.toString(),
                status.getLen(),
                status.getModificationTime(),
            )
            for path, status in statuses
        )

    def stamp(self) -> str:
        """Return a short fingerprint of the entries' paths, sizes and modification times."""
        return hashlib.sha256(repr(self.entries()).encode()).hexdigest()[:16]

    def data_files(self) -> list[str]:
        """Return the paths of non-empty, non-hidden entries, sorted by name."""
        return [
            entry.path for entry in self.entries() if entry.size and not entry.is_hidden
        ]

    def read_text(self) -> str | None:
        """Read a small UTF-8 file, or return None if it does not exist."""
        if not self.exists():
            return None
        with closing(self._storage.open(self._path)) as input_stream:
            return bytes(input_stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Atomically create or replace a small UTF-8 file."""
        with self.replacing() as output_stream:
            output_stream.write(text.encode())

    def copy_to(self, output_stream, skip: int = 0) -> None:
        """Copy this file to an open output stream, starting at byte offset `skip`."""
        with closing(self._storage.open(self._path)) as input_stream:
            input_stream.seek(skip)
            self._class("io.IOUtils").copyBytes(
                input_stream, output_stream, self._settings, False
            )

    def move_to(self, path: str) -> None:
        """Move this file or directory, if it exists, to an unused path on the same file system."""
        if self.exists():
            target = self._class("fs.Path")(path)
            self._storage.mkdirs(target.getParent())
            if self._storage.exists(target) or not self._storage.rename(
                self._path, target
            ):
                raise OSError(f"Could not move {self.path} to {path}.")

    def _unused_beside(self, prefix: str) -> str:
        parent = self._storage.makeQualified(self._path).getParent().toString()
        return f"{parent}/{prefix}{self._path.getName()}.{uuid.uuid4().hex}"

    def set_aside(self) -> None:
        """Archive this path, if it exists, in the sibling `SUPERSEDED_DIR`, which readers skip."""
        self.move_to(self._unused_beside(f"{SUPERSEDED_DIR}/"))

    @contextmanager
    def replacing(self) -> Iterator:
        """Yield an output stream to a hidden temporary file that replaces this file on success."""
        temp_path = self._class("fs.Path")(self._unused_beside("."))
        try:
            with closing(self._storage.create(temp_path, False)) as output_stream:
                yield output_stream
        except BaseException:
            self._storage.delete(temp_path, False)
            raise
        if not self._storage.rename(temp_path, self._path):
            self._rename_over(temp_path)

    def _rename_over(self, temp_path) -> None:
        """Rename `temp_path` to this path on file systems that require an explicit overwrite."""
        rename_enum = self._class("fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        uri = self._storage.getUri()
        file_context = self._class("fs.FileContext").getFileContext(uri, self._settings)
        file_context.rename(temp_path, self._path, options)


class Scratch(Location):
    """A unique temporary path, deleted on exit when used as a context manager.

    The path is in the shared directory by default. If `beside` is given, it is a hidden sibling
    used to stage that output.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, beside: Location | None = None
    ):
        path = (
            beside._unused_beside(f"_{prefix}.")
            if beside
            else make_scratch_path(spark, prefix)
        )
        super().__init__(spark, path)

    def remove(self) -> None:
        """Recursively delete the scratch path."""
        self._storage.delete(self._path, True)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.remove()
