"""Path operations on any file system configured in Spark: HDFS, object store or shared mount."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


class Location:
    """A file or directory path, with operations that Spark's readers and writers don't offer."""

    def __init__(self, spark: SparkSession, file_system, path):
        self._spark = spark
        self._file_system = file_system
        self._path = path

    @classmethod
    def of(cls, spark: SparkSession, text: str) -> "Location":
        path = spark._jvm.org.apache.hadoop.fs.Path(str(text))
        file_system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        return cls(spark, file_system, file_system.makeQualified(path))

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, self._file_system, self._path.suffix(f"/{name}"))

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or ``[]`` if the directory doesn't exist."""
        if not self.exists():
            return []
        glob_filter = self._spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        entries = self._file_system.listStatus(self._path, glob_filter)
        return sorted(entry.getPath().getName() for entry in entries)

    def arrow_uri(self) -> str | None:
        """Return this directory's Arrow URI for tasks, or warn and return None if unreachable."""
        scheme, _, rest = str(self).partition(":")
        uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
        try:
            file_system, path = fs.FileSystem.from_uri(uri)
            if file_system.get_file_info(path).type != fs.FileType.Directory:
                raise NotADirectoryError(path)
        except (pa.ArrowException, OSError) as error:
            log.warning(
                "Arrow cannot reach %s, so a slower way is taken: %r", self, error
            )
            return None
        return uri

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory, raising ``OSError`` if ``target`` already exists."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def remove(self) -> None:
        """Recursively delete a directory created by this run."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark a temporary directory created by this application for deletion on exit."""
        self._file_system.deleteOnExit(self._path)

    @contextmanager
    def staging_folder(self) -> Iterator["Location"]:
        """Yield a unique hidden subdirectory path, deleting it and its contents on exit."""
        staging = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging
        finally:
            staging.remove()
