"""Minimal Hadoop FileSystem wrappers that work on any storage supported by Spark."""

import os
from uuid import uuid4

from pyspark.sql import SparkSession

_OBJECT_STORES = ("gs", "s3", "s3a")


class Location:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None for remote storage."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the entries in this directory."""
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. With concurrent writers, all but one get FileExistsError.

        A local rename would overwrite the target, so the temporary file is hard-linked instead. Object stores lack
        atomic renames but only expose complete objects, so they are written directly with overwrite disabled.
        """
        scheme = self._files.getUri().getScheme()
        if self.exists():
            raise FileExistsError(str(self))
        if scheme in _OBJECT_STORES:
            self._write_new(text)
            return
        temp_path = Location(self._spark, f"{self}.{uuid4().hex}.draft")
        temp_path._write_new(text)
        try:
            if scheme == "file":
                os.link(
                    *(
                        self._files.makeQualified(file._path).toUri().getPath()
                        for file in (temp_path, self)
                    )
                )
            elif not self._files.rename(temp_path._path, self._path):
                raise FileExistsError(str(self))
        finally:
            self._files.delete(temp_path._path, False)

    def _write_new(self, text: str) -> None:
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedFolder(Location):
    """A new, uniquely named directory. Only this class exposes deletion, which protects existing data."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        super().__init__(spark, f"{parent_dir}/farelens-{uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
