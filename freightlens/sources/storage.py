"""Directory listing and small text file I/O on any Spark file system: local, HDFS or object store."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

REPLACED = "_replaced"


class FileEntry(NamedTuple):
    """A file or directory; ``modified`` is in milliseconds since the epoch."""

    name: str
    path: str
    modified: int


class ManagedDirectory(NamedTuple):
    """A directory created by this run. The library never deletes any other directory."""

    path: str
    remove: Callable[[], object]


class HadoopStorage:
    """Hadoop FileSystem wrapper that uses the Spark session's configuration and credentials."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def entries(self, folder: str) -> list[FileEntry]:
        """Return the entries of ``folder`` sorted by name, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        listing = [
            (status.getPath().getName(), status.getModificationTime())
            for status in fs.listStatus(hadoop_path)
        ]
        return [
            FileEntry(name, f"{folder}/{name}", modified)
            for name, modified in sorted(listing)
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def _require_replaceable(self, folder: str) -> None:
        """Raise ``FileExistsError`` if ``folder`` contains anything other than Spark output."""
        fs, hadoop_path = self._resolve(folder)
        if fs.exists(hadoop_path):
            spark_files = fs.globStatus(self._resolve(f"{folder}/{{part-*,_*,.*}}")[1])
            if len(spark_files) < len(fs.listStatus(hadoop_path)):
                raise FileExistsError(
                    f"{folder} holds other files and will not be replaced"
                )

    def new_folder(self, parent: str, prefix: str = "") -> ManagedDirectory:
        """Create a uniquely named directory under ``parent``."""
        path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
        return ManagedDirectory(path, lambda: fs.delete(hadoop_path, True))

    @contextmanager
    def replacing(self, folder: str) -> Iterator[str]:
        """Yield a temporary output path that replaces ``folder`` if the block succeeds.

        Until then readers see the previous contents, which are then backed up to a sibling
        ``_replaced`` directory. The swap is not atomic: it is two renames with a brief gap.
        """
        self._require_replaceable(folder)
        parent, _, name = self.absolute(folder).rpartition("/")
        temp_dir = self.new_folder(parent, "_draft-")
        try:
            yield f"{temp_dir.path}/{name}"
            backup_path = None
            if self.exists(folder):
                backup_path = f"{self.new_folder(f'{parent}/{REPLACED}').path}/{name}"
                self._rename(folder, backup_path)
            try:
                self._rename(f"{temp_dir.path}/{name}", folder)
            except BaseException:
                if backup_path:
                    self._rename(backup_path, folder)
                raise
        finally:
            temp_dir.remove()

    def _rename(self, source: str, target: str) -> None:
        fs, hadoop_path = self._resolve(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(f"Another writer has created {target}")
        if not fs.rename(self._resolve(source)[1], hadoop_path):
            raise OSError(f"Could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_atomically(self, path: str, text: str) -> None:
        """Create a file atomically, so that readers never see a partial write."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
        self.write_text(temp_path, text)
        self._rename(temp_path, path)
