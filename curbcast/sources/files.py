"""File operations using the Hadoop FileSystem API, for local disks, HDFS and object stores."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the Hadoop file systems available to a Spark session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._hadoop = self._jvm.org.apache.hadoop.fs

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._hadoop.Path(path)
        fs = hadoop_path.getFileSystem(self._conf)
        return fs, fs.makeQualified(hadoop_path)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, so that the path resolves the same way on every node."""
        return self._resolve(path)[1].toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        entry_names = (
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def make_folder(self, directory: str) -> None:
        fs, hadoop_path = self._resolve(directory)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        fs, target_path = self._resolve(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        if not fs.rename(self._hadoop.Path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def read_record(self, path: str) -> dict[str, Any]:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_record(self, path: str, record: dict[str, Any]) -> None:
        self.write_bytes(path, json.dumps(record).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing to a staging path and renaming it."""
        staging_path = _staging_path(path)
        fs, hadoop_path = self._resolve(staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(staging_path, path)

    def folder_until_exit(self, parent: str) -> str:
        """Create a temporary directory under ``parent`` that is deleted when the application exits."""
        temp_dir = posixpath.join(parent, f"run-{uuid.uuid4().hex[:12]}")
        fs, hadoop_path = self._resolve(temp_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return temp_dir

    @contextmanager
    def staging_beside(self, path: str) -> Iterator[str]:
        """Yield a unique hidden staging path next to ``path`` and delete it when the context exits."""
        staging_dir = _staging_path(path)
        try:
            yield staging_dir
        finally:
            fs, hadoop_path = self._resolve(staging_dir)
            fs.delete(hadoop_path, True)

    def write_single_file(self, path: str, write_fn: Callable[[str], None]) -> None:
        """Create or overwrite ``path`` with the single part file that ``write_fn`` writes to a staging directory."""
        with self.staging_beside(path) as staging_dir:
            write_fn(staging_dir)
            (part_file,) = self.names(staging_dir)
            _, source = self._resolve(f"{staging_dir}/{part_file}")
            _, target = self._resolve(path)
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                target.toUri(), self._conf
            )
            context.rename(source, target, options)


def _staging_path(path: str) -> str:
    return posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_draft-{uuid.uuid4().hex}"
    )
