"""File utilities for any file system Spark can read: local, HDFS or object storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def path_of(uri: str) -> str:
    """Decode a file URI reported by Spark into a path that Hadoop and Spark readers accept."""
    scheme, host, path, *_ = urlsplit(uri)
    return f"{scheme}:{host and '//'}{host}{unquote(path)}"


class HadoopFileSystem:
    """Wrapper around Hadoop's FileSystem API, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = spark._jvm.org.apache.hadoop.fs.Path

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def stamp(self, path: str) -> str:
        """Return a fingerprint of the file's size and modification time, to detect rewrites."""
        fs, hadoop_path = self._locate(path)
        status = fs.getFileStatus(hadoop_path)
        return f"{status.getLen()}@{status.getModificationTime()}"

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        fs, hadoop_path = self._locate(directory)
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> bool:
        """Create a file atomically by renaming a temp file. Return False if it already exists.

        HDFS atomically rejects a rename onto an existing file. On other file systems, only the
        existence check just before the rename guards against concurrent writers.
        """
        fs, target_path = self._locate(path)
        temp_path = self._path(target_path.getParent(), f".{uuid.uuid4().hex}.draft")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        return not fs.exists(target_path) and fs.rename(temp_path, target_path)

    @contextmanager
    def temporary_folder(self, parent_dir: str) -> Iterator[str]:
        """Create a temporary directory under ``parent_dir`` and delete it on exit."""
        temp_dir = f"{parent_dir}/{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield temp_dir
        finally:
            fs.delete(hadoop_path, True)
