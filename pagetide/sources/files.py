"""Manage small metadata files through the same Hadoop file system that Spark uses for a path."""

import json
import time
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def partition_columns(self) -> list[str]:
        """Infer the partition columns from Hive-style ``column=value`` subdirectories."""
        columns, pattern = [], "*=*"
        while statuses := self._files.globStatus(self._child(pattern)):
            name = statuses[0].getPath().getName()
            columns.append(name.partition("=")[0])
            pattern = f"{pattern.removesuffix('*=*')}{name}/*=*"
        return columns

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._files.exists(self._child(name))

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, value: Any) -> bool:
        """Atomically create a JSON file. Return False if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(value, default=str).encode())
        finally:
            stream.close()
        try:
            return not self.has(name) and self._files.rename(
                temp_path, self._child(name)
            )
        except Py4JJavaError:
            if self.has(name):
                return False
            raise

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.has(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(
                f"{name} cannot become {new_name} in {self._path.toString()}"
            )

    def date_in_order(self, names: list[str]) -> None:
        """Set increasing modification times so that file streams read the files in this order."""
        now = int(time.time())
        for age_seconds, name in enumerate(reversed(names)):
            path = self._child(name)
            mtime_ms = (now - age_seconds) * 1000
            self._files.setTimes(path, mtime_ms, -1)
            if self._files.getFileStatus(path).getModificationTime() != mtime_ms:
                raise OSError(
                    f"the file system does not let {path.toString()} be dated"
                )

    def _child(self, name: str):
        return self._path_class(self._path, name)
