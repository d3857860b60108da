"""File utilities built on the Hadoop FileSystem API, so paths resolve exactly as in Spark."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system the session can access. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def path(self, relative_path: str) -> str:
        return f"{self.uri}/{relative_path}"

    def names_in(self, relative_path: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        subdir = self._locate(relative_path)
        if not self._fs.exists(subdir):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(subdir)
        )

    def read_json(self, relative_path: str) -> Any:
        stream = self._fs.open(self._locate(relative_path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, relative_path: str, value: Any) -> None:
        """Atomically create a JSON file. Raise `FileExistsError` rather than overwrite one."""
        target_path = self._locate(relative_path)
        temp_path = self._locate(f"{relative_path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"another writer has created {self.path(relative_path)}"
            )

    def remove(self, relative_path: str) -> None:
        self._fs.delete(self._locate(relative_path), True)

    def _locate(self, relative_path: str) -> Any:
        return self._new_path(self.path(relative_path))
