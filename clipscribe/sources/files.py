"""Read and write small files on any file system that Spark can access."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder identified by a path or URI. Methods take names relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def json_names(self, subfolder: str) -> list[str]:
        """List the names of the JSON files in a subfolder, without their extension."""
        if not (statuses := self._files.globStatus(self._path(f"{subfolder}/*.json"))):
            return []
        # Fetch the listing from the JVM as a single string to avoid one Py4J call per file.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return re.findall(r"([^/]+)\.json[,}]", listing)

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._path(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json_once(self, name: str, value: Any) -> Any:
        """Atomically write the JSON file if it does not exist, and return the stored value."""
        if self.exists(name):
            return self.read_json(name)
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(name)):
            raise OSError(
                f"could not create {self / name}; is another run writing there?"
            )
        return value

    def make_temporary(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted when the Spark application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._path(name))
        self._files.deleteOnExit(self._path(name))
        return self / name

    def _path(self, name: str) -> Any:
        return self._new_path(self / name)
