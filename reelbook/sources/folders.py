"""File utilities built on the Hadoop file system that Spark resolves for a path."""

import json
from bisect import bisect_left
from uuid import uuid4

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Another writer committed a record after the version this change was based on."""


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str = ""):
        return self._path_class(self.child(name))

    def child(self, name: str) -> str:
        """Return the path of a file or folder inside this one."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def names(self) -> list[str]:
        """List the names of the folder's direct children in sorted order."""
        if not self.has(""):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._locate())
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_path = self._locate(f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self._fs.rename(temp_path, self._locate(name))


class TemporaryFolder(Folder):
    """A uniquely named temporary folder. This is the only kind of folder the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid4().hex}")
        self._fs.mkdirs(self._locate())
        self._fs.deleteOnExit(self._locate())

    def remove(self) -> None:
        """Delete the folder now instead of on application exit."""
        self._fs.delete(self._locate(), True)
        self._fs.cancelDeleteOnExit(self._locate())


class Journal:
    """An append-only log of immutable JSON records, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    @staticmethod
    def _file(version: int) -> str:
        return f"{version:010d}.json"

    def _lacks(self, version: int) -> bool:
        return not self._folder.has(self._file(version))

    def last_number(self) -> int:
        """Return the latest version, or 0 if empty. Uses binary search to avoid a full listing."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._lacks
            )
            - 1
        )

    def read(self, version: int) -> dict:
        return json.loads(self._folder.read_text(self._file(version)))

    def write(self, version: int, record: dict) -> None:
        if not self._folder.publish_text(
            self._file(version), json.dumps(record, indent=1)
        ):
            raise ConcurrentWriteError(
                f"record {version} of {self._folder.path} already exists"
            )
