"""Small-file I/O and path listing on any file system that Spark supports (HDFS, object stores, local)."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> SharedPath:
        """Create a path from a percent-encoded URI, such as one returned by `DataFrame.inputFiles`."""
        return cls(spark, unquote(uri))

    def __str__(self) -> str:
        return self._text

    def qualified(self) -> str:
        """Return the absolute path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path).getLen()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths, sorted."""
        return sorted(
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or []
        )

    def last_match(self) -> str | None:
        """Return the last path in `matches`, if any, without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._path)
        return statuses[-1].getPath().toString() if statuses else None

    def read_bytes(self, limit: int = 2**24) -> bytes:
        """Read the first `limit` bytes of the file, decompressing it if its extension matches a codec."""
        codec_factory = getattr(
            self._spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._system.getConf()).getCodec(self._path)
        raw_stream = self._system.open(self._path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return bytes(stream.readNBytes(limit))

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_text(self, text: str) -> None:
        """Create or replace a UTF-8 file."""
        with closing(self._system.create(self._path, True)) as stream:
            stream.write(text.encode())

    def publish_json(self, value: Any) -> None:
        """Create a new JSON file atomically, so readers never see a partial write."""
        temp_path = SharedPath(
            self._spark, f"{self._text.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )
        temp_path.write_text(json.dumps(value, indent=1))
        if self.exists() or not self._system.rename(temp_path._path, self._path):
            raise FileExistsError(f"{self} was written by someone else")

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths that the caller created during this run."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def create_until_exit(self) -> None:
        """Create a temporary directory that is deleted when the Spark application exits."""
        if self.exists():
            raise FileExistsError(f"{self} exists already")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
