"""File access from within Spark tasks, using PyArrow file systems."""

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from linemill.sources.folders import Location, resolve_location

HADOOP_PREFIX = "spark.hadoop."
# Maps Hadoop S3A config keys to PyArrow S3FileSystem options.
S3_OPTIONS = {
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
}


@dataclass(frozen=True)
class TaskFolder:
    """A folder and the session's Hadoop settings, serializable for use in tasks. Paths are relative to the folder."""

    location: Location
    settings: dict[str, str] = field(repr=False)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "TaskFolder":
        """Create a ``TaskFolder`` for the existing folder at ``path``."""
        hadoop_conf = [
            pair
            for pair in spark.sparkContext.getConf().getAll()
            if pair[0].startswith(HADOOP_PREFIX)
        ]
        settings = {
            key.removeprefix(HADOOP_PREFIX): value for key, value in hadoop_conf
        }
        return cls(resolve_location(spark, path), settings)

    @cached_property
    def file_system(self) -> fs.FileSystem:
        """The PyArrow file system client, created lazily in each task."""
        scheme, authority, _ = self.location
        uri = urlsplit(f"{scheme}://{authority}/")
        if scheme == "hdfs":
            return fs.HadoopFileSystem(
                uri.hostname or "default", uri.port or 0, extra_conf=self.settings
            )
        if scheme in ("s3", "s3a"):
            options = {
                name: self.settings[key]
                for key, name in S3_OPTIONS.items()
                if key in self.settings
            }
            return fs.S3FileSystem(**options)
        return fs.FileSystem.from_uri(uri.geturl())[0]

    def absolute(self, path: str) -> str:
        """Return the absolute path that the client expects. For object stores, it starts with the bucket."""
        scheme, authority, folder = self.location
        bucket = "" if scheme in ("file", "hdfs") else authority.partition("@")[0]
        return f"{bucket}{folder.rstrip('/')}/{path}"

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random access to its raw bytes."""
        return self.file_system.open_input_file(self.absolute(path))

    def entries(self, folder: str) -> Iterator[fs.FileInfo]:
        """Yield the direct children of a subfolder.

        Local or mounted file systems stream entries whose ``size`` is None; call ``describe`` to get it. Other
        PyArrow clients list the folder in a single call that includes sizes.
        """
        if self.location.scheme != "file":
            yield from self.file_system.get_file_info(
                fs.FileSelector(self.absolute(folder))
            )
            return
        with os.scandir(self.absolute(folder)) as dir_entries:
            for entry in dir_entries:
                yield fs.FileInfo(
                    entry.path,
                    fs.FileType.Directory if entry.is_dir() else fs.FileType.File,
                )

    def describe(self, path: str) -> fs.FileInfo:
        """Return the file type, size and modification time of ``path``."""
        return self.file_system.get_file_info(self.absolute(path))
