"""Utilities for marker files, folder listings and version folders on any Hadoop-compatible file system."""

import logging
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Run ID appended to the name of every version this process writes.
_RUN = uuid.uuid4().hex[:12]


class Folder:
    """A folder on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder called ``name``."""
        return self.file_system.exists(self.hadoop_path(name))

    def list(self, pattern: str = "*") -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self.file_system.globStatus(self.hadoop_path(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small text file, such as a marker or model parameters."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write in-memory bytes to a file, overwriting it if it exists."""
        stream = self.file_system.create(self.hadoop_path(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self.file_system.open(self.hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Move a folder this job has just written to its final path, which must not exist yet."""
        self.file_system.mkdirs(target.hadoop_path().getParent())
        if target.has("") or not self.file_system.rename(
            self.hadoop_path(), target.hadoop_path()
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def hadoop_path(self, name: str = ""):
        """Return the JVM ``Path`` of this folder or of its child ``name``."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )

    @property
    def file_system(self):
        """The JVM ``FileSystem`` for this folder."""
        return self.hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())


def version_name(number: int) -> str:
    """Generate a unique version folder name that sorts by ``number`` and ends with the run ID."""
    return f"v{number:08d}-{uuid.uuid4().hex[:8]}-{_RUN}"


def remove_obsolete_versions(versions: Iterable[Folder]) -> None:
    """Delete the obsolete ``versions`` created by this run. Others are only logged, for their owner to clean up."""
    for version in versions:
        if not version.path.endswith(f"-{_RUN}"):
            log.warning("%s is obsolete, but stays until you remove it", version.path)
        elif not version.file_system.delete(version.hadoop_path(), True):
            raise OSError(f"could not remove {version.path}")
