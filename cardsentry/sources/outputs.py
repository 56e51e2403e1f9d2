"""Versioned outputs that later jobs overwrite in full, such as exports and reports.

Each version is written to a new folder and becomes visible once its publish marker exists, so a failed job
leaves the previous version intact.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession

from cardsentry.errors import MissingDataError
from cardsentry.sources.files import Folder, remove_obsolete_versions, version_name

_VERSION_GLOB = f"v{'[0-9]' * 8}-*"
_PUBLISHED = "_PUBLISHED"


class VersionedOutput:
    """An output stored as version folders under ``<directory>/<name>``."""

    def __init__(self, spark: SparkSession, directory: str, name: str):
        self._folder = Folder(spark, directory) / name

    def replace(self, write_fn: Callable[[str], None]) -> str:
        """Write a new version with ``write_fn``, publish it in place of all earlier ones, and return its path."""
        version_numbers = (
            int(name.partition("-")[0].removeprefix("v"))
            for name in self._folder.list(_VERSION_GLOB)
        )
        version_folder = self._folder / version_name(
            max(version_numbers, default=-1) + 1
        )
        write_fn(version_folder.path)
        version_folder.write_text(_PUBLISHED)
        remove_obsolete_versions(self.obsolete())
        return version_folder.path

    def is_published(self) -> bool:
        """Return whether any version has been fully written and published."""
        return self._latest() is not None

    def path(self) -> str:
        """Return the path of the latest published version."""
        if latest := self._latest():
            return (self._folder / latest).path
        raise MissingDataError(f"nothing was published in {self._folder.path}")

    def obsolete(self) -> list[Folder]:
        """Return the folders of superseded or incomplete versions."""
        latest = self._latest()
        return [
            self._folder / name
            for name in self._folder.list(_VERSION_GLOB)
            if name != latest
        ]

    def _latest(self) -> str | None:
        markers = self._folder.list(f"{_VERSION_GLOB}/{_PUBLISHED}")
        return markers[-1].partition("/")[0] if markers else None
