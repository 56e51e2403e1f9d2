"""Table snapshots and the commit markers that publish them.

Every table change writes a new, numbered snapshot listing all of the table's folders. The commit marker is
written last and publishes all snapshots in the commit atomically. Readers need only the latest snapshot and
its marker, regardless of the number of earlier commits, and never list a directory.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from cardsentry.errors import CardSentryError
from cardsentry.sources.files import Folder


@dataclass(frozen=True)
class TableSnapshot:
    """One version of a table: its data folders, tombstone (deleted key) folders and properties."""

    number: int = -1
    rows: Sequence[str] = ()
    retired: Sequence[str] = ()
    properties: Mapping[str, object] = field(default_factory=dict)


class SnapshotLog:
    """Snapshot history of the tables under ``root``."""

    def __init__(self, root: Folder):
        self._root = root
        self._commits = root / "_commits"

    def current(self, table_name: str) -> TableSnapshot | None:
        """Return the table's latest committed snapshot, or None if it has none."""
        folder = self._root / table_name / "_listings"
        latest_version = _count_numbered_files(folder) - 1
        # Only the latest snapshot can be uncommitted, because the next writer reuses its version number.
        for version in range(latest_version, max(latest_version - 2, -1), -1):
            try:
                metadata = json.loads(folder.read_text(str(version)))
            except json.JSONDecodeError:
                continue
            if metadata.pop("commit") == self._commit_of(metadata.pop("label")):
                return TableSnapshot(**metadata)
        return None

    def commit(
        self, snapshots: Mapping[str, TableSnapshot], label: str | None = None
    ) -> None:
        """Atomically make ``snapshots`` current for their tables. Each ``label`` can be committed only once."""
        commit_id = uuid.uuid4().hex
        if label and self.has_committed(label):
            raise CardSentryError(f"{label} was committed before")
        for table_name, snapshot in snapshots.items():
            metadata = asdict(snapshot) | {
                "commit": commit_id,
                "label": label or commit_id,
            }
            (self._root / table_name / "_listings").write_text(
                str(snapshot.number), json.dumps(metadata)
            )
        self._commits.write_text(label or commit_id, commit_id)

    def has_committed(self, label: str) -> bool:
        """Return whether a commit with this label succeeded."""
        return bool(self._commit_of(label))

    def _commit_of(self, label: str) -> str:
        return self._commits.read_text(label) if self._commits.has(label) else ""


def _count_numbered_files(folder: Folder) -> int:
    upper_bound = 1
    while folder.has(str(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound),
        True,
        upper_bound // 2,
        key=lambda number: not folder.has(str(number)),
    )
