"""Tests that exports and reports are replaced atomically and that a run only deletes directories it created."""

from pathlib import Path

import pytest

from cardsentry.errors import MissingDataError
from cardsentry.sources.outputs import VersionedOutput


def make_writer(text: str, fails: bool = False):
    def write(path: str) -> None:
        Path(path).mkdir(parents=True)
        Path(path, "part").write_text(text)
        if fails:
            raise OSError("stopped by the test")

    return write


def read_part_texts(directory: Path) -> list[str]:
    return sorted(path.read_text() for path in directory.rglob("part"))


def test_failed_replace_keeps_previous_version_and_retry_cleans_up(spark, tmp_path):
    output = VersionedOutput(spark, tmp_path, "export")
    with pytest.raises(MissingDataError):
        output.path()
    first_path = output.replace(make_writer("first"))
    with pytest.raises(OSError, match="stopped by the test"):
        output.replace(make_writer("half", fails=True))
    assert output.path() == first_path and read_part_texts(Path(first_path)) == [
        "first"
    ]
    assert output.replace(make_writer("second")) == output.path()
    assert read_part_texts(tmp_path) == ["second"]


def test_replace_preserves_directories_not_created_by_current_run(
    spark, tmp_path, start_another_run
):
    output = VersionedOutput(spark, tmp_path, "export")
    first_path = output.replace(make_writer("first"))
    make_writer("someone's notes")(tmp_path / "export/various")
    start_another_run()
    assert output.replace(make_writer("second")) == output.path()
    assert read_part_texts(tmp_path) == ["first", "second", "someone's notes"]
    assert [directory.path for directory in output.obsolete()] == [first_path]
