from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from starloom.llm.files import PendingFile, read_range


@pytest.fixture
def attempt(tmp_path, monkeypatch):
    """Return a function that writes a pending file, with each call simulating an attempt of the same task."""
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 3)
    )

    def write_pending_file(content):
        pending_file = PendingFile(tmp_path.as_uri())
        pending_file.append(content)
        return pending_file

    return write_pending_file


def test_retried_task_publishes_one_file(tmp_path, attempt):
    names = {attempt(b"the same").publish(".bin") for _ in range(2)}
    assert names == {path.name for path in tmp_path.iterdir()} and len(names) == 1


def test_task_attempts_are_isolated(tmp_path, attempt):
    attempt(b"lost half way")
    first = attempt(b"in one order")
    second = attempt(b"in another")
    names = first.publish(".bin"), second.publish(".bin")
    assert [read_range(tmp_path.as_uri(), name, 3, 3) for name in names] == [
        b"one",
        b"ano",
    ]
    assert len(list(tmp_path.glob("*.bin"))) == 2
