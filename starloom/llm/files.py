"""Task-side I/O for custom file formats on a file system shared by all executors.

A task may run more than once, so it never writes directly to the final path. It writes a hidden temporary
file, then renames it to a name that includes a content digest. Readers get file names from a manifest that
Spark commits, so they never see output from a failed task attempt.
"""

import re
from uuid import uuid4

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from starloom.storage.scratch import get_checkpoint_dir


class CorruptDataError(ValueError):
    """Raised when stored bytes do not match their checksum."""


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(folder_uri)
    return filesystem.open_input_file(f"{path}/{name}")


def read_range(folder_uri: str, name: str, offset: int, length: int) -> bytes:
    """Read ``length`` bytes from a file, starting at ``offset``."""
    with open_file(folder_uri, name) as file:
        return file.read_at(length, offset)


class PendingFile:
    """An uncommitted file being written by the current task."""

    def __init__(self, folder_uri: str):
        self._system, self._folder = _resolve_filesystem(folder_uri)
        self._system.create_dir(self._folder)
        self._path = f"{self._folder}/_{uuid4().hex}"
        self._stream = self._system.open_output_stream(
            self._path, compression=None, buffer_size=1 << 20
        )
        self._digest = xxhash.xxh3_64()
        self.size = 0

    def append(self, content: bytes) -> dict[str, int]:
        """Append bytes and return their ``offset`` and ``length``."""
        self._stream.write(content)
        self._digest.update(content)
        self.size += len(content)
        return {"offset": self.size - len(content), "length": len(content)}

    def publish(self, suffix: str) -> str:
        """Close and commit the file, and return its final name."""
        self._stream.close()
        name = (
            f"{TaskContext.get().partitionId():06d}-{self._digest.hexdigest()}{suffix}"
        )
        # An earlier attempt may have published the same bytes, and not all file systems overwrite on rename.
        if self._system.get_file_info(f"{self._folder}/{name}").is_file:
            self._system.delete_file(self._path)
        else:
            self._system.move(self._path, f"{self._folder}/{name}")
        return name


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
