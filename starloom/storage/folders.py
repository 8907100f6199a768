"""Hadoop FileSystem helpers for the file operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder at any path or URI that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._to_path(path)
        self._files = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return (
            self._files.exists(self._location)
            and self._files.getFileStatus(self._location).isDirectory()
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        matches = self._files.globStatus(self._to_path(self._location, pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def version(self) -> str:
        """Return a fingerprint that changes whenever a file at this path is added, removed or replaced."""
        if not self._files.exists(self._location):
            return "missing"
        return f"{self.size()} bytes at {self._files.getFileStatus(self._location).getModificationTime()}"

    def read(self, name: str) -> str | None:
        """Read a small text file, or return ``None`` if it does not exist."""
        file_path = self._to_path(self._location, name)
        if not self._files.exists(file_path):
            return None
        stream = self._files.open(file_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish(self, name: str, content: str | bytes) -> None:
        """Write a small file atomically. Never overwrites an existing file."""
        target_path = self._to_path(self._location, name)
        temp_path = self._to_path(self._location, f"_{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} was written by another process")

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file. ``new_name`` must not already exist."""
        if not self._files.rename(
            self._to_path(self._location, name), self._to_path(self._location, new_name)
        ):
            raise OSError(f"{self.path}/{name} could not be renamed to {new_name}")


class NewFolder(Folder):
    """A folder that this process is about to create. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._files.exists(self._location):
            raise FileExistsError(f"{path} already exists")

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._files.delete(self._location, True)


class TemporaryFolder(NewFolder):
    """A new, uniquely named folder under ``parent``."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
