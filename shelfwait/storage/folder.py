"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

DRAFT_PREFIX = "_draft-"
SETTINGS_FILE = "_settings.txt"


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(self / name))

    def uri(self) -> str:
        """Return the fully qualified URI, independent of the working or warehouse directory."""
        return self._file_system.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._file_system.exists(self._location):
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._file_system.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode("utf-8"))

    def add_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._hadoop_path(self / f"{DRAFT_PREFIX}{uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._hadoop_path(self / name)):
            raise OSError(f"could not create {self / name}")

    def pin_settings(self, **settings: object) -> None:
        """Save the settings that the results depend on, or validate them against the saved ones.

        Raises:
            ValueError: if the directory was initialized with different or unknown settings.
        """
        expected = "".join(
            f"{name} = {value!r}\n" for name, value in sorted(settings.items())
        )
        if all(name.startswith(DRAFT_PREFIX) for name in self.names()):
            self.add_text(SETTINGS_FILE, expected)
        elif SETTINGS_FILE not in self or self.read_text(SETTINGS_FILE) != expected:
            raise ValueError(
                f"{self.path} was begun with other settings; use a new folder"
            )


class OwnedFolder(Folder):
    """A uniquely named directory created by this run. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._file_system.mkdirs(self._location)

    def rename(self, path: str) -> None:
        if not self._file_system.rename(self._location, self._hadoop_path(path)):
            raise OSError(f"could not create {path}")

    def discard(self) -> None:
        self._file_system.delete(self._location, True)

    def discard_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)
