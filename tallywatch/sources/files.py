"""Basic file operations on any file system supported by Spark."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._is_mounted = self._system.getUri().getScheme() == "file"
        if self._is_mounted:
            # Avoid Hadoop's checksum sidecars: a file and its checksum cannot update atomically.
            self._system = self._hadoop.fs.RawLocalFileSystem()
            self._system.initialize(
                self._system.getUri(), spark._jsc.hadoopConfiguration()
            )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def size_of(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def qualified(self, path: str) -> str:
        """Qualify a path with its scheme and host so that it resolves the same on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        temp_path = f"{path}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._move(temp_path, path)

    def keep_text(self, path: str, text: str) -> None:
        """Create or overwrite a small text file via rename, so readers never see a partial write.

        The rename is atomic on mounted file systems and HDFS, so the file is never missing there.
        """
        if self.exists(path) and self.read_text(path) == text:
            return
        temp_path = f"{path}.{uuid.uuid4().hex}"
        self.create_text(temp_path, text)
        if self._is_mounted:
            # A plain rename replaces the file atomically; Rename.OVERWRITE would delete it first.
            self._move(temp_path, path)
            return
        rename_enum = self._hadoop.fs.Options.Rename
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._hadoop.fs.FileUtil.rename(
            self._system, self._path(temp_path), self._path(path), options
        )

    def remove_own(self, directory: str) -> None:
        """Recursively delete a directory.

        Use only for uniquely named directories that the caller created in this run.
        """
        self._system.delete(self._path(directory), True)

    def _move(self, temp_path: str, path: str) -> None:
        if not self._system.rename(self._path(temp_path), self._path(path)):
            raise OSError(f"could not create {path}")
