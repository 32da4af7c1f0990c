"""Directory listing and small-file I/O on any file system that Spark can access."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Minimal wrapper around the Hadoop FileSystem API. Table data goes through Spark instead."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def any_match(self, pattern: str) -> bool:
        return bool(self._system.globStatus(self._path(pattern)))

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, so that it resolves the same for any reader."""
        return self._system.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getLen()

    def names(self, path: str) -> list[str]:
        """Return a directory's non-hidden entry names, sorted, or ``[]`` if it does not exist."""
        if not self.exists(path):
            return []
        entries = self._system.listStatus(self._path(path))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)

    def make_temporary(self, path: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._system.mkdirs(self._path(path))
        self._system.deleteOnExit(self._path(path))

    def remove_temporary(self, path: str) -> None:
        """Delete a directory only if this application created it with ``make_temporary``."""
        if self._system.cancelDeleteOnExit(self._path(path)):
            self._system.delete(self._path(path), True)
