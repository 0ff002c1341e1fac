"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Paths passed to its methods are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self._hadoop_path(self.location(path))

    def location(self, path: str) -> str:
        return f"{self.root}/{path}"

    def absolute(self) -> str:
        """Return the directory's fully qualified path, independent of the working directory."""
        return self._system.makeQualified(self._path("")).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob pattern, in ascending order."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or directory, failing if ``dst`` exists. The check and rename are not atomic."""
        dst_path = self._path(dst)
        if not self._system.exists(dst_path.getParent()):
            self._system.mkdirs(dst_path.getParent())
        if self._system.exists(dst_path) or not self._system.rename(
            self._path(src), dst_path
        ):
            raise FileExistsError(f"cannot rename {self.location(src)} to {dst}")

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories created by the current run."""
        self._system.delete(self._path(""), True)
