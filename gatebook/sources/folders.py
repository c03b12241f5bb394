"""Folder operations on any Hadoop-compatible file system."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Folder:
    """A path wrapper for the file system operations that the DataFrame API lacks."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system().exists(self._hadoop_path())

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching the glob ``pattern``, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        entries = self._file_system().listStatus(self._hadoop_path(), glob_filter)
        return sorted(entry.getPath().getName() for entry in entries)

    def stamp(self) -> tuple[int, int] | None:
        """Return the path's modification time and size in bytes, or ``None`` if it is missing."""
        if not self.exists():
            return None
        fs = self._file_system()
        path = self._hadoop_path()
        return (
            fs.getFileStatus(path).getModificationTime(),
            fs.getContentSummary(path).getLength(),
        )

    def create(self) -> None:
        self._file_system().mkdirs(self._hadoop_path())

    def mark(self, name: str) -> None:
        """Create the empty marker file ``name`` if it does not exist."""
        self._file_system().createNewFile((self / name)._hadoop_path())

    def read_note(self, name: str) -> str | None:
        """Read the small text file ``name``, or return ``None`` if it is missing."""
        if not (self / name).exists():
            return None
        with closing(self._file_system().open((self / name)._hadoop_path())) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_note(self, name: str, text: str) -> None:
        """Write ``text`` to the small file ``name``, overwriting any existing content."""
        with closing(
            self._file_system().create((self / name)._hadoop_path())
        ) as stream:
            stream.write(text.encode())

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not exist."""
        self._file_system().mkdirs(target._hadoop_path().getParent())
        if target.exists() or not self._file_system().rename(
            self._hadoop_path(), target._hadoop_path()
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only for scratch folders created and populated by this process."""
        self._file_system().delete(self._hadoop_path(), True)

    def remove_on_exit(self) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._file_system().deleteOnExit(self._hadoop_path())

    @contextmanager
    def publishing(self, name: str) -> Iterator["Folder"]:
        """Yield a hidden staging folder and rename it to ``name`` on success.

        The commit is atomic for readers. Partial output from an interrupted writer stays hidden.
        """
        target = self / name
        if target.exists():
            raise FileExistsError(f"{target.path} is already published")
        staging = self / f"_staging-{uuid.uuid4().hex}"
        yield staging
        staging.move_to(target)
        logger.info("published %s", target.path)

    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())
