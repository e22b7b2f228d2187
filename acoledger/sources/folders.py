"""Path utilities for any Hadoop-compatible file system available to the Spark session."""

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

REPLACED_MARKER = "_replaced"


class Folder:
    """A Hadoop path wrapper with file system operations that DataFrame writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self.uri.rpartition("/")[0])

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def make(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def mark(self, name: str, text: str = "") -> None:
        """Write a marker file in this folder."""
        stream = self._file_system.create((self / name)._hadoop_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_mark(self, name: str) -> str | None:
        """Return the contents of a marker file, or None if it does not exist."""
        if not (self / name).exists():
            return None
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to ``target``, which must not exist."""
        target.parent.make()
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def retire(self) -> "Folder | None":
        """Archive this folder, if it exists, to a sibling ``_replaced`` and return its new path."""
        if not self.exists():
            return None
        archived = (
            self.parent
            / REPLACED_MARKER
            / f"{self.name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        )
        self.move_to(archived)
        return archived


class OwnFolder(Folder):
    """A folder created by this process. Only owned folders can be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.make()

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)

    def own(self, name: str) -> "OwnFolder":
        """Return a child path as an owned folder, since only this process can have created it."""
        return self._also_own(self / name)

    def moved_to(self, target: Folder) -> "OwnFolder":
        """Rename this folder to ``target`` and return the new path as an owned folder."""
        self.move_to(target)
        return self._also_own(target)

    def _also_own(self, folder: Folder) -> "OwnFolder":
        owned = copy.copy(self)
        vars(owned).update(vars(folder))
        return owned


@contextmanager
def replacement(target: Folder) -> Iterator[Folder]:
    """Yield a staging path whose contents replace ``target`` if the block succeeds.

    Readers see the previous contents until the swap, and a failure rolls it back. The swap is
    not atomic: a process killed between its two renames leaves ``target`` missing until a rerun.
    Use a ``VersionedFolder`` for tables that must always be available.
    """
    staging_dir = OwnFolder(
        target.spark, (target.parent / f"_incoming-{uuid.uuid4().hex}").path
    )
    try:
        yield staging_dir / target.name
        backup = target.retire()
        try:
            (staging_dir / target.name).move_to(target)
        except BaseException:
            if backup and not target.exists():
                backup.move_to(target)
            raise
    finally:
        staging_dir.remove()
