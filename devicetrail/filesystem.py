"""Path utilities for any file system available to Spark: local, HDFS or cloud storage.

This module never deletes a caller-supplied path. Only a ``PrivateLocation``, whose name was
generated by this process, can be removed.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Self

import pyarrow.fs
from pyspark.sql import SparkSession


class Location:
    """A file or directory path, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        if not str(path).strip():
            raise ValueError("a location needs a path")
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return self._hadoop_class("Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _hadoop_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    @property
    def parent(self) -> "Location":
        qualified_path = self._fs.makeQualified(self._hadoop_path)
        return Location(self.spark, qualified_path.getParent().toString())

    def for_tasks(self) -> tuple[pyarrow.fs.FileSystem, str]:
        """Return the PyArrow file system and path for accessing this location from Python tasks."""
        uri = self._fs.makeQualified(self._hadoop_path).toUri().toASCIIString()
        return pyarrow.fs.FileSystem.from_uri(uri)

    def is_open_to_tasks(self) -> bool:
        """Return whether this file system is accessible from PyArrow as well as Spark."""
        try:
            self.for_tasks()
        except (OSError, pyarrow.ArrowException):
            return False
        return True

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def require(self) -> "Location":
        """Return this location, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        return self

    def names(self) -> list[str]:
        """The names in this folder; none if it does not exist."""
        if not self.exists():
            return []
        # Each run adds a directory to a table, so fetching the names one at a time would get slow.
        paths = self._hadoop_class("FileUtil").stat2Paths(
            self._fs.listStatus(self._hadoop_path)
        )
        array_seq_class = getattr(
            self.spark._jvm, "scala.collection.immutable.ArraySeq"
        )
        listing = array_seq_class.unsafeWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in listing.split("\0") if path]

    def files(self) -> list[pyarrow.fs.FileInfo]:
        """Return this file or this directory's files, with sizes, in one non-recursive listing."""
        fs, path = self.for_tasks()
        info = fs.get_file_info(path)
        entries = (
            [info] if info.is_file else fs.get_file_info(pyarrow.fs.FileSelector(path))
        )
        return [entry for entry in entries if entry.is_file]

    def empty_files(self) -> list[str]:
        """List the names of empty files, excluding hidden files such as ``_SUCCESS``."""
        if self.is_open_to_tasks():
            names = (entry.base_name for entry in self.files() if entry.size == 0)
        else:
            empty = (
                entry
                for entry in self._entries()
                if entry.getLen() == 0 and entry.isFile()
            )
            names = (entry.getPath().getName() for entry in empty)
        return [name for name in names if not name.startswith(("_", "."))]

    def modification_times(self) -> dict[str, float]:
        """Map each entry name in this directory to its modification time in epoch seconds."""
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in self._entries()
        }

    def numbers(self, column: str) -> list[int]:
        """Return the partition values of the ``column=number`` subdirectories, sorted ascending."""
        prefix = f"{column}="
        partition_names = (name for name in self.names() if name.startswith(prefix))
        return sorted(int(name.removeprefix(prefix)) for name in partition_names)

    def _entries(self) -> list:
        return list(self._fs.listStatus(self._hadoop_path)) if self.exists() else []

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def move_to(self, target: "Location") -> Self:
        """Rename this path to ``target``, which must not exist, and return the new location."""
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        target.parent.make_folder()
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot rename {self.path} to {target.path}")
        return type(self)(self.spark, target.path)

    def private_child(self, prefix: str) -> "PrivateLocation":
        """Return a child path with a newly generated, unique name."""
        return PrivateLocation(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)


class PrivateLocation(Location):
    """A path that contains only data written by this process."""

    def touch(self) -> None:
        """Create an empty file, overwriting any existing one."""
        self._fs.create(self._hadoop_path, True).close()

    def replace_file(self, target: Location) -> None:
        """Atomically replace ``target`` with this file. A directory is never replaced."""
        if not target.exists():
            self.move_to(target)
            return
        rename_option = self._hadoop_class("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        file_context = self._hadoop_class("FileContext").getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(self._hadoop_path, target._hadoop_path, options)

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)


@contextmanager
def drafting(folder: Location) -> Iterator[PrivateLocation]:
    """Yield a staging path in ``folder`` that is hidden from readers and deleted on exit."""
    staging = folder.private_child("_draft")
    try:
        yield staging
    finally:
        staging.remove()


@contextmanager
def publishing(target: Location) -> Iterator[PrivateLocation]:
    """Yield a staging directory, and rename it to ``target`` if the block succeeds.

    Readers never see partial output, even if the writer fails. Like Spark's streaming
    checkpoints, this requires a file system with atomic rename.
    """
    if target.exists():
        raise FileExistsError(f"{target.path} already exists")
    with drafting(target.parent) as staging:
        yield staging
        staging.move_to(target)
