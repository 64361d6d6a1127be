"""Access small control files, such as specs and commit records, on any Hadoop file system."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any, NamedTuple, Self

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """File metadata. ``is_hidden`` marks files that Spark skips due to a leading underscore."""

    path: str
    modified_millis: int
    size: int
    is_hidden: bool


def generate_timestamped_name() -> str:
    """Return a file or folder name based on the current UTC time that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only ``path``."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def is_data_name(name: str) -> bool:
    """Return whether a file or folder with this name may hold data; see ``Location.files``."""
    return not re.fullmatch(r"\..*|_[^.]*", name)


class Location:
    """A path on the Hadoop file system given by its URI scheme, or on the cluster's default."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        unqualified = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._spark = spark
        self._fs = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, other: str) -> Self:
        """Resolve ``other`` against this folder. An absolute path is used as is."""
        child = self._spark._jvm.org.apache.hadoop.fs.Path(self._path, other)
        return type(self)(self._spark, child.toString())

    @property
    def parent(self) -> Self:
        return type(self)(self._spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> Iterator[str]:
        """Yield this folder's entry names, this file's name, or nothing if the path is missing."""
        if self.exists():
            yield from (
                entry.getPath().getName() for entry in self._entries(self._path)
            )

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def check_can_be_folder(self) -> None:
        """Raise if this path, or its nearest existing ancestor, is a file."""
        if self.exists():
            if not self.is_folder():
                raise NotADirectoryError(str(self))
        elif not self._path.isRoot():
            self.parent.check_can_be_folder()

    def matches(self) -> Iterator[str]:
        """Expand this path as a glob and return the matching file and folder paths."""
        return (
            match.getPath().toString()
            for match in self._fs.globStatus(self._path) or ()
        )

    def files(self) -> Iterator[FileEntry]:
        """Recursively yield the files at this path or glob, including empty files.

        Skips names that conventionally hold no data: those that start with a dot, and those that
        start with an underscore and have no extension, such as ``_SUCCESS`` and ``_temporary``.
        """
        for match in self._fs.globStatus(self._path) or ():
            yield from self._files_at(match, match.getPath().toString())

    def _files_at(
        self, status: Any, path: str, is_hidden: bool = False
    ) -> Iterator[FileEntry]:
        if status.isFile():
            is_hidden |= path.rpartition("/")[2].startswith("_")
            yield FileEntry(
                path, status.getModificationTime(), status.getLen(), is_hidden
            )
            return
        for entry in self._entries(status.getPath()):
            child_path = entry.getPath().toString()
            name = child_path.rpartition("/")[2]
            if is_data_name(name):
                yield from self._files_at(
                    entry, child_path, is_hidden or name.startswith("_")
                )

    def first_file_pattern(self) -> str | None:
        """Return a glob matching only the first non-empty, non-hidden file at this path, if any."""
        readable_paths = (
            file.path for file in self.files() if file.size and not file.is_hidden
        )
        return next(map(literal_glob, readable_paths), None)

    def _entries(self, folder: Any) -> Iterator[Any]:
        entries = self._fs.listStatusIterator(folder)
        while entries.hasNext():
            yield entries.next()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode("utf-8"))

    def rename_to(self, target: Self) -> None:
        """Rename the file or folder in a single operation, without overwriting ``target``."""
        target.parent.make_folder()
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot rename {self} to {target}")

    def copy_to(self, target: Self) -> None:
        """Copy the file to a path that does not exist yet."""
        hadoop_conf = self._spark._jsc.hadoopConfiguration()
        copy = self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(self._fs, self._path, target._fs, target._path, False, False, hadoop_conf)

    @contextmanager
    def transient(self) -> Iterator[Self]:
        """Yield this path, which must not exist yet, and delete it recursively on exit."""
        if self.exists():
            raise FileExistsError(str(self))
        try:
            yield self
        finally:
            self._fs.delete(self._path, True)

    def make_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self._fs.deleteOnExit(self._path)
