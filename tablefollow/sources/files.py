"""Lightweight file operations on any Hadoop-compatible file system."""

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


def to_folder_name(name: str) -> str:
    """Sanitize a table name, which may contain slashes, dots, spaces or Unicode, for use as a folder.

    Safe names are returned unchanged. Others get a hash suffix to avoid collisions.
    """
    if re.fullmatch(r"[a-z0-9][a-z0-9_]{0,99}", name):
        return name
    slug = re.sub(r"[^a-z0-9]+", "-", name.lower()).strip("-")[:60] or "table"
    return f"{slug}-{hashlib.sha256(name.encode()).hexdigest()[:16]}"


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials and config."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def new_folder(self, prefix: str = "") -> "OwnFolder":
        """Return a subfolder with a unique name."""
        return OwnFolder(self.spark, f"{self.path}/{prefix}{uuid4().hex}")

    def in_session(self, spark: SparkSession) -> "Folder":
        """Return this folder bound to another session, so reads and writes use its config."""
        return Folder(spark, self.path)

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._file_system.exists(self._locate(name))

    def is_file(self) -> bool:
        """Return whether the path is a single file rather than a folder."""
        return self._file_system.getFileStatus(self._locate()).isFile()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of :meth:`names` without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._file_system.getContentSummary(self._locate()).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{uuid4().hex}"
        content = text.encode()
        if not (self._local_path and self._link_new_file(temp_name, name, content)):
            self._rename_new_file(temp_name, name, content)

    @contextmanager
    def writing_lines(self, name: str) -> Iterator[Callable[[str], None]]:
        """Create a file and yield a function that appends a line and flushes it for readers."""
        if self._local_path:
            self._local_path.mkdir(parents=True, exist_ok=True)
            stream = open(self._local_path / name, "xb")
        else:
            stream = self._file_system.create(self._locate(name), False)
        flush = stream.flush if self._local_path else stream.hflush

        def write_line(line: str) -> None:
            stream.write(f"{line}\n".encode())
            flush()

        with closing(stream):
            yield write_line

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._file_system.mkdirs(self._locate())

    def move_to(self, target: "Folder") -> None:
        """Move the folder to ``target``, which must not exist."""
        if target.exists() or not self._file_system.rename(
            self._locate(), target._locate()
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def _link_new_file(self, temp_name: str, name: str, content: bytes) -> bool:
        """Create a local file through a hard link, which unlike a rename never overwrites its target.

        Return False if the file system does not support hard links.
        """
        self._local_path.mkdir(parents=True, exist_ok=True)
        with open(self._local_path / temp_name, "xb") as file:
            file.write(content)
            file.flush()
            os.fsync(file.fileno())
        try:
            os.link(file.name, self._local_path / name)
        except FileExistsError:
            raise
        except OSError:
            return False
        finally:
            os.unlink(file.name)
        return True

    def _rename_new_file(self, temp_name: str, name: str, content: bytes) -> None:
        temp_path = self._locate(temp_name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._file_system.rename(
            temp_path, self._locate(name)
        ):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return self._file_system.globStatus(self._locate(pattern)) or []

    def _locate(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    @cached_property
    def _local_path(self) -> Path | None:
        uri = self._file_system.makeQualified(self._locate()).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self):
        return self._locate().getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnFolder(Folder):
    """A folder returned by :meth:`Folder.new_folder`. Only these folders are ever deleted."""

    def remove(self) -> None:
        """Recursively delete the folder and everything this process wrote to it."""
        self._file_system.delete(self._locate(), True)
