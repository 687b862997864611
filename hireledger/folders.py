"""File system helpers for operations Spark does not provide: listing and moving folders, and small-file I/O."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._io = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the folder does not exist."""
        return (
            [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def files(self, recursive: bool) -> Iterator[str]:
        """Yield the relative path of each file, including files that Spark treats as hidden."""
        pending_dirs = [("", self._path)]
        while pending_dirs:
            prefix, path = pending_dirs.pop()
            for entry in self._fs.listStatus(path):
                relative_path = prefix + entry.getPath().getName()
                if not entry.isDirectory():
                    yield relative_path
                elif recursive:
                    pending_dirs.append((f"{relative_path}/", entry.getPath()))

    def size(self) -> int:
        """Return the total size of all files in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def read(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def add(self, name: str, text: str) -> bool:
        """Write a temporary file and rename it to ``name``. Return False if that file already exists."""
        temp_path = self._new_path(self._path, f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        final_path = self._new_path(self._path, name)
        return not self._fs.exists(final_path) and self._fs.rename(
            temp_path, final_path
        )

    def copy_file(self, name: str, destination: "Folder", new_name: str) -> None:
        """Copy a file with any name. Bypasses source checksums, as local checksum file names cannot contain a colon."""
        raw_fs = (
            self._fs.getRawFileSystem()
            if "getRawFileSystem" in dir(self._fs)
            else self._fs
        )
        in_stream = raw_fs.open(self._new_path(f"{self.absolute()}/{name}"))
        with closing(in_stream), closing(
            destination._fs.create(self._new_path(destination._path, new_name), False)
        ) as out_stream:
            self._io.copyLarge(in_stream, out_stream)

    def move_to(self, path: str) -> None:
        """Move the folder to ``path``, which must be on the same file system and must not exist."""
        destination = self._new_path(path)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(self._path, destination):
            raise OSError(f"cannot move {self.absolute()} to {path}")

    def remove(self) -> None:
        """Delete the folder immediately. Use only for temporary data written by this run."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the application exits. Use only for temporary data written by this run."""
        self._fs.deleteOnExit(self._path)
