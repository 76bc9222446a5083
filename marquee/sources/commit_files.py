"""Small files that are created whole and only once, on the file system of a Spark job.

A commit is one such file: of several writers that want the same name exactly one
succeeds, and a reader sees either the whole file or none. The content is first
written under a name of its own. On a local disk a hard link then gives it the
wanted name; elsewhere a rename does, which must be atomic and must not replace a
file, as on HDFS.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class CommitFolder:
    """A folder of commit files."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        path = self._path(location)
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        if path.getFileSystem(conf).exists(path):
            path = path.getFileSystem(conf).resolvePath(path)  # where a mounted or relative folder really is
        self._files = path.getFileSystem(conf)
        self._folder = self._files.makeQualified(path)

    def _path(self, *parts) -> object:
        return self._jvm.org.apache.hadoop.fs.Path(*parts)

    def names(self) -> list[str]:
        """The files' names in ascending order; none if the folder doesn't exist yet."""
        if not self._files.exists(self._folder):
            return []
        return sorted(f.getPath().getName() for f in self._files.listStatus(self._folder) if f.isFile())

    def read(self, name: str) -> str:
        stream = self._files.open(self._path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create(self, name: str, text: str) -> bool:
        """Create the file ``name`` with ``text``; False, and nothing changed, if it exists already."""
        wanted, draft = self._path(self._folder, name), self._path(self._folder, f".{name}-{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        stream.write(bytearray(text, "utf-8"))
        stream.close()
        try:
            if self._folder.toUri().getScheme() == "file":
                return self._link(draft, wanted)
            return not self._files.exists(wanted) and self._files.rename(draft, wanted)
        finally:
            self._files.delete(draft, False)

    def _link(self, draft, wanted) -> bool:
        local = [self._jvm.java.io.File(p.toUri().getPath()).toPath() for p in (wanted, draft)]
        try:
            self._jvm.java.nio.file.Files.createLink(*local)
        except Py4JJavaError as e:
            if e.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
                return False
            raise
        return True
