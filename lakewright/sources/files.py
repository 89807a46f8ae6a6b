"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

_STAGING_PREFIX = "_staging-"


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop URI to an Arrow file system and path. Unlike ``Folder``, this works on executors."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _paths_to_strings(jvm, paths) -> list[str]:
    """Convert a Java array of paths to strings in bulk. Iterating would take several Py4J calls per element."""
    joined = (
        getattr(jvm, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\0")
    )
    return joined.split("\0") if joined else []


def input_files(df: DataFrame) -> list[str]:
    """Return the URIs of a DataFrame's input files."""
    return _paths_to_strings(df.sparkSession._jvm, df._jdf.inputFiles())


class Folder:
    """A directory at a Hadoop URI. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri.rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made: list[str] = []

    def _path(self, name: str = ""):
        return self._path_class(f"{self.uri}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, including its scheme."""
        return self._fs.makeQualified(self._path()).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of this directory or a subdirectory, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path(name))
        )
        return sorted(
            path.rpartition("/")[2] for path in _paths_to_strings(self._jvm, paths)
        )

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files under this directory or a subdirectory."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        staging_name = self.staging()
        stream = self._fs.create(self._path(staging_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(staging_name, name)

    def move(self, src: str, dst: str) -> None:
        """Rename a file, failing if the destination already exists."""
        dst_path = self._path(dst)
        if self._fs.exists(dst_path):
            raise FileExistsError(f"{self.uri}/{dst}")
        self._fs.mkdirs(dst_path.getParent())
        if not self._fs.rename(self._path(src), dst_path):
            raise OSError(f"could not move {src} to {dst} in {self.uri}")
        if src.partition("/")[0] in self._made:
            self._made.append(dst)

    def staging(self) -> str:
        """Return a unique name for a staging subdirectory, which Spark's readers ignore."""
        name = f"{_STAGING_PREFIX}{uuid.uuid4().hex}"
        self._made.append(name)
        return name

    def claim(self, name: str) -> None:
        """Track a subdirectory that the caller is about to create, so that ``discard`` can delete it later."""
        if self.exists(name):
            raise FileExistsError(f"{self.uri}/{name}")
        self._made.append(name)

    def stagings(self) -> list[str]:
        """List existing staging subdirectories, including those created by other applications."""
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(
            f"{_STAGING_PREFIX}*"
        )
        statuses = (
            self._fs.listStatus(self._path(), glob_filter) if self.exists() else []
        )
        return [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]

    def discard(self, only: str | None = None) -> None:
        """Delete the paths created by this instance, newest first. Pass ``only`` to delete just one of them."""
        for name in [name for name in reversed(self._made) if only in (None, name)]:
            self._fs.delete(self._path(name), True)
            self._made.remove(name)

    def until_exit(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted on application exit, and return its URI."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(name))
        self._fs.deleteOnExit(self._path(name))
        return f"{self.uri}/{name}"
