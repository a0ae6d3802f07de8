"""File utilities for any file system that Spark is configured to use."""

import errno
import os
import re
import uuid

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Object stores rename by copying, but support conditional writes that fail if the key already exists.
_CONDITIONAL_UPLOAD = "fs.option.create.conditional.overwrite"
_OBJECT_STORES = ("gs", "s3", "s3a")
_GLOB_METACHARACTERS = re.compile(r"[\\*?{}\[\]]")


def _write_and_close(stream: JavaObject, text: str) -> None:
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


class SharedPath:
    """A path on HDFS, an object store or a local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self.location}/{name}")

    @property
    def qualified(self) -> str:
        """The fully qualified path, with scheme and host, which resolves identically on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        """Create this folder if it doesn't exist."""
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def files(self) -> list[tuple[str, int, int]]:
        """Return the name, size and modification time (epoch ms) of each file in this folder."""
        return sorted(
            (entry.getPath().getName(), entry.getLen(), entry.getModificationTime())
            for entry in self._system.listStatus(self._path)
            if entry.isFile()
        )

    def matches(self, pattern: str) -> list[str]:
        """Return relative paths under this folder that match a glob, which may span several levels."""
        escaped_root = _GLOB_METACHARACTERS.sub(r"\\\g<0>", self.location)
        entries = (
            self._system.globStatus(
                SharedPath(self._spark, f"{escaped_root}/{pattern}")._path
            )
            or []
        )
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in entries
        ]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, overwrite: bool = False) -> None:
        """Write `text` to this file. Fail if it already exists, unless `overwrite` is set."""
        _write_and_close(self._system.create(self._path, overwrite), text)

    def publish_text(self, text: str) -> None:
        """Atomically create this file with the given text.

        The file system resolves races between concurrent writers: one succeeds and the others get
        `FileExistsError`.
        """
        scheme = self._system.getUri().getScheme()
        if scheme in _OBJECT_STORES:
            return self._upload_if_absent(text, scheme)
        staging_dir = OwnFolder(
            self._spark, f"{self.location}.{uuid.uuid4().hex}.draft"
        )
        try:
            (staged_file := staging_dir / "text").write_text(text)
            if scheme == "file" and staged_file._link_as(self):
                return
            if self.exists() or not self._system.rename(staged_file._path, self._path):
                raise FileExistsError(self.location)
        finally:
            staging_dir.remove()

    def _upload_if_absent(self, text: str, scheme: str) -> None:
        builder = self._system.createFile(self._path).overwrite(False).recursive()
        if scheme == "s3a":
            builder = builder.must(_CONDITIONAL_UPLOAD, "true")
        try:
            _write_and_close(builder.build(), text)
        except Py4JJavaError as error:
            if self.exists():
                raise FileExistsError(self.location) from error
            raise

    def _link_as(self, target: "SharedPath") -> bool:
        """Create a hard link at `target`, or return False if hard links are unsupported.

        Unlike a local rename, linking never overwrites an existing target.
        """
        paths = [
            self._system.makeQualified(path._path).toUri().getPath()
            for path in (self, target)
        ]
        try:
            os.link(*paths)
        except OSError as error:
            if error.errno in (errno.EPERM, errno.ENOTSUP, errno.ENOSYS):
                return False
            raise
        return True


class OwnFolder(SharedPath):
    """A folder created by this application, which may delete only the folders it owns.

    Unless `lasting` is set, the folder is deleted on application exit if not removed earlier.
    """

    def __init__(self, spark: SparkSession, location: str, lasting: bool = False):
        super().__init__(spark, location)
        if self.exists():
            raise FileExistsError(location)
        self.make_folder()
        if not lasting:
            self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
