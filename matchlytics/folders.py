"""Metadata operations on any file system that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path resolved with the session's Hadoop configuration. Never reads or writes table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def absolute_path(self) -> str:
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_folder(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isDirectory(path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._entries())

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each file directly inside the folder, keyed by name."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._entries()
            if status.isFile()
        }

    def create(self) -> None:
        file_system, path = self._resolve()
        if not file_system.mkdirs(path):
            raise OSError(f"could not create {self.path}")

    def move_to(self, target: Folder) -> None:
        file_system, path = self._resolve()
        if not file_system.rename(path, target._path()):
            raise OSError(f"could not move {self.path} to {target.path}")

    def copy_to(self, target: Folder) -> None:
        """Copy this file to ``target``. Intended for very small files."""
        file_system, path = self._resolve()
        self._hadoop("FileUtil").copy(
            file_system, path, file_system, target._path(), False, file_system.getConf()
        )

    def publish_as(self, target: Folder) -> None:
        """Move this file to ``target`` in a single rename, overwriting any existing file."""
        file_system, path = self._resolve_unchecked()
        if not target.exists():
            self.move_to(target)
        elif file_system.getUri().getScheme() == "file":
            # Hadoop's local file system may reject an overwriting rename, and stores checksums in sidecar files.
            for source, destination in (
                (self, target),
                (self._checksums(), target._checksums()),
            ):
                if source.exists() and not file_system.rename(
                    source._path(), destination._path()
                ):
                    raise OSError(
                        f"could not publish {source.path} as {destination.path}"
                    )
        else:
            rename_options = self.spark.sparkContext._gateway.new_array(
                self._hadoop("Options$Rename"), 1
            )
            rename_options[0] = self._hadoop("Options$Rename").OVERWRITE
            file_context = self._hadoop("FileContext").getFileContext(
                file_system.getUri(), file_system.getConf()
            )
            file_context.rename(path, target._path(), rename_options)

    def read_note(self, name: str) -> dict:
        """Read the small JSON metadata file ``name`` in this folder, or return an empty dict if it is missing."""
        file_system, path = (self / name)._resolve_unchecked()
        if not file_system.exists(path):
            return {}
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, metadata: dict) -> None:
        """Atomically write ``metadata`` as JSON to the file ``name`` in this folder."""
        temp_file = self / f"{name}.{uuid.uuid4().hex}"
        file_system, path = temp_file._resolve_unchecked()
        stream = file_system.create(path)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()
        temp_file.publish_as(self / name)

    def _entries(self) -> list:
        file_system, path = self._resolve()
        return list(file_system.listStatus(path)) if file_system.exists(path) else []

    def _checksums(self) -> Folder:
        return Folder(
            self.spark, f"{self.path.removesuffix(self.name)}.{self.name}.crc"
        )

    def _hadoop(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    def _path(self):
        return self._hadoop("Path")(self.path)

    def _resolve(self):
        path = self._path()
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _resolve_unchecked(self):
        """Resolve the path, bypassing local checksum files, which cannot be renamed atomically with their data file."""
        file_system, path = self._resolve()
        if file_system.getUri().getScheme() != "file":
            return file_system, path
        raw_file_system = self._hadoop("RawLocalFileSystem")()
        raw_file_system.initialize(file_system.getUri(), file_system.getConf())
        return raw_file_system, path
