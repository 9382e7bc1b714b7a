"""Helpers for Hadoop-compatible file systems, and scratch space for intermediate tables.

This module never overwrites or deletes a caller-supplied path. Results are written in place and
committed with a marker file, which needs no rename and so also works on object stores.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

FINISHED_MARKER = "_FINISHED"


@dataclass(frozen=True)
class Folder:
    """A path on the file system identified by its URI scheme."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def is_local(self) -> bool:
        """Return whether this path is on the local file system."""
        fs, _ = self._resolve()
        return fs.getUri().getScheme() == "file"

    def create(self) -> "Folder":
        """Create the directory and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def write_bytes(self, data: bytes) -> None:
        """Write a small file at this path, which must not exist yet."""
        fs, path = self._resolve()
        with closing(fs.create(path, False)) as file:
            file.write(data)

    def read_bytes(self) -> bytes:
        """Read the contents of the small file at this path."""
        fs, path = self._resolve()
        with closing(fs.open(path)) as file:
            return bytes(file.readAllBytes())

    def has_match(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches anything."""
        fs, path = self._resolve()
        return bool(fs.globStatus(path))

    def matches(self) -> list[str]:
        """Return the sorted paths matching this glob pattern, fetched from the JVM in bulk."""
        fs, path = self._resolve()
        matched_paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.globStatus(path)
        )
        if not matched_paths:
            return []
        return sorted(
            self._java("scala.Predef")
            .genericWrapArray(matched_paths)
            .mkString("\0")
            .split("\0")
        )

    def require_unused(self) -> "Folder":
        """Return this directory if it is empty or missing; otherwise raise ``FileExistsError``."""
        fs, path = self._resolve()
        if fs.exists(path) and fs.listStatusIterator(path).hasNext():
            raise FileExistsError(f"{self.path} is already in use")
        return self

    @contextmanager
    def finishing(self) -> Iterator["Folder"]:
        """Yield this new or empty directory for writing, and add a commit marker on success."""
        yield self.require_unused()
        (self / FINISHED_MARKER).write_bytes(b"")

    def finished(self) -> list[str]:
        """Return the paths from :meth:`matches` that have a commit marker."""
        return [
            marker.removesuffix(f"/{FINISHED_MARKER}")
            for marker in (self / FINISHED_MARKER).matches()
        ]

    def move_to(self, target: "Folder") -> None:
        """Rename this directory to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        fs, path = self._resolve()
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @contextmanager
    def appearing_whole(self) -> Iterator["Folder"]:
        """Yield a hidden staging path for writing, and rename it to this directory on success.

        Intended for file stream sources, which ignore commit markers. Requires atomic renames.
        """
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")
        fs, path = self._resolve()
        parent = Folder(self.spark, fs.makeQualified(path).getParent().toString())
        staging_dir = parent / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
            staging_dir.move_to(self)
        except Exception:
            _remove_owned_folder(staging_dir)
            raise

    def _resolve(self) -> tuple[Any, Any]:
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)


def _remove_owned_folder(folder: Folder) -> None:
    """Recursively delete a directory that the caller created earlier in this run."""
    fs, path = folder._resolve()
    fs.delete(path, True)


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new folder below ``spark.checkpoint.dir``, which is removed when the application ends."""
    folder = (
        Folder(spark, _shared_root(spark)) / f"sessionflow-{purpose}-{uuid.uuid4().hex}"
    )
    fs, path = folder.create()._resolve()
    fs.deleteOnExit(path)
    return folder


class ScratchTable:
    """A DataFrame written once to scratch storage and read back, so it survives executor loss."""

    def __init__(self, rows: DataFrame) -> None:
        self._folder = create_scratch_folder(rows.sparkSession, "table")
        path = (self._folder / "rows").path
        rows.write.parquet(path)
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(path)

    def release(self) -> None:
        """Delete the scratch files now. ``rows`` must not be read afterwards."""
        _remove_owned_folder(self._folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a :class:`ScratchTable` that is kept until the application exits."""
    return ScratchTable(rows).rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_root()


@cache
def _local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="sessionflow-")).as_uri()
