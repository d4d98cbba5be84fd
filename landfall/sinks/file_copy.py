"""Copies files inside Spark tasks, whatever their size.

A task streams one file after another in pieces of a few megabytes, so neither its memory nor the
driver holds a whole file. A file that can't be copied is reported in its row and stops no other one.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers get this module's functions by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes read at once.
PIECE = 4 << 20


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Regular files directly in a folder, empty ones too: path, name, size_bytes and modified_at.

    A task lists them, so the driver doesn't hold a large folder's names.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            system, path = located(folder)
            root = folder.removesuffix(path.strip("/"))
            files = [f for f in system.get_file_info(fs.FileSelector(path)) if f.type == fs.FileType.File]
            yield pa.RecordBatch.from_arrays(
                [pa.array([root + f.path.removeprefix("/") for f in files], pa.string()), pa.array([f.base_name for f in files], pa.string()),
                 pa.array([f.size for f in files], pa.int64()), pa.array([f.mtime for f in files], pa.timestamp("us", "UTC"))],
                names=["path", "name", "size_bytes", "modified_at"])

    folder = folder.rstrip("/")
    return spark.range(1).coalesce(1).mapInArrow(run, "path string, name string, size_bytes long, modified_at timestamp")


def copy(source: str, targets: list[str]) -> tuple[int, str]:
    """Writes a file to all targets in one pass; returns its size and SHA-256."""
    files, size, digest = [], 0, hashlib.sha256()
    system, path = located(source)
    with system.open_input_stream(path) as content:
        try:
            for target in targets:
                system, path = located(target)
                system.create_dir(path.rpartition("/")[0], recursive=True)
                files.append(system.open_output_stream(path))
            while piece := content.read(PIECE):
                size += len(piece)
                digest.update(piece)
                for file in files:
                    file.write(piece)
        finally:
            for file in files:
                file.close()
    return size, digest.hexdigest()


def copy_files(rows: DataFrame) -> DataFrame:
    """``rows`` (path, and targets, an array of paths) with bytes, sha256 and error.

    Repeating a task writes the same content to the same targets again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path, targets in zip(batch.column("path").to_pylist(), batch.column("targets").to_pylist()):
                try:
                    found.append((*copy(path, targets), None))
                except OSError as failure:
                    found.append((None, None, str(failure)))
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
                names=[*batch.schema.names, "bytes", "sha256", "error"])

    added = [T.StructField("bytes", T.LongType()), T.StructField("sha256", T.StringType()), T.StructField("error", T.StringType())]
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, *added]))


def checksums(rows: DataFrame) -> DataFrame:
    """``rows`` (path) with bytes, sha256 and error, as read from the files."""
    return copy_files(rows.withColumn("targets", F.array().cast("array<string>"))).drop("targets")
