"""Reading a folder tree of SQL script files.

Spark's own readers skip files and folders whose names begin with '_' or '.'.
Scripts can have such names, so tasks list the folders and read the files
themselves, through Arrow's file systems (local and network folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import fnmatch
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import cut_lineage


def _open(root: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``root``, and the path of ``root`` in it."""
    system, path = fs.FileSystem.from_uri("file://" + root.removeprefix("file:") if root.startswith("file:/") and not root.startswith("file://") else root)
    return system, path.rstrip("/")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """(path) of all files at any depth under ``root``, relative to it; one step lists all folders of a level."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(root)
        for batch in batches:
            for folder in batch["path"].to_pylist():
                found = system.get_file_info(fs.FileSelector(f"{base}/{folder}"))
                yield pa.RecordBatch.from_pydict({"path": pa.array([f"{folder}/{f.base_name}".lstrip("/") for f in found], pa.string()),
                                                  "is_folder": pa.array([f.type == fs.FileType.Directory for f in found], pa.bool_())})

    folders, files = spark.createDataFrame([("",)], "path string"), []
    while not folders.isEmpty():
        found = cut_lineage(folders.mapInArrow(look, "path string, is_folder boolean"), "folder_level")
        files.append(found.where("NOT is_folder").select("path"))
        folders = found.where("is_folder").select("path").repartition("path")
    all_files = files[0]
    for level in files[1:]:
        all_files = all_files.union(level)
    return all_files


def scan_scripts(spark: SparkSession, root: str, pattern: str = "*.sql") -> DataFrame:
    """(script_id, text): every file under ``root`` (any depth) whose name matches ``pattern``.

    Each file is read whole as UTF-8, so line ends, carriage returns, a byte-order
    mark and markup are kept; bytes that are no UTF-8 become U+FFFD. Empty files
    give no row. The id is the path relative to ``root`` with '/' separators.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(root)
        for batch in batches:
            for path in batch["path"].to_pylist():
                if fnmatch.fnmatchcase(path.rpartition("/")[2], pattern):
                    with system.open_input_file(f"{base}/{path}") as file:
                        yield pa.RecordBatch.from_pydict({"script_id": [path], "text": [file.read().decode("utf-8", "replace")]})

    return list_files(spark, root).repartition("path").mapInArrow(read, "script_id string, text string").where(F.col("text") != "")
