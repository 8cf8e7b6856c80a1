"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import os
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        # The raw file system writes no checksum sidecar files, so a local rename is atomic.
        fs = fs.getRawFileSystem()
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names in a directory, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    names = (statuses[i].getPath().getName() for i in range(len(statuses)))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, or return None if the file does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _rename_if_absent(fs, temp_path, target_path) -> None:
    """Commit a temporary file to the target path, raising FileExistsError if the target exists.

    A local rename would overwrite the target, so a hard link is used instead. Like an HDFS rename,
    it is atomic and fails if the target exists.
    """
    if fs.getUri().getScheme() == "file":
        os.link(
            *(
                fs.pathToFile(hadoop_path).getPath()
                for hadoop_path in (temp_path, target_path)
            )
        )
    elif fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(target_path.toString())


def write_json(
    spark: SparkSession,
    path: str,
    value: Any,
    replace: bool = True,
    indent: int | None = 2,
) -> None:
    """Write a small JSON file atomically, so readers never see a partial write."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(value, indent=indent, ensure_ascii=False).encode())
    finally:
        stream.close()
    if not replace:
        try:
            _rename_if_absent(fs, temp_path, target_path)
        finally:
            fs.delete(temp_path, False)
        return
    if fs.rename(temp_path, target_path):
        return
    # HDFS requires the OVERWRITE option to rename onto an existing file.
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, target_path, options
    )
