"""Directory and JSON file helpers for Hadoop-compatible file systems. None of them delete data."""

import json
import re
import uuid
from functools import lru_cache

from pyspark.sql import SparkSession

_SCHEME_AND_HOST = re.compile(r"([^:/]+:)?(//[^/]*)?")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    file_system, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not rename {source} to {target}")


def write_json_file(spark: SparkSession, path: str, content: object) -> None:
    """Atomically write a small JSON value to a new file."""
    temp_path = f"{path}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, temp_path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_json_file(spark: SparkSession, path: str) -> object:
    """Read a value written by ``write_json_file``, or return None if the file does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _resolve_path(spark: SparkSession, path: str):
    file_system, path_class = _get_file_system(spark, _SCHEME_AND_HOST.match(path)[0])
    return file_system, path_class(path)


@lru_cache(maxsize=16)
def _get_file_system(spark: SparkSession, root: str):
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    return (
        path_class(f"{root}/").getFileSystem(spark._jsc.hadoopConfiguration()),
        path_class,
    )
