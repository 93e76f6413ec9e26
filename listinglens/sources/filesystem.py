"""Helpers for any Hadoop-compatible file system. None of them overwrites or deletes files."""

from __future__ import annotations

import posixpath
from contextlib import closing

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return posixpath.join(str(folder), *names)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as catalogs resolve relative paths against the warehouse."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_subdirs_containing(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Return the sorted names of subdirectories of ``folder`` that contain the entry ``name``."""
    children = list_dir(spark, folder)
    return [child for child in children if exists(spark, join(folder, child, name))]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_new(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
