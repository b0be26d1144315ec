"""Helpers for directories and small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def total_bytes(spark: SparkSession, folder: str) -> int:
    fs, path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = _get_filesystem_and_path(spark, location)
    fs.mkdirs(path)


@contextmanager
def own_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a temporary directory under `parent` and delete it when the context exits."""
    location = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, location)
    fs.mkdirs(path)
    try:
        yield location
    finally:
        fs.delete(path, True)


def read_json(spark: SparkSession, location: str) -> dict:
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_json(spark: SparkSession, location: str, content: dict) -> None:
    """Create a new JSON file atomically by writing a temporary file and renaming it."""
    fs, path = _get_filesystem_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by another run")
