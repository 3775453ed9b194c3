"""File system operations that Spark's readers and writers lack. None of them deletes data."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, with the scheme and authority Spark would use."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        str(status.getPath()) for status in file_system.globStatus(hadoop_path) or ()
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def _resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from ``qualify_path``."""
    return fs.FileSystem.from_uri(re.sub("^s3a://", "s3://", uri))


@contextmanager
def create_in_task(uri: str) -> Iterator[pa.NativeFile]:
    """Open a file for an atomic write. All attempts of a task must write identical content."""
    file_system, path = _resolve_arrow_path(uri)
    parent_dir = path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    file_system.move(temp_path, path)


def open_in_task(uri: str) -> pa.NativeFile:
    """Open a file for reading, memory-mapping it if it is on a locally mounted file system."""
    file_system, path = _resolve_arrow_path(uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else file_system.open_input_file(path)
