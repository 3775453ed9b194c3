"""Versioned job outputs with atomic overwrite.

Each run writes a new numbered version under the output directory, then commits it with a
completion marker. Readers see only the latest committed version. A rerun therefore replaces the
output atomically, an interrupted run has no effect, and a job can read the table it is replacing.
Superseded versions are left to the storage retention policy: this library never deletes data.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.sources.filesystem import escape_glob, glob, touch
from cohortlens.workspace import run_concurrently, new_scratch_path

COMPLETE_MARKER = "_COMPLETE"
_VERSION_DIGITS = 8
_VERSION_PATTERN = "v" + "[0-9]" * _VERSION_DIGITS + "*"


class Version(NamedTuple):
    """One version of an output. The label identifies the input that produced it."""

    path: str
    number: int
    label: str

    @classmethod
    def at(cls, path: str) -> "Version":
        """Parse a version from its directory path."""
        number, _, label = path.rpartition("/")[2].removeprefix("v").partition("_")
        return cls(path, int(number), label)


def _write_partitions(
    df: DataFrame, path: str, column: str, values: Sequence[str]
) -> None:
    """Write the same directory layout as ``partitionBy``, avoiding its per-task sort."""

    def write_partition(value: str) -> None:
        df.where(df[column] == value).drop(column).write.parquet(
            f"{path}/{column}={value}"
        )

    run_concurrently(
        df.sparkSession, *(partial(write_partition, value) for value in values)
    )


class Output:
    """A versioned, single-writer output directory. ``output / name`` returns a nested output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @classmethod
    def of_job(cls, spark: SparkSession, path: str | None, job_name: str) -> "Output":
        """Return an output at ``path``, defaulting to a new directory in the shared workspace."""
        return cls(spark, path or new_scratch_path(spark, job_name))

    def __truediv__(self, name: str) -> "Output":
        return Output(self.spark, f"{self.path}/{name}")

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        pattern = f"{escape_glob(self.path)}/{_VERSION_PATTERN}/{COMPLETE_MARKER}"
        return [
            Version.at(marker.rpartition("/")[0])
            for marker in glob(self.spark, pattern)
        ]

    def current(self) -> str:
        """Return the latest committed version's directory, or the base path if there is none."""
        versions = self.versions()
        return versions[-1].path if versions else self.path

    @contextmanager
    def new_version(self, label: str = "") -> Iterator[str]:
        """Yield a new version directory and commit it if the block exits without an error."""
        existing_dirs = glob(self.spark, f"{escape_glob(self.path)}/{_VERSION_PATTERN}")
        number = Version.at(existing_dirs[-1]).number + 1 if existing_dirs else 1
        version_dir = f"{self.path}/v{number:0{_VERSION_DIGITS}d}" + (
            f"_{label}" if label else ""
        )
        yield version_dir
        touch(self.spark, f"{version_dir}/{COMPLETE_MARKER}")

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        label: str = "",
        values: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the output with ``df`` as a Parquet table, and return the stored table.

        When partitioning by a single low-cardinality column of path-safe strings, ``values`` may
        list all of its values. Rows are then written without a sort, at the cost of one scan per
        value. This is worthwhile when the output is much larger than its input.
        """
        with self.new_version(label) as version_dir:
            if values:
                (column,) = partition_by
                _write_partitions(df, version_dir, column, values)
            else:
                df.write.partitionBy(*partition_by).parquet(version_dir)
        stored_df = self.spark.read.schema(df.schema).parquet(version_dir)
        return stored_df.select(*df.columns) if partition_by else stored_df

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest version. Given a schema, return an empty DataFrame if there is none."""
        if schema is None:
            return self.spark.read.parquet(self.current())
        return self.spark.read.schema(schema).parquet(
            *(v.path for v in self.versions()[-1:])
        )
