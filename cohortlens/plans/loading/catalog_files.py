"""Loading and archiving catalog files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cohortlens.functions.csv_fields import split_fields
from cohortlens.operators.members import member_list
from cohortlens.sources.catalog_file import (
    CATALOG_FIELDS,
    find_malformed_lines,
    parse_catalog,
)
from cohortlens.sources.outputs import Output
from cohortlens.sources.study import Study
from cohortlens.sources.text import (
    LinesWithHeader,
    read_delimited,
    read_lines,
    write_rows,
)
from cohortlens.workspace import run_concurrently, new_scratch_path

# Strings that represent null in catalog files.
NO_VALUE = ("", "NA")

ENTRY_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        *(StructField(name, StringType()) for name in CATALOG_FIELDS),
        StructField("n_members", LongType()),
    ]
)


def _load_entries(file: LinesWithHeader, output: Output) -> DataFrame:
    cleaned_cols = {
        name: F.when(~F.col(name).isin(*NO_VALUE), F.col(name))
        for name in CATALOG_FIELDS[1:]
    }
    n_members = F.size(F.array_remove(member_list(F.col("members")), ""))
    entries = (
        parse_catalog(file).withColumns(cleaned_cols).withColumn("n_members", n_members)
    )
    written_df, _ = run_concurrently(
        output.spark,
        lambda: (output / "catalog").write(entries.to(ENTRY_SCHEMA)),
        lambda: (output / "quarantine").write(find_malformed_lines(file)),
    )
    return written_df


def load_catalog_file(
    spark: SparkSession, catalog_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load a catalog file into the ``catalog`` table, writing malformed lines to ``quarantine``."""
    output = Output.of_job(spark, output_dir, "load_catalog_file")
    return _load_entries(read_lines(spark, catalog_path, numbered=True), output)


def load_cluster_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a study's raw catalog into a table. See ``load_catalog_file``."""
    output = Output.of_job(spark, output_dir, "load_cluster_catalog")
    return _load_entries(Study(spark, data_dir).lines("cluster_lines"), output)


def _archive_rows(df: DataFrame, target_uri: str) -> DataFrame:
    write_rows(df, target_uri, "json")
    archived_df = df.sparkSession.read.schema(df.schema).json(
        target_uri, mode="FAILFAST"
    )
    tokens = archived_df.select("line_id", F.posexplode("fields").alias("pos", "token"))
    return tokens.withColumn("pos", F.col("pos").cast("bigint"))


def archive_file(spark: SparkSession, path: str, target_uri: str) -> DataFrame:
    """Archive a file to a directory on any Hadoop file system, one JSON record of fields per line.

    Lines are split on every comma, ignoring quotes, so joining the fields restores the original
    line. Fails if the target already exists. Returns the tokens read back from the archive.
    """
    return _archive_rows(read_delimited(spark, path), target_uri)


def archive_tokenized_catalog(
    spark: SparkSession, data_dir: str, target_uri: str | None = None
) -> DataFrame:
    """Archive a study's raw catalog as tokenized lines. See ``archive_file``."""
    lines = Study(spark, data_dir).table("cluster_lines")
    rows = lines.select("line_id", split_fields(F.col("line")).alias("fields"))
    return _archive_rows(
        rows, target_uri or new_scratch_path(spark, "archive_tokenized_catalog")
    )
