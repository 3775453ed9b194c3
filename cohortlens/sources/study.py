"""Reader for a study directory, which stores each job input table as ``<table>.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.codes import STAGE_CODES
from cohortlens.operators.cohorts import label_cohorts, select_arms, select_cohort
from cohortlens.operators.matrix import MAX_WIDTH, Matrix, check_width
from cohortlens.operators.partitioning import repartition_small_input
from cohortlens.operators.scoring import (
    ARM_SUBJECT_KEY,
    SUBJECT_KEY,
    ClusterIndex,
    score_sets,
)
from cohortlens.sources.filesystem import escape_glob
from cohortlens.sources.text import LinesWithHeader, split_header, write_lines
from cohortlens.workspace import new_scratch_path

# Maps each gene ID in the targeted panel to its column name, "g<id>".
PANEL_COLUMNS = {str(gene): f"g{gene}" for gene in range(101, 125)}

SCHEMAS = {
    "matrix_lines": "line_id bigint, line string",
    "cluster_lines": "line_id bigint, line string",
    "lab_lines": "line_id bigint, file_name string, line string",
    "expression_rows": (
        "row_id bigint, patient_id string, diagnosis string, batch_id bigint, "
        "measured_at timestamp, cells array<string>"
    ),
    "gene_columns": "pos bigint, gene_id string",
    "gene_clusters": (
        "cluster_id string, cluster_name string, synonyms string, organism string, members string"
    ),
    "gene_panel": (
        "row_id bigint, patient_id string, diagnosis int, "
        + ", ".join(f"{column} double" for column in PANEL_COLUMNS.values())
    ),
    "gene_readings": (
        "reading_id bigint, patient_id string, diagnosis string, gene_id string, "
        "raw_value string, measured_at timestamp, received_at timestamp"
    ),
    "diagnosis_updates": (
        "update_id bigint, patient_id string, diagnosis string, visit_at timestamp"
    ),
    "report_requests": "request_id bigint, kind string, argument string, asked_at timestamp",
    "gene_links": "src_gene string, dst_gene string, weight bigint",
}


class Study:
    """The tables in a study directory, read with their declared ``SCHEMAS``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def spread_table(self, name: str, key: str) -> DataFrame:
        """Read a table that is expensive to parse, repartitioning it by ``key`` if it is small."""
        return repartition_small_input(self.table(name), key)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a directory or a glob; this glob also matches a single file.
        return reader.parquet(f"{escape_glob(self.folder)}/{{{name}}}.parquet")

    def lines(self, name: str) -> LinesWithHeader:
        """Read a raw file that is stored as a table of numbered lines."""
        return split_header(self.table(name))._replace(
            lines=self.spread_table(name, "line_id")
        )

    def unpack(self, name: str) -> str:
        """Write a table of raw lines as text to the shared workspace and return its path."""
        lines_df = self.table(name)
        path = new_scratch_path(self.spark, name)
        n_partitions = max(
            lines_df.rdd.getNumPartitions(), self.spark.sparkContext.defaultParallelism
        )
        write_lines(lines_df, path, parts=n_partitions)
        return path

    @cached_property
    def gene_columns(self) -> dict[int, str]:
        """Mapping of ``expression_rows`` field positions to gene IDs, sorted by position."""
        columns = self.table("gene_columns").take(MAX_WIDTH + 1)
        check_width(len(columns))
        return dict(sorted(columns))

    def matrix_of(self, df: DataFrame) -> Matrix:
        """Build a matrix from a batch or streaming DataFrame in the ``expression_rows`` schema."""
        return Matrix.from_fields(
            df, list(self.gene_columns.values()), list(self.gene_columns)
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The ``expression_rows`` table with unparsed cells."""
        return self.spread_table("expression_rows", "row_id")

    @cached_property
    def matrix(self) -> Matrix:
        """The stored expression matrix."""
        return self.matrix_of(self.rows)

    @cached_property
    def catalog(self) -> DataFrame:
        """The stored cluster catalog."""
        return self.table("gene_clusters")

    @cached_property
    def index(self) -> ClusterIndex:
        """The cluster index built from the stored catalog and matrix."""
        return ClusterIndex.of(self.catalog, self.matrix)

    def arm_scores(self) -> DataFrame:
        """Score each case and control subject on every cluster, keeping ``arm``."""
        return score_sets(
            self.matrix.transform(select_arms), self.index, ARM_SUBJECT_KEY
        )

    def arm_row_scores(self) -> DataFrame:
        """Score each case and control row on every cluster, keeping ``arm`` and ``batch_id``."""
        return score_sets(
            self.matrix.transform(select_arms),
            self.index,
            ["row_id", "batch_id", "arm"],
        )

    def stage_scores(self) -> DataFrame:
        """Score each subject in one of the three disease stages, keeping ``cohort``."""
        stage_matrix = self.matrix.transform(select_cohort, STAGE_CODES).transform(
            label_cohorts
        )
        return score_sets(stage_matrix, self.index, [*SUBJECT_KEY, "cohort"])
