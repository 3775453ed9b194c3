"""Gene-major text exports: one line per header field, with a comma after every item.

An export is a directory with one text output per ``matrix=<name>`` partition. An output's part
files contain complete lines and, concatenated in order, form the full file. Each part's name
encodes the index of its first line and the total line count.

Line length grows with the number of patients, so full lines are never held in memory. Spark's text
format cannot read or write a line in chunks, so the tasks stream the chunks directly.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.arrays import typed_literal, resize_array
from cohortlens.functions.codes import COHORT_CODES, OTHER, diagnosis_to_cohort
from cohortlens.functions.csv_fields import split_fields
from cohortlens.operators.joins import local_table
from cohortlens.operators.matrix import Matrix, melt
from cohortlens.operators.partitioning import get_shuffle_partitions
from cohortlens.operators.transpose import (
    all_fields,
    rows_per_block,
    transpose_nested_array,
    transpose_blocks,
    with_block_ids,
)
from cohortlens.sources.filesystem import (
    create_in_task,
    escape_glob,
    glob,
    open_in_task,
    qualify_path,
)

TAGGED = "tagged"
READ_BYTES = 8 << 20

_PART_FILE_PATTERN = re.compile(
    r"matrix=(?P<matrix>[^/]*)/part-(?P<first>\d+)-of-(?P<n_lines>\d+)\.csv$"
)
_CHUNK_SCHEMA = "matrix string, pos bigint, block bigint, text binary"
_UNLIMITED_BLOCK_SIZE = 1 << 62


def _cohort_line(mapping: Mapping[str, Sequence[str]]) -> Column:
    """Build a (``matrix``, ``line``) struct that routes a sample to its cohort's output."""
    cohort = diagnosis_to_cohort(F.col("diagnosis"), mapping).alias("matrix")
    return F.struct(cohort, F.array_join(all_fields(), ",", "").alias("line"))


def _tagged_line(width: int) -> Column:
    """Build a sample's ``line`` for the tagged output, formatting cells as ``(cell;diagnosis)``."""
    diagnosis = F.coalesce("diagnosis", F.lit(""))
    suffix = F.concat(F.lit(";"), diagnosis, F.lit(")"))
    # Embedding the tag in the separator tags all cells in one call.
    separator = F.concat(suffix, F.lit(",("))
    cells = F.call_function(
        "array_join", resize_array(F.col("cells"), width), separator, F.lit("")
    )
    line = F.array_join(
        F.array("patient_id", diagnosis, F.concat(F.lit("("), cells, suffix)), ",", ""
    )
    return F.struct(F.lit(TAGGED).alias("matrix"), line.alias("line"))


def write_cohort_matrices(
    matrix: Matrix, path: str, mapping: Mapping[str, Sequence[str]] = COHORT_CODES
) -> None:
    """Write one gene-major output per cohort. An empty cohort still gets the header fields."""
    _write_transposed(matrix, [_cohort_line(mapping)], [*mapping, OTHER], path)


def write_tagged_matrix(matrix: Matrix, path: str) -> None:
    """Write all samples as one gene-major output, each cell tagged with its diagnosis."""
    _write_transposed(matrix, [_tagged_line(matrix.width)], [TAGGED], path)


def export_cohorts(
    matrix: Matrix, path: str, mapping: Mapping[str, Sequence[str]] = COHORT_CODES
) -> None:
    """Write the cohort outputs and the tagged output in a single scan."""
    line_exprs = [_cohort_line(mapping), _tagged_line(matrix.width)]
    _write_transposed(matrix, line_exprs, [*mapping, OTHER, TAGGED], path)


def _write_transposed(
    matrix: Matrix, line_exprs: Sequence[Column], output_names: Sequence[str], path: str
) -> None:
    """Format samples with ``line_exprs`` and write them transposed. Fail if ``path`` exists."""
    spark = matrix.rows.sparkSession
    header = matrix.header
    if glob(spark, escape_glob(path)):
        raise FileExistsError(f"The export folder {path} exists already.")
    samples_df = with_block_ids(matrix.rows, len(header)).select(
        "row_id", "block", F.inline(F.array(*line_exprs))
    )
    blocks_df = transpose_blocks(
        samples_df, F.col("line"), len(header), ["matrix"], sep=","
    )
    chunks_df = blocks_df.select(
        "matrix", "column", "block", F.array_join("items", ",", "").alias("text")
    )
    # Header fields have a null block, so they sort first and become each line's first chunk.
    header_df = local_table(
        spark, zip(dict.fromkeys(output_names)), "matrix string"
    ).select(
        "matrix",
        F.posexplode(typed_literal(header, "array<string>")).alias("column", "text"),
    )
    n_tasks = get_shuffle_partitions(chunks_df)
    per_part = len(header) // n_tasks + 1
    write_partition = partial(
        _write_parts, qualify_path(spark, path), per_part, len(header)
    )
    (
        chunks_df.unionByName(header_df, allowMissingColumns=True)
        .repartitionById(n_tasks, F.floor(F.col("column") / per_part).cast("int"))
        .sortWithinPartitions("matrix", "column", "block")
        .select("matrix", "column", F.col("text").cast("binary"))
        .mapInArrow(write_partition, "part string")
        .write.format("noop")
        .save(mode="append")
    )


def _write_parts(
    folder: str, per_part: int, n_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's sorted chunks into part files of ``per_part`` lines."""
    chunks = (
        chunk for batch in batches for chunk in zip(*map(np.asarray, batch.columns))
    )
    for (output_name, part), part_chunks in groupby(
        chunks, lambda chunk: (chunk[0], chunk[1] // per_part)
    ):
        uri = f"{folder}/matrix={quote(output_name)}/part-{part * per_part:06d}-of-{n_lines}.csv"
        with create_in_task(uri) as file:
            for _, line_chunks in groupby(part_chunks, itemgetter(1)):
                file.writelines(text + b"," for *_, text in line_chunks)
                file.write(b"\n")
        yield pa.record_batch({"part": [uri]})


def _split_part_file(uri: str, items_per_block: int | None) -> Iterator[pa.RecordBatch]:
    """Split a part file's lines into ``_CHUNK_SCHEMA`` records, each without its trailing comma."""
    match = _PART_FILE_PATTERN.search(uri)
    block_size = items_per_block or rows_per_block(int(match["n_lines"]))
    output_name = unquote(match["matrix"])
    pos = int(match["first"])
    n_items = 0
    pending = []
    with open_in_task(uri) as file:
        while data := file.read(READ_BYTES):
            chunks = []
            for starts_new_line, text in enumerate(data.split(b"\n")):
                if starts_new_line:
                    if n_items % block_size:
                        chunks.append(
                            (
                                output_name,
                                pos,
                                n_items - n_items % block_size,
                                b"".join(pending)[:-1],
                            )
                        )
                    pos, n_items, pending = pos + 1, 0, []
                comma_offsets, start = (
                    np.flatnonzero(np.frombuffer(text, np.uint8) == ord(",")),
                    0,
                )
                for end_idx in range(
                    block_size - 1 - n_items % block_size,
                    len(comma_offsets),
                    block_size,
                ):
                    chunk_text = b"".join(
                        [*pending, text[start : comma_offsets[end_idx]]]
                    )
                    chunks.append(
                        (
                            output_name,
                            pos,
                            n_items + end_idx + 1 - block_size,
                            chunk_text,
                        )
                    )
                    start, pending = comma_offsets[end_idx] + 1, []
                pending.append(text[start:])
                n_items += len(comma_offsets)
            if chunks:
                yield pa.record_batch(
                    list(zip(*chunks)), ["matrix", "pos", "block", "text"]
                )


def _read_chunks(
    spark: SparkSession, path: str, items_per_block: int | None
) -> DataFrame:
    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            yield from _split_part_file(uri, items_per_block)

    base_uri = qualify_path(spark, path)
    part_paths = glob(spark, f"{escape_glob(path)}/matrix=*/part-*")
    uris = [
        f"{base_uri}/{quote(_PART_FILE_PATTERN.search(part)[0], safe='/=')}"
        for part in part_paths
    ]
    sorted_uris = sorted(uris, key=lambda uri: uri.rpartition("/")[2])
    chunks_df = local_table(spark, zip(sorted_uris), "uri string").mapInArrow(
        split_files, _CHUNK_SCHEMA
    )
    return chunks_df.withColumn("text", F.col("text").cast("string"))


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as ``matrix``, ``pos`` and the raw ``line``. Each line must fit in a row."""
    line = F.concat("text", F.lit(",")).alias("line")
    return _read_chunks(spark, path, _UNLIMITED_BLOCK_SIZE).select(
        "matrix", "pos", line
    )


def read_export_blocks(
    spark: SparkSession, path: str, items_per_block: int | None = None
) -> DataFrame:
    """Read an export of any width as ``matrix``, ``pos``, ``block`` and a bounded ``items`` array.

    ``block`` is the offset of the array's first item within its line, with the header field at 0.
    The default block size is small enough for one block across all lines to fit in a row.
    """
    items = split_fields(F.col("text")).alias("items")
    return _read_chunks(spark, path, items_per_block).select(
        "matrix", "pos", "block", items
    )


def restore_lines(blocks_df: DataFrame) -> DataFrame:
    """Transpose ``read_export_blocks`` to ``matrix``, ``position`` and ``fields`` per patient."""
    lines = F.sort_array(F.collect_list(F.struct("pos", "items")))["items"].alias(
        "lines"
    )
    grouped_df = blocks_df.groupBy("matrix", "block").agg(lines)
    patients = transpose_nested_array(F.col("lines"), F.size(F.col("lines")[0]))
    return (
        melt(grouped_df, patients, ["matrix", "block"], "fields")
        .select(
            "matrix", (F.col("block") + F.col("column")).alias("position"), "fields"
        )
        .where(F.col("position") > 0)
    )
