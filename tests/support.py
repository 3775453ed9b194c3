"""Test helpers for writing study datasets and comparing results."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cohortlens.definitions import SHARED_RELATIONS, T_SCORE_SQL, get_sql_definition
from cohortlens.sources.filesystem import touch
from cohortlens.sources.outputs import Output
from cohortlens.sources.study import SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def add_part(study_dir: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Append ``rows`` to a study table as a new Parquet part file."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    table_dir = study_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(part, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_study(study_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a study directory and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        add_part(study_dir, table_name, tables.get(table_name, []))
    return str(study_dir)


def read_output_table(spark: SparkSession, output_dir: Path) -> DataFrame:
    """Read the current version of a job's output table."""
    return Output(spark, str(output_dir)).read()


def read_text_output(output_dir: Path | str) -> str:
    """Read and concatenate the part files of a text output in file name order."""
    parts = sorted(Path(str(output_dir).removeprefix("file:")).glob("part-*"))
    return "".join(part.read_text(encoding="utf-8") for part in parts)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


@contextmanager
def stop_before_completing(version: str) -> Iterator[None]:
    """Inject and expect a failure just before committing an output with ``version`` in its path."""

    def touch_or_raise(spark: SparkSession, path: str) -> None:
        if version in path:
            raise InterruptedError("stopped on purpose")
        touch(spark, path)

    with patch("cohortlens.sources.outputs.touch", touch_or_raise):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def submit_parametrized_checks(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` with the parameters of each test that uses the fixture.

    Yields the futures keyed by test node ID. Checks run concurrently because a single small job
    leaves most cores idle.
    """
    selected_items = [
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.nodeid: pool.submit(check, **item.callspec.params)
        for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return pa.table(connection.sql(statement))


def query_shared_relations(data_dir: str, query: str) -> pa.Table:
    """Run a ``SELECT`` against the relations shared by the SQL definitions."""
    shared_sql = SHARED_RELATIONS.read_text(encoding="utf-8")
    return run_sql(data_dir, (shared_sql + query).replace("$t_score", T_SCORE_SQL))


def load_log_matrix(data_dir: str) -> tuple[list[dict], list[int], np.ndarray]:
    """Load a study's row metadata, gene positions and log-expression matrix (NaN where missing)."""
    rows = run_sql(
        data_dir, "SELECT * EXCLUDE cells FROM expression_rows ORDER BY 1"
    ).to_pylist()
    positions = run_sql(data_dir, "SELECT pos FROM gene_columns ORDER BY 1")[
        "pos"
    ].to_pylist()
    cells = query_shared_relations(
        data_dir, "SELECT row_id, pos, log_value FROM stored_cells"
    )
    log_matrix = np.full((len(rows), len(positions)), np.nan)
    row_indices = np.searchsorted(
        [row["row_id"] for row in rows], cells["row_id"].to_numpy()
    )
    log_matrix[row_indices, np.searchsorted(positions, cells["pos"].to_numpy())] = (
        cells["log_value"].to_numpy()
    )
    return rows, positions, log_matrix


def auc(values: Sequence[float], is_case: Sequence[bool]) -> float:
    """Compute the ROC AUC over all (case, control) pairs, counting ties as 0.5."""
    values = np.asarray(values)
    is_case = np.asarray(is_case, dtype=bool)
    return float((np.sign(values[is_case, None] - values[~is_case]) + 1).mean() / 2)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def _sort_key(row: Sequence) -> tuple:
    exact = [
        (value is not None, value)
        for value in row
        if not isinstance(value, (float, list))
    ]
    return exact, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return actual == expected


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order (float tolerance 1e-9)."""
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def assert_keyed_rows(
    rows: Sequence[Sequence], expected: dict[tuple, Sequence]
) -> None:
    """Assert exactly one row per key in ``expected``, holding the key followed by its values."""
    n_key_columns = len(next(iter(expected)))
    assert Counter(row[:n_key_columns] for row in rows) == Counter(list(expected))
    for row in rows:
        for actual_value, expected_value in zip(
            row[n_key_columns:], expected[row[:n_key_columns]], strict=True
        ):
            assert actual_value == expected_value or math.isclose(
                actual_value, expected_value, rel_tol=1e-7, abs_tol=1e-9
            ), row


def assert_matches_sql(result_df: DataFrame, job: Callable, data_dir: str) -> None:
    """Assert that ``result_df`` matches the output of the job's SQL definition for the study."""
    assert_same_table(result_df.toArrow(), run_sql(data_dir, get_sql_definition(job)))
