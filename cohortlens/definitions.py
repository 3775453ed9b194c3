"""Reference SQL definitions of the job results.

A job with a closed-form result has a ``<job name>.sql`` file next to its module. The queries
target DuckDB, read views named after the study's tables, and favour readability over
performance. The test suite compares each job's output with its reference query.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_RELATIONS = Path(__file__).parent / "plans" / "shared_relations.sql"

# Substituted for the ``$t_score`` placeholder: the t statistic of a group's ``score`` by ``arm``.
T_SCORE_SQL = """(avg(score) FILTER (arm = 'case') - avg(score) FILTER (arm = 'control'))
    / nullif(sqrt(
        var_pop(score) FILTER (arm = 'case') / count(score) FILTER (arm = 'case')
        + var_pop(score) FILTER (arm = 'control') / count(score) FILTER (arm = 'control')
    ), 0)"""


def get_sql_definition(job: Callable) -> str | None:
    """Return a self-contained reference query for ``job``, or None if it has no SQL definition."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.exists():
        return None
    shared_sql, query = (
        path.read_text(encoding="utf-8") for path in (SHARED_RELATIONS, sql_path)
    )
    return f"{shared_sql}SELECT * FROM (\n{query})".replace("$t_score", T_SCORE_SQL)
