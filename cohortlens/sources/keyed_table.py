"""Upserts into a stored table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlens.operators.joins import Lookup
from cohortlens.operators.ordering import latest_per_key
from cohortlens.sources.outputs import Output
from cohortlens.workspace import checkpoint


def upsert(
    table: Output,
    updates_df: DataFrame,
    key_cols: Sequence[str],
    recency: Sequence[str] = (),
) -> None:
    """Merge ``updates_df`` into the table on the non-null ``key_cols``, rewriting it in full.

    For each key, keep the row with the greatest ``recency``. Without recency columns, the updates
    must have one row per key, which replaces the existing row. Both modes are idempotent. Only
    existing rows with an updated key are compared; the rest are copied unchanged.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_per_key(df, key_cols, recency) if recency else df

    if not table.versions():
        table.write(deduplicate(updates_df))
        return
    existing_df = table.read(updates_df.schema)
    changes_df = checkpoint(deduplicate(updates_df))
    changed_keys = Lookup(changes_df.select(*key_cols))
    if recency:
        changes_df = deduplicate(
            changed_keys.join(existing_df, key_cols, how="semi").unionByName(changes_df)
        )
    table.write(
        changes_df.unionByName(changed_keys.join(existing_df, key_cols, how="anti"))
    )
