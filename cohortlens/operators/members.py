"""The cluster catalogue as a membership table, and lookups and joins against it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.cells import null_to_zero
from cohortlens.functions.csv_fields import split_fields
from cohortlens.operators.joins import Lookup

MEMBER_SEPARATOR = ";"


def member_list(members: Column, sep: str = MEMBER_SEPARATOR) -> Column:
    """Split a member list into verbatim tokens; a null list yields one empty token."""
    return split_fields(F.coalesce(members, F.lit("")), sep)


def explode_members(
    catalog: DataFrame, sep: str = MEMBER_SEPARATOR, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode member lists into rows of ``cluster_id``, 1-based ``position`` and ``gene_id``.

    Nothing is trimmed or dropped, so a gene that is listed twice counts twice downstream.
    """
    tokens = F.posexplode(member_list(F.col("members"), sep)).alias(
        "position", "gene_id"
    )
    exploded = catalog.select(*keep, "cluster_id", tokens)
    return exploded.withColumn("position", F.col("position") + 1)


def gene_sets(catalog: DataFrame) -> DataFrame:
    """Return the distinct non-empty ``gene_id`` values per ``cluster_id`` across the catalogue."""
    non_empty = explode_members(catalog).where(F.col("gene_id") != "")
    return non_empty.select("cluster_id", "gene_id").distinct()


def aggregate_members(catalog: DataFrame) -> DataFrame:
    """Return ``n_rows`` and the sorted non-empty ``members`` per cluster, keeping duplicates.

    Duplicates are pre-aggregated into counts, so repeated rows do not increase the shuffle size.
    """
    gene_counts = (
        explode_members(catalog)
        .groupBy("cluster_id", "gene_id")
        .agg(
            F.count("*").cast("int").alias("times"),
            F.count_if(F.col("position") == 1).alias("n_rows"),
        )
    )
    runs = F.sort_array(
        F.collect_list(F.when(F.col("gene_id") != "", F.struct("gene_id", "times")))
    )
    genes = F.flatten(
        F.transform(runs, lambda run: F.array_repeat(run.gene_id, run.times))
    )
    return gene_counts.groupBy("cluster_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.array_join(genes, MEMBER_SEPARATOR).alias("members"),
    )


def lookup_sets(catalog: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``found``, ``n_rows`` and ``members`` to each row of ``ids`` by ``cluster_id``."""
    requested_ids = Lookup(ids.select("cluster_id").distinct())
    entries = requested_ids.join(
        catalog, ["cluster_id"], spread_by=["members"], how="semi"
    )
    joined = Lookup(aggregate_members(entries)).join(
        ids, ["cluster_id"], spread_by=ids.columns, how="left"
    )
    n_rows = F.col("n_rows")
    return joined.select(
        *ids.columns,
        n_rows.isNotNull().alias("found"),
        null_to_zero(n_rows).alias("n_rows"),
        "members"
    )


def join_members(cells: DataFrame, members: DataFrame) -> DataFrame:
    """Join long-format measurements to cluster memberships on ``gene_id`` (many-to-many).

    Most memberships in a large catalogue refer to unmeasured genes. These are filtered out first,
    so the rest can usually be broadcast to avoid shuffling the measurements.
    """
    memberships = Lookup(members.select("cluster_id", "gene_id"))
    if not memberships.is_small and not cells.isStreaming:
        genes = Lookup(cells.select("gene_id").distinct())
        memberships = Lookup(
            genes.join(memberships.frame, ["gene_id"], ["cluster_id"], how="semi")
        )
    return memberships.join(cells, ["gene_id"], spread_by=cells.columns).select(
        "cluster_id", *cells.columns
    )
