"""Test distributed operators against brute-force results on multi-partition input."""

import random
import statistics
from itertools import accumulate, combinations
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.cells import (
    cast_cells,
    finite,
    log_number,
    number,
    plain_integer,
)
from cohortlens.operators import ordering, redundancy
from cohortlens.operators.graphs import connected_components, endpoint_totals
from cohortlens.operators.joins import Lookup, local_table
from cohortlens.operators.medians import column_medians
from cohortlens.operators.ordering import (
    head_rows,
    number_in_groups,
    number_rows,
    running_minimum,
)
from cohortlens.operators.overlaps import find_overlaps
from cohortlens.operators.redundancy import (
    flag_redundant_clusters,
    with_connected_components,
)
from cohortlens.plans.inference.robustness import leave_one_batch_out
from cohortlens.plans.inference.significance import cluster_rank_sum
from cohortlens.plans.quality.checks import replicate_concordance
from tests.support import (
    assert_matches_sql,
    setting,
    collect_sorted_tuples,
    write_study,
)


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def apply(spark, column_fn, texts):
    df = local_table(spark, zip(texts), "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


@pytest.mark.parametrize(
    "parse", [number, lambda cell: finite(cast_cells(F.array(cell))[0])]
)
def test_parses_only_plain_finite_decimals(spark, parse):
    valid_inputs = {
        "12": 12,
        "-0.03": -0.03,
        "+2.5": 2.5,
        ".5": 0.5,
        "7.": 7,
        "1e-04": 1e-4,
        " 3\t": 3,
        "\v4\n": 4,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "NA",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "1d",
        "1f",
        "0x1p3",
        "-0X1P3",
        "1_0",
    ]
    invalid_inputs += [
        ".",
        "1e",
        "1.2.3",
        "١",
        "\x011",
        "1\x01",
        " 1",
        "1 2",
        "+",
        "1e+",
        "0x1p",
        "9" * 400,
        "1\x7f",
    ]
    assert apply(
        spark, parse, [*valid_inputs, *invalid_inputs]
    ) == valid_inputs | dict.fromkeys(invalid_inputs)


def test_log_number_clamps_to_zero_and_preserves_missing_values(spark):
    assert apply(spark, log_number, ["3", "-5", "NA"]) == {"3": 2, "-5": 0, "NA": None}


def test_plain_integer_normalizes_integer_strings(spark):
    expected = {
        " 007": "7",
        "+40\n": "40",
        "-0": "0",
        "-01": "-1",
        "9" * 50: "9" * 50,
        "5.0": None,
        "": None,
    }
    assert apply(spark, plain_integer, expected) == expected


def test_number_rows_numbers_each_group_across_partitions(spark):
    rows = [
        (group, value)
        for group, size in (("hot", 300), ("cold", 5))
        for value in range(size)
    ]
    df = local_table(spark, rows, "group string, value int").repartition(5)
    numbered_df, group_sizes = number_rows(df, [F.desc("value")], "nth", by=["group"])
    assert group_sizes == {("hot",): 300, ("cold",): 5}
    assert collect_sorted_tuples(numbered_df) == sorted(
        (group_sizes[group,] - value, group, value) for group, value in rows
    )


@pytest.mark.parametrize("n", [3, 1000])
def test_head_rows_are_numbered_in_order(spark, n):
    head_df = head_rows(
        spark.range(0, 50, numPartitions=4), n, [F.desc("id")], position="nth"
    )
    assert (
        collect_sorted_tuples(head_df)
        == list(enumerate(range(49, -1, -1), start=1))[:n]
    )


def test_running_minimum_spans_partitions(spark):
    values = [random.Random(seed).random() for seed in range(200)]
    df = local_table(spark, enumerate(values), "at int, value double")
    running_min_df = running_minimum(df, ["at"], "value", "least")
    assert collect_sorted_tuples(running_min_df, "at", "least") == list(
        enumerate(accumulate(values, min))
    )


@pytest.mark.parametrize("buckets", [3, 4096])
def test_medians_are_exact(spark, monkeypatch, buckets):
    monkeypatch.setattr("cohortlens.operators.medians.BUCKETS", buckets)
    rng = random.Random(0)
    columns = {
        0: [1e9 + rng.random() for _ in range(200)],
        1: [rng.gauss(0, 1) * 10 ** rng.randint(-300, 300) for _ in range(101)],
        2: [0.0] * 50 + [-0.0] * 10 + [1.0] * 60,
        4: [2.5] * 7,
        5: [-5e-324, 1e308],
    }
    rows = [
        (column, value) for column, values in columns.items() for value in values
    ] + [(3, None)]
    medians = column_medians(local_table(spark, rows, "column int, value double"))
    assert medians == {
        column: statistics.median(values) for column, values in columns.items()
    }


def test_shuffle_join_balances_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("cohortlens.operators.joins.MAX_BROADCAST_BYTES", 0)
    facts_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup = Lookup(spark.range(30_000).selectExpr("id AS key", "-id AS payload"))
    joined_df = lookup.join(facts_df, ["key"], spread_by=["id"]).where("payload = -key")
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 1.3 * statistics.mean(partition_sizes)


def test_endpoint_totals_adds_edge_weight_to_both_endpoints(spark):
    edges_df = local_table(
        spark,
        [("a", "b", 3), ("b", "b", 5), (None, "a", None)],
        "src string, dst string, weight int",
    )
    assert collect_sorted_tuples(endpoint_totals(edges_df)) == [
        ("a", 3, 2),
        ("b", 13, 3),
    ]


def test_connected_components_handles_long_paths_and_star_graphs(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1100), 100)
    star_edges = [(2050, leaf) for leaf in range(2000, 2100)]
    edges = [
        *zip(range(100), range(1, 100)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *star_edges,
        (5000, 5000),
    ]
    components_df = connected_components(local_table(spark, edges, "src int, dst int"))
    assert collect_sorted_tuples(components_df) == [
        (min_node + offset, min_node)
        for min_node in (0, 1000, 2000)
        for offset in range(100)
    ]


def test_overlaps_are_exact_with_hub_genes_and_duplicate_sets(spark):
    rng = random.Random(0)
    gene_sets = {
        str(i): {
            *rng.sample(range(3), rng.randint(0, 3)),
            *rng.sample(range(3, 25), rng.randint(1, 6)),
        }
        for i in range(300)
    } | {f"copy {i}": {0, 7} for i in range(20)}
    members = [
        (cluster_id, str(gene))
        for cluster_id, genes in gene_sets.items()
        for gene in genes
    ]
    overlaps = find_overlaps(
        local_table(spark, members, "cluster_id string, gene_id string")
    )
    assert collect_sorted_tuples(overlaps.cluster_pairs()) == [
        (a, b, len(gene_sets[a] & gene_sets[b]), jaccard)
        for a, b in combinations(sorted(gene_sets), 2)
        if (
            jaccard := len(gene_sets[a] & gene_sets[b])
            / len(gene_sets[a] | gene_sets[b])
        )
        >= 0.5
    ]


def test_leave_one_batch_out_preserves_precision_with_extreme_outlier(spark, tmp_path):
    rows = [
        (i, f"P{i}", "14"[i % 2], i % 5, None, [str(i * i % 11), "3"])
        for i in range(40)
    ]
    data_dir = write_study(
        tmp_path,
        expression_rows=[*rows, (99, "spike", "4", 0, None, ["1e12", "1e12"])],
        gene_columns=[(2, "varied"), (3, "flat")],
        gene_clusters=[(gene, None, None, None, gene) for gene in ("varied", "flat")],
    )
    assert_matches_sql(
        leave_one_batch_out(spark, data_dir), leave_one_batch_out, data_dir
    )


@pytest.mark.parametrize("job", [cluster_rank_sum, replicate_concordance])
def test_job_matches_sql_when_groups_span_partitions(spark, awkward_dir, job):
    assert_matches_sql(job(spark, awkward_dir), job, awkward_dir)


def test_groups_are_numbered_across_slices(spark):
    rows = [
        ("hot" if value % 3 == 0 else f"{value % 11}", value) for value in range(900)
    ]
    df = local_table(spark, rows, "key string, value int")
    assert collect_sorted_tuples(
        number_in_groups(df, ["key"], [F.desc("value")], "nth")
    ) == sorted(
        (key, value, sum(k == key and v >= value for k, v in rows))
        for key, value in rows
    )


def test_find_overlaps_splits_skewed_cluster_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("cohortlens.operators.joins.ROWS_PER_PART", 50)
    gene_sets = {"huge": range(600), "most": range(100, 600)} | {
        f"s{i}": [i] for i in range(700)
    }
    members = [
        (cluster_id, str(gene))
        for cluster_id, genes in gene_sets.items()
        for gene in genes
    ]
    with patch.object(
        ordering, "checkpoint", wraps=ordering.checkpoint
    ) as checkpoint_spy:
        overlaps = find_overlaps(
            local_table(spark, members, "cluster_id string, gene_id string")
        )
    assert collect_sorted_tuples(overlaps.cluster_pairs()) == [
        ("huge", "most", 500, 500 / 600)
    ]
    slice_counts_df = (
        checkpoint_spy.call_args.args[0]
        .where("set_id = 'huge'")
        .groupBy(ordering.SLICE)
        .count()
    )
    assert max(count for _, count in slice_counts_df.collect()) < 300


def test_redundancy_check_processes_independent_components_in_one_wave(
    spark, monkeypatch
):
    monkeypatch.setattr(redundancy, "WAVE_SIZE", 1)
    rows = [
        (rank, str(rank), [f"family {rank % 20}", f"own {rank}"]) for rank in range(60)
    ]
    ranking_df = local_table(
        spark, rows, "rank bigint, cluster_id string, genes array<string>"
    )
    assert (
        with_connected_components(ranking_df).select("group").distinct().count() == 20
    )
    with patch.object(
        redundancy, "_decide_wave", wraps=redundancy._decide_wave
    ) as decide_wave_spy:
        actual = collect_sorted_tuples(
            flag_redundant_clusters(ranking_df), "rank", "covered_by"
        )
    assert actual == [
        (rank, None if rank < 20 else str(rank % 20)) for rank in range(60)
    ]
    assert decide_wave_spy.call_count == 1
