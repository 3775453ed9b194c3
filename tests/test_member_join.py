"""Test joining measurements to a catalog that is too large to broadcast."""

from cohortlens.operators.joins import local_table
from cohortlens.operators.members import join_members
from tests.support import collect_sorted_tuples


def test_unmeasured_catalog_genes_do_not_force_shuffle_join(spark, monkeypatch, capsys):
    monkeypatch.setattr("cohortlens.operators.joins.MAX_BROADCAST_BYTES", 2000)
    member_rows = [
        ("a", "g"),
        ("a", "g"),
        ("b", None),
        *(("c", str(gene)) for gene in range(500)),
    ]
    members_df = local_table(spark, member_rows, "cluster_id string, gene_id string")
    cells_df = local_table(
        spark, [("g", 1), ("g", 2), ("h", 3), (None, 4)], "gene_id string, x int"
    )
    joined_df = join_members(cells_df, members_df)
    joined_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert collect_sorted_tuples(joined_df) == [("a", "g", 1)] * 2 + [("a", "g", 2)] * 2
