"""Tests for the CLI and the shared workspace."""

from unittest.mock import Mock

import pytest

from cohortlens import cli
from cohortlens.workspace import new_scratch_path, get_shared_dir
from tests.support import read_output_table, collect_sorted_tuples


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_job_prints_and_saves_result(spark, example, tmp_path, capsys):
    cli.main(["rank_files", *example, "--k", "2", "--save", str(tmp_path)])
    assert "4.10842" in capsys.readouterr().out
    assert collect_sorted_tuples(
        read_output_table(spark, tmp_path), "rank", "cluster_id"
    ) == [(1, "1"), (2, "8")]


def test_list_parameter_accepts_multiple_values(example, capsys):
    cli.main(["report_clusters", *example, "7", "42"])
    stdout = capsys.readouterr().out
    assert "2.95292" in stdout
    assert "no_such_id" in stdout


def test_file_options_are_exposed_as_flags(example, capsys):
    columns = ["PATIENT_ID", "DIAGNOSIS", "name", "subunits(Entrez IDs)"]
    cli.main(
        ["rank_files", *example, "--quoted", "--rule", "deny", "--columns", *columns]
    )
    assert "up|" in capsys.readouterr().out


def test_help_lists_every_job():
    assert all(
        name in cli.build_parser().format_help()
        for name in ("rank_files", "stream_route_cohorts")
    )


def make_cluster_session(checkpoint_dir):
    session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.conf.get.return_value = checkpoint_dir
    return session


def test_workspace_uses_configured_checkpoint_dir():
    assert new_scratch_path(make_cluster_session("hdfs:///shared/"), "job").startswith(
        "hdfs:///shared/cohortlens/job-"
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session(None))
