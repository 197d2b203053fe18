"""Tests for the command-line interface."""

import pytest

from tallyhouse import cli
from tallyhouse.plans.staff.upkeep import DEMOGRAPHICS_SCHEMA
from tallyhouse.plans.toll.streams import read_traffic
from tallyhouse.sources.datasets import table_path
from tests.support import assert_rows_equal, collect_rows, write_parquet


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_list_queries_includes_descriptions(run):
    assert "The ten customers with the most revenue." in run("list-queries")


def test_query_writes_result_to_output_path(spark, run, awkward_dir, tmp_path):
    output = str(tmp_path / "out")
    run(
        "query",
        "--name",
        "movies_in_period",
        "--data-dir",
        awkward_dir,
        "--output",
        output,
    )
    assert_rows_equal(spark.read.parquet(output), [(4,)])


def test_parameters_are_passed_to_named_query(spark, run, sample_dir, tmp_path):
    assert "--param as_of=2025-01-01" in run("list-queries")
    path_args = ["--data-dir", sample_dir, "--output", tmp_path / "top"]
    run("query", "--name", "top_customers", "--param", "k=4", *path_args)
    assert spark.read.parquet(str(tmp_path / "top")).count() == 4

    def query_ages(*params):
        return cli.query(spark, "customer_report", sample_dir, param=params).select(
            "age"
        )

    assert_rows_equal(
        query_ages("as_of=2035-01-01").selectExpr("age - 10"),
        collect_rows(query_ages()),
    )


@pytest.mark.parametrize("param", ["rows=4", "k", "k=four"])
def test_query_rejects_invalid_parameter(spark, sample_dir, param):
    with pytest.raises(ValueError):
        cli.query(spark, "top_customers", sample_dir, param=[param])


def test_numeric_options_are_passed_to_job(run, tmp_path):
    table = tmp_path / "staff"
    write_parquet(table / "rows", [(1, "A", "B", 50)], DEMOGRAPHICS_SCHEMA)
    assert "deleted=1" in run(
        "purge-retired-staff", "--table", table, "--age-limit", 50
    )


def test_stream_runs_to_completion(spark, run, awkward_dir, tmp_path):
    run(
        "stream-tolls",
        "--source",
        table_path(awkward_dir, "toll_messages"),
        "--target",
        tmp_path,
    )
    assert read_traffic(spark, str(tmp_path)).count() == 10


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help(run, job):
    with pytest.raises(SystemExit, match="0"):
        run(job.__name__.replace("_", "-"), "--help")
