"""Test the command-line interface."""

import json

import pytest

from stowline.cli import main


def test_lists_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    assert (
        "job_status_counts            The number of jobs in each status."
        in capsys.readouterr().out
    )


def test_commands_share_persisted_ledger(spark, odd_dir, tmp_path, capsys):
    ledger_args = ["--ledger", str(tmp_path / "ledger")]
    assert main(["ledger-apply", "--data", odd_dir, *ledger_args]) == 0
    assert (
        main(
            [
                "query",
                "job_status_counts",
                "--data",
                odd_dir,
                "--output",
                str(tmp_path / "counts"),
            ]
        )
        == 0
    )
    assert main(["ledger-export", *ledger_args, "--output", str(tmp_path)]) == 0
    counts = dict(spark.read.parquet(str(tmp_path / "counts")).collect())
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {
        "jobs": counts["completed"]
    }


@pytest.mark.parametrize(
    "request_words",
    [["manifest", "not-a-ref"], ["sync", "a", "b", "--filter", "*.tmp"]],
)
def test_invalid_arguments_print_error_and_return_exit_code_two(
    spark, odd_dir, tmp_path, capsys, request_words
):
    assert main([*request_words, "--data", odd_dir, "--output", str(tmp_path)]) == 2
    assert capsys.readouterr().err.startswith(f"stowline {request_words[0]}: ")


def test_creates_and_deletes_repositories_by_name(spark, empty_dir, tmp_path, capsys):
    path_args = ["--data", empty_dir, "--state", str(tmp_path)]
    assert main(["create-repository", "atlas", "s3://lake/atlas", *path_args]) == 0
    assert '"created": 1' in capsys.readouterr().out
    assert main(["delete-repository", "atlas", "ghost", *path_args]) == 0
    assert (
        '"deleted_repositories": 1, "unknown_repositories": 1'
        in capsys.readouterr().out
    )
    assert main(["repositories", *path_args]) == 0
    assert "atlas" not in capsys.readouterr().out


def test_cancel_overdue_does_not_require_load_ids(spark, empty_dir, tmp_path, capsys):
    path_args = [
        "--data",
        empty_dir,
        "--ledger",
        str(tmp_path / "ledger"),
        "--state",
        str(tmp_path / "state"),
    ]
    assert main(["cancel", "--overdue", "3600", *path_args]) == 0
    assert '"new_requests": 0' in capsys.readouterr().out
