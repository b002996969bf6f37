"""Tests for the command-line interface."""

import pytest

from phraseshelf import cli
from tests.compare import collect_sorted_rows


def test_every_job_supports_help(capsys):
    for argv in (["--help"], *([name, "--help"] for name in cli.get_all_jobs())):
        with pytest.raises(SystemExit) as exc_info:
            cli.main(argv)
        assert exc_info.value.code == 0
    assert "--no-complete-dates" in capsys.readouterr().out


def test_save_option_writes_report_as_parquet(spark, awkward_dir, tmp_path):
    cli.main(
        ["top_categories", awkward_dir, "--count", "2", "--save", str(tmp_path / "top")]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "top")).select("place")
    ) == [(1,), (2,)]


def test_job_populates_specified_database(spark, awkward_dir, tmp_path, capsys):
    options = [
        "--phrase",
        "slide 3",
        "--warehouse",
        str(tmp_path),
        "--database",
        "front_end",
    ]
    cli.main(["popularity_report", awkward_dir, *options])
    assert "slide 3" in capsys.readouterr().out
    assert collect_sorted_rows(spark.table("front_end.popularity")) == [
        ("slide 3", 0, 0, 4, 1, 4.0)
    ]


def test_job_that_writes_tables_requires_warehouse_option(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["search_to_history", awkward_dir])
    assert "--warehouse" in capsys.readouterr().err
