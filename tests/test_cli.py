"""Tests for the command-line interface."""

import pytest

from macroloom.cli import main
from macroloom.jobs import JOBS
from macroloom.sources.output import Output
from tests.tables import day, write_tables, listed, make_version


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("macroloom.cli.build_session", lambda: spark)


@pytest.fixture
def folders(tmp_path) -> list[str]:
    rows = [
        make_version(year, "S", f"{year}-03-01", year - 2017, "2024-01-01")
        for year in (2018, 2019, 2020)
    ]
    data_dir = write_tables(tmp_path, observations=rows, series_catalog=[listed("S")])
    return ["--input", data_dir, "--output", str(tmp_path / "out")]


def test_writes_result_for_job_without_output_tables(spark, folders):
    main(["latest_release", *folders])
    assert (
        Output(spark, folders[-1]).table("results/latest_release").read().count() == 3
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)
