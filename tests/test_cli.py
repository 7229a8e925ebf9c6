"""Tests for the command-line interface."""

import pytest

from routebeat import cli
from routebeat.jobs import all_jobs
from tests.support.tables import read_rows


@pytest.fixture
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda local_cores, settings: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_job_accepts_options_and_saves_result(shared_session, sample_dir, tmp_path):
    cli.main(
        [
            "dim_time",
            sample_dir,
            "--window",
            "2025-06-01..2025-06-03",
            "--save",
            str(tmp_path),
        ]
    )
    assert sorted(row["dia"] for row in read_rows(tmp_path, "dim_time")) == [1, 2, 3]


def test_prints_result_without_save_option(shared_session, sample_dir, capsys):
    cli.main(["sql", sample_dir, "--query", "SELECT count(*) FROM dim_time"])
    assert "365" in capsys.readouterr().out
