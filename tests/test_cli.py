"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import datetime

import pytest

from packhouse import cli
from tests.support import bag, read_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize(
    ("job", "options", "expected"),
    [
        ("dependency_tree", ["--version-id", "7"], [(7, 1), (7, 2)]),
        ("versions_released_between", ["--start", "2025-10-01"], [(42, "2.15.0")]),
        ("search_by_name", ["--keywords", "NUM", "zzz"], [("NUM", 1, "numpy", None)]),
        (
            "run_sql",
            ["--query", "SELECT :n + 1 AS next", "--parameters", '{"n": 4}'],
            [(5,)],
        ),
        ("stream_audit_state", ["--files-per-batch", "1"], []),
    ],
)
def test_passes_options_to_job(science_dir, tmp_path, job, options, expected):
    cli.main([job, science_dir, *options, "--save-to", f"{tmp_path}/result.parquet"])
    assert bag(read_rows(tmp_path, "result")) == bag(expected)


def test_prints_result_when_not_saved(science_dir, capsys):
    cli.main(["environment_summary", science_dir])
    assert "bob_env" in capsys.readouterr().out


def test_change_job_accepts_multiple_registry_dirs_and_run_time():
    command = "admit_installs base newer --feed-dir feed --target-dir out --run-time 2027-01-02T03:00"
    options = cli.build_parser().parse_args(command.split())
    assert (options.registry_dir, options.feed_dir) == (["base", "newer"], "feed")
    assert (options.target_dir, options.run_time) == ("out", datetime(2027, 1, 2, 3))


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for job in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job, "--help"])
        assert job in capsys.readouterr().out
