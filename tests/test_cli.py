"""Tests for the command-line interface."""

import pytest

from holdfast import cli
from tests.support import get_data_dir


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.get_jobs())


def test_passes_options_to_job_and_saves_result(spark, tmp_path, capsys):
    result_path = f"{tmp_path}/result"
    cli.main(
        [
            "bootstrap_intervals",
            get_data_dir("sf0.001"),
            "--resamples",
            "120",
            "--metrics",
            "f1",
            "accuracy",
            "--save-result",
            result_path,
            "--result-format",
            "json",
        ]
    )
    saved_rows = spark.read.json(result_path).collect()
    assert {(row["metric"], row["n_valid"]) for row in saved_rows} == {
        ("f1", 120),
        ("accuracy", 120),
    }
    assert "ci_lower" in capsys.readouterr().out


def test_streaming_job_accepts_output_dir_and_files_per_batch(spark, tmp_path):
    cli.main(
        [
            "request_rates_stream",
            get_data_dir("sf0.001"),
            "--output-dir",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    assert (tmp_path / "request_rates" / "_checkpoint").is_dir()
