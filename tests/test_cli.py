"""Tests that CLI commands dispatch to the entry points and jobs."""

import re
import time

import pytest

from clickloom.cli import main
from clickloom.sources.exports import read_lines
from clickloom.sources.stored import StoredTable
from tests.support import JOBS


def test_export_uses_preset_users(spark, tmp_path):
    main(["export", "--output", str(tmp_path), "--base-time", "1000000"])
    users = read_lines(spark, str(tmp_path)).select("body.user").distinct().collect()
    assert {row.user for row in users} == {f"user{user_no}" for user_no in range(1, 7)}


def test_send_writes_one_report_per_user(spark, tmp_path, capsys):
    main(
        [
            "send",
            "--dry-run",
            "--users",
            "3",
            "--header",
            "x-api-version=1",
            "--output",
            str(tmp_path),
        ]
    )
    assert re.fullmatch(r"Delivered \d+ of \d+ events\n", capsys.readouterr().out)
    assert StoredTable(spark, f"{tmp_path}/reports").read().count() == 3


@pytest.mark.usefixtures("spark")
def test_send_background_prints_acknowledgement_before_summary(tmp_path, capsys):
    main(["send-background", "--dry-run", "--users", "2", "--output", str(tmp_path)])
    assert re.fullmatch(
        r"Processing started\nDelivered [1-9]\d* of \d+ events\n",
        capsys.readouterr().out,
    )


@pytest.mark.usefixtures("spark")
def test_restart_reuses_seed_and_base_time(tmp_path, capsys):
    command = [
        "send-background",
        "--dry-run",
        "--users",
        "2",
        "--output",
        str(tmp_path),
    ]
    main(command)
    first_output = capsys.readouterr().out
    time.sleep(1)
    main(command)
    assert capsys.readouterr().out == first_output
    with pytest.raises(ValueError, match="differs in traffic"):
        main([*command, "--seed", "1"])


def test_send_requires_url_or_dry_run(tmp_path):
    with pytest.raises(SystemExit):
        main(["send", "--output", str(tmp_path)])


def test_lists_all_jobs_and_runs_job_by_name(spark, data_dir, tmp_path, capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        JOBS
    )
    main(
        [
            "run",
            "active_users",
            "--data-dir",
            data_dir,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert "weekly_users" in spark.read.parquet(f"{tmp_path}/result").columns
