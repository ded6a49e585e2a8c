"""Tests for the command-line interface."""

from datetime import date
from decimal import Decimal

import pytest

from saldomart import cli
from saldomart.catalog import JOBS
from saldomart.streaming.runner import TriggerConfig
from tests.landing import make_run_pages, write_landing


def test_lists_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(JOBS)


@pytest.mark.parametrize(
    ("job", "texts", "expected"),
    [
        (
            "pnl_matrix",
            ["year=2026", "vendor=007", "vendor=8"],
            {"year": 2026, "vendor": ["007", "8"]},
        ),
        ("open_items_aging", ["as_of=2026-01-31"], {"as_of": date(2026, 1, 31)}),
        ("audit_sample", ["interval=0.10"], {"interval": Decimal("0.10")}),
        ("check_incremental_vs_full", ["windows=7"], {"windows": [7]}),
        (
            "stream_open_items",
            ["pace=1 hour", "target=t"],
            {"pace": TriggerConfig("1 hour"), "target": "t"},
        ),
    ],
)
def test_parses_arguments_to_job_parameter_types(job, texts, expected):
    assert cli.parse_job_arguments(JOBS[job], texts) == expected


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "trial_balance", "nowhere"],
        ["run", "trial_balance", "nowhere", "colour=red"],
        ["run", "pnl_matrix", "nowhere", "colour=red"],
        ["run", "audit_sample", "nowhere", "interval=much"],
        ["sql", "nowhere", "select 1"],
        ["load", "in", "out", "--window-days", "-1"],
    ],
)
def test_invalid_input_exits_with_error_message(spark, capsys, arguments):
    assert cli.main(arguments) == cli.EXIT_BAD_INPUT
    assert capsys.readouterr().err.startswith("error: ")


def test_incremental_load_exit_code_reports_rejected_latest_run(
    spark, tmp_path, capsys
):
    landing = write_landing(
        tmp_path, service_pages=make_run_pages(date(2026, 7, 5), skip="gl_entries")
    )
    command = ["load", landing, str(tmp_path / "out")]
    assert cli.main(command) == 0
    assert "v_plan_actual_vendor" in capsys.readouterr().out
    assert cli.main([*command, "--mode", "incremental"]) == cli.EXIT_RUN_REFUSED
