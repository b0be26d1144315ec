"""Verify that the CLI exposes every job and reports the outcome through its exit code."""

from decimal import Decimal

import pytest

from promptaudit import cli
from promptaudit.sources.schemas import (
    AUDIT_EVENTS,
    DEPARTMENTS,
    MODEL_REPLIES,
    PII_EVENTS,
    PROMPT_REQUESTS,
    REQUEST_LOGS,
    USERS,
)
from promptaudit.sources.store import read_table
from promptaudit.star.usage_summary import USAGE_SUMMARY
from tests.building import department, event, reply, request, user, write_tables


@pytest.fixture
def star_dir(spark, tmp_path):
    tables = {DEPARTMENTS: [department(1)], USERS: [user(1)], AUDIT_EVENTS: [event(1)]}
    return write_tables(tmp_path / "star", {**tables, PII_EVENTS: []})


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize("command", cli.JOBS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and "_dir" in capsys.readouterr().out


def test_validate_reports_result_in_exit_code(star_dir, out_dir):
    assert cli.main(["validate", star_dir, out_dir]) == cli.PASSED
    write_tables(star_dir, {AUDIT_EVENTS: [event(2, cost="0")]})
    assert cli.main(["validate", star_dir, out_dir]) == cli.FAILED_VALIDATION


def test_reports_run_by_name_and_are_idempotent(spark, star_dir, out_dir):
    for _ in range(2):
        assert (
            cli.main(
                ["reports", star_dir, out_dir, "--names", "pii_rate", "cost_sanity"]
            )
            == 0
        )
    assert spark.read.parquet(f"{out_dir}/risk_quality/pii_rate").collect() == [
        (1, 1, 0, 0.0)
    ]
    assert "cost_usd" in spark.read.parquet(f"{out_dir}/validation/cost_sanity").columns


def test_invalid_input_prints_error_message(star_dir, out_dir, capsys):
    assert (
        cli.main(["reports", star_dir, out_dir, "--names", "weather"]) == cli.BAD_INPUT
    )
    assert "unknown reports: weather" in capsys.readouterr().err
    assert cli.main(["load-star", star_dir, out_dir]) == cli.BAD_INPUT
    assert "there is no table request_logs" in capsys.readouterr().err


def test_query_and_sql_commands_output_results(
    spark, star_dir, out_dir, tmp_path, capsys
):
    assert cli.main(["query", "daily_usage", star_dir, "--save", out_dir]) == 0
    assert (
        "2026-03-02" in capsys.readouterr().out
        and spark.read.parquet(out_dir).count() == 1
    )
    sql_path = tmp_path / "question.sql"
    sql_path.write_text(
        "select cost_center from users join departments using (department_id);"
    )
    assert cli.main(["sql", str(sql_path), star_dir]) == 0
    assert "CC1" in capsys.readouterr().out


def test_intake_accepts_custom_prices(spark, tmp_path, out_dir):
    tables = {PROMPT_REQUESTS: [request(1)], MODEL_REPLIES: [reply(1, 1)]}
    cli.main(
        [
            "intake",
            write_tables(tmp_path / "feed", tables),
            out_dir,
            "--prices",
            "0.5,2",
        ]
    )
    assert read_table(spark, out_dir, REQUEST_LOGS).first().cost_usd == Decimal(
        "0.000045"
    )


def test_stream_command_processes_available_data_before_returning(
    spark, star_dir, out_dir
):
    assert cli.main(["stream-daily-usage", star_dir, out_dir]) == 0
    assert read_table(spark, out_dir, USAGE_SUMMARY).first().total_requests == 1
