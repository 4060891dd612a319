from datetime import date

import pytest

from shelfcast import cli
from tests.support import read_stored_rows

PATH_ARGS = ["--source", "in", "--output", "out"]


@pytest.mark.parametrize(
    "arguments",
    [
        ["score"],
        ["prepare", "--period", "2018-01-02..2018-01-01"],
        ["query", "--query", "profiling.nothing"],
    ],
)
def test_missing_or_invalid_options_exit_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        cli.main([*arguments, *PATH_ARGS])


def test_query_command_writes_and_shows_results(
    spark, tiny_dir, output, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    cli.main(
        f"--show 6 query --query profiling.integrity_report --source {tiny_dir} --output {output}".split()
    )
    assert len(read_stored_rows(output, "integrity_report")) == 6
    assert "orders_without_items" in capsys.readouterr().out


def test_query_command_accepts_period_and_rejects_unsupported_options(
    spark, tiny_dir, output, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    command = f"query --query profiling.join_reconciliation --source {tiny_dir} --output {output}".split()
    cli.main([*command, "--period", "2001-01-01..2001-12-31"])
    outcomes = {
        row["outcome"] for row in read_stored_rows(output, "join_reconciliation")
    }
    assert "outside_period" in outcomes and "kept" not in outcomes
    with pytest.raises(SystemExit, match="takes no split_date"):
        cli.main([*command, "--split-date", "2018-05-08"])
