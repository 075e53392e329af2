"""End-to-end CLI tests, from synthetic impressions to bids and a drift report."""

import pytest

from bidloom.cli import COMMANDS, build_parser, main
from bidloom.models.registry import Registry
from bidloom.sources.tables import read_table, table_path


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert "-path" in capsys.readouterr().out


def test_pipeline_runs_end_to_end(spark, odd_dir, tmp_path, capsys):
    raw, features, registry, bids, report, histograms = (
        str(tmp_path / name) for name in "abcdef"
    )
    options_file = tmp_path / "options"
    options_file.write_text("--trees=4\n--max-depth=2\n")
    requests = table_path(odd_dir, "bid_requests")
    for command in (
        f"synthesize --rows 2000 --output-path {raw}",
        f"features --raw-path {raw} --output-path {features}",
        f"train --table-path {features} --registry-path {registry} @{options_file}",
        f"bid --requests-path {requests} --registry-path {registry} --output-path {bids}"
        " --threshold 0",
        f"drift --baseline-path {features} --current-path {raw} --output-path {report}"
        f" --histograms-path {histograms}",
        f"dashboard --decisions-path {bids}",
    ):
        assert main(command.split()) == 0
    assert len(Registry(spark, registry).newest_model().trees) == 4
    assert {row.bid for row in read_table(spark, bids).collect()} == {True}
    assert {row.drifted for row in read_table(spark, report).collect()} == {False}
    assert read_table(spark, histograms).count() == 20
    assert capsys.readouterr().out.count("WON") == 15


def test_query_command_prints_results(spark, odd_dir, capsys):
    assert main(["query", "--name", "latest_finished_runs", "--data-dir", odd_dir]) == 0
    assert "click_model" in capsys.readouterr().out


def test_missing_input_logs_error_and_exits_nonzero(spark, tmp_path, caplog):
    assert main(["features", "--raw-path", str(tmp_path / "absent")]) == 1
    assert "There is no Parquet table" in caplog.text
