"""Tests for the command-line interface."""

import pytest

from tests.support.tables import collect_tuples
from tillroll import Editions
from tillroll.cli import COMMANDS, main


def test_query_applies_options_and_publishes_under_its_name(
    spark, sample, output_dir, capsys
):
    options = [
        "--as-of",
        "2024-03-31T23:00-02:00",
        "--top",
        "2",
        "--output-dir",
        output_dir,
    ]
    main(["top_brands_recent_month", sample.folder, *options])
    published_rows = collect_tuples(
        Editions(spark, output_dir).read("top_brands_recent_month")
    )
    april_df = COMMANDS["brand_rank_history"](spark, sample.folder, top=2).filter(
        "scan_month = 202404"
    )
    assert published_rows == collect_tuples(
        april_df.orderBy("brand_rank"), "brand_name", "receipt_count"
    )
    assert published_rows[0][0] in capsys.readouterr().out


def test_thresholds_can_be_set_as_individual_options(spark, sample, output_dir):
    options = [
        "--max-total-spent",
        "0.50",
        "--high-spend-rows",
        "33",
        "--output-dir",
        output_dir,
    ]
    main(["high_spend_receipts", sample.folder, *options])
    assert Editions(spark, output_dir).read("high_spend_receipts").count() == 33


def test_check_json_files_accepts_file_paths(spark, tmp_path, output_dir, capsys):
    main(["check_json_files", str(tmp_path / "a.json"), "--output-dir", output_dir])
    assert f"Log: {output_dir}/log" in capsys.readouterr().out
    with pytest.raises(FileNotFoundError, match="a.json"):
        main(
            [
                "check_json_files",
                str(tmp_path / "a.json"),
                str(tmp_path / "b.json"),
                "--strict",
            ]
        )


def test_every_command_prints_help(capsys):
    for argv in (["--help"], *([name, "--help"] for name in COMMANDS)):
        with pytest.raises(SystemExit, match="0"):
            main(argv)
        assert "usage: tillroll" in capsys.readouterr().out
