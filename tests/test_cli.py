from datetime import date, datetime
from itertools import batched

import pytest

from cartlake.cli import build_parser, main
from cartlake.registry import JOBS
from tests.support.tables import assert_matches_reference_sql


def test_every_job_has_a_command_with_help(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
    assert capsys.readouterr().out.count("usage:") == len(JOBS)
    assert all(name in parser.format_help() for name in JOBS)


def test_options_are_parsed_to_job_parameter_types():
    parse = build_parser().parse_args
    assert parse(
        ["daily_page_views", "shop", "--first-day", "2026-02-01"]
    ).first_day == date(2026, 2, 1)
    assert parse(
        ["customer_recency", "shop", "--as-of", "2026-02-01T12:00"]
    ).as_of == datetime(2026, 2, 1, 12)
    assert parse(["run_all_reports", "shop", "--only", "3", "5"]).only == ["3", "5"]
    assert parse(["bought_with_headphones", "shop", "--strict"]).strict is True


def test_job_command_prints_and_saves_result(spark, awkward_dir, tmp_path, capsys):
    save_path = str(tmp_path / "saved")
    output_path = str(tmp_path / "output")
    main(
        [
            "stream_view_counters",
            str(awkward_dir),
            "--output-dir",
            output_path,
            "--files-per-batch",
            "1",
            "--save",
            save_path,
        ]
    )
    assert "page_views:1" in capsys.readouterr().out
    assert_matches_reference_sql(
        spark.read.parquet(save_path), "stream_view_counters", awkward_dir
    )


def test_tables_command_lists_current_and_superseded_versions(
    spark, awkward_dir, output_dir, capsys
):
    def list_tables(*options: str) -> list[str]:
        main(["tables", output_dir, *options])
        return capsys.readouterr().out.split()

    versions = []
    for _ in range(2):
        main(
            [
                "warm_session_cache",
                str(awkward_dir),
                "--output-dir",
                output_dir,
                "--show",
                "0",
            ]
        )
        versions.append(dict(batched(list_tables(), 2)))
    assert list(versions[1]) == ["cache/session_count", "cache/sessions"]
    assert_matches_reference_sql(
        spark.read.parquet(versions[1]["cache/sessions"]),
        "warm_session_cache",
        awkward_dir,
    )
    assert list_tables("--unused") == list(versions[0].values())


def test_streaming_job_without_input_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no arriving files"):
        main(["stream_view_counters", str(tmp_path)])
