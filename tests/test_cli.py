"""Tests for the CLI and the shared working directory used by jobs."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from platbook.catalog import JOBS
from platbook.cli import build_parser, main
from platbook.session import default_settings
from platbook.sources.workspace import get_shared_dir
from tests.support.tables import read_rows


def test_every_job_has_a_subcommand_with_help(capsys):
    parser = build_parser()
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job, "--help"])
        assert JOBS[job].__doc__.split()[0] in capsys.readouterr().out


def test_options_are_passed_to_job(spark, awkward_dir, tmp_path, caplog):
    options = [
        "--townships",
        "07",
        "--site",
        "http://county.test",
        "--save",
        f"{tmp_path}/keys",
    ]
    main(["township_worklist", awkward_dir, *options])
    keys = spark.read.parquet(f"{tmp_path}/keys").collect()
    assert len(keys) == sum(
        row["township_code"] == "07" for row in read_rows(awkward_dir, "parcel_listing")
    )
    assert all(row.url.startswith("http://county.test/parcel/view/") for row in keys)
    assert f"The worklist has {len(keys)} keys" in caplog.text


def test_search_without_year_filter_includes_invalid_years(spark, awkward_dir, capsys):
    main(["search_listing", awkward_dir, "--years", "--show", "1000"])
    assert "20x3" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "titles"),
    [
        ("profile_listing", ["first rows", "normalized account numbers"]),
        ("profile_records", ["Inferred types", "at random"]),
    ],
)
def test_profile_jobs_log_previews(spark, awkward_dir, caplog, job, titles):
    main([job, awkward_dir, "--show", "0"])
    assert all(title in caplog.text for title in titles)


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_overlapping_contexts_keep_setting_until_last_exit(spark):
    config_key = "spark.sql.files.openCostInBytes"
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(default_settings(spark, {config_key: "1k"}))
    first.close()
    assert spark.conf.get(config_key, None) == "1k"
    second.close()
    assert spark.conf.get(config_key, None) is None
