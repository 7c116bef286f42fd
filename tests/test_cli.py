"""Tests for the command-line interface."""

import pytest

from rentmill import Site, cli
from rentmill.jobs import JOBS
from rentmill.session import tune_session
from tests.support.made_up import DAY, DEFAULT_CITY, make_raw_page, make_results_page
from tests.support.tables import session_settings


def test_loads_settings_from_file_and_applies_overrides(tmp_path):
    config_path = tmp_path / "site.toml"
    config_path.write_text(
        'source="other"\nblock_titles=["Busy"]\n[retry]\nmax_attempts=5\npause=2'
    )
    command = (
        f"listing_records --input in --site {config_path} --set retry.max_attempts=7"
    )
    command += " --set markup.unit=tr.row --dates 2025-03-08 --cities north/harbour"
    options = cli.parse_arguments(command.split()).options
    site = options.pop("site")
    assert options == {"dates": [DAY], "cities": [("north", "harbour")]}
    assert (site.source, site.origin, site.block_titles) == (
        "other",
        Site().origin,
        ("Busy",),
    )
    assert (site.retry.max_attempts, site.retry.pause, site.markup.unit) == (
        7,
        2,
        "tr.row",
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("no_such_job", "invalid choice"),
        ("rent_statistics --option places=3", "does not take places"),
        ("page_outcome --set retry.patience=3", "patience"),
        ("listing_records --cities harbour", "expected '/'"),
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(capsys, line, complaint):
    with pytest.raises(SystemExit):
        cli.parse_arguments([*line.split(), "--input", "in"])
    assert complaint in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_tune_session_applies_defaults_only_to_unset_configs(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    assert spark.conf.get(config_key) == "32m"
    with session_settings(spark, {config_key: "1g"}):
        assert tune_session(spark).conf.get(config_key) == "1g"


def test_run_writes_job_tables_and_saves_reports_under_job_name(spark, make, output):
    data = make(
        locations=[DEFAULT_CITY], raw_pages=[make_raw_page(1, make_results_page(1, 2))]
    )
    for job in ("location_seed", "listing_records"):
        cli.run(
            spark, cli.parse_arguments([job, "--input", data.path, "--output", output])
        )
    assert spark.read.parquet(f"{output}/location_seed").first()["usable"]
    assert spark.read.json(f"{output}/listings").count() == 2
