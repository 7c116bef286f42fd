"""Test the physical plan properties that performance at scale depends on."""

import contextlib
import io
import re
from types import SimpleNamespace

import pytest

from rentmill import workspace
from rentmill.jobs import JOBS
from rentmill.operators import adverts, extraction
from rentmill.plans import crawl, publish
from rentmill.schemas import SNAPSHOT_KEY
from rentmill.settings import DEFAULT_SITE
from rentmill.sources import files
from rentmill.sources.inputs import read_table, select_snapshots, repartition_small_scan
from rentmill.sources.outputs import Outputs
from rentmill.sources.store import Table
from tests.support.made_up import DAY
from tests.support.naive_jobs import EXPECTED, group_by, get_key
from tests.support.tables import assert_same_rows, read_data_files


def explain_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def steps(plan: str, operator_name: str) -> list[str]:
    """Return the descriptions of all plan operators with the given name."""
    return re.findall(
        rf"^\(\d+\) {operator_name}\b.*?\n\n", plan, re.DOTALL | re.MULTILINE
    )


def test_extraction_parses_once_without_shuffle_and_pushes_down_filters(
    spark, awkward_data
):
    pages_df = read_table(spark, awkward_data.path, "raw_pages")
    filtered_df = select_snapshots(pages_df, [DAY], [("north", "harbour")])
    plan = explain_plan(extraction.extract_records(filtered_df, DEFAULT_SITE))
    assert len(steps(plan, "ArrowEvalPython")) == 1
    assert not steps(plan, "Exchange")
    assert "EqualTo(crawl_date,2025-03-08)" in plan and "EqualTo(city,harbour)" in plan


def test_input_with_enough_splits_is_not_repartitioned(spark):
    df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(df) is df


def test_fetch_health_rollup_does_not_shuffle_html(spark, awkward_data):
    shuffles = steps(
        explain_plan(crawl.fetch_health_rollup(spark, awkward_data.path)), "Exchange"
    )
    assert shuffles and not any("html#" in shuffle for shuffle in shuffles)


def test_get_sightings_prunes_columns_and_applies_group_limit_before_shuffle(
    spark, awkward_data
):
    listings_df = read_table(spark, awkward_data.path, "listings")
    plan = explain_plan(adverts.get_sightings(listings_df, "monthly_rent"))
    assert any("Partial" in step for step in steps(plan, "WindowGroupLimit"))
    assert "menseki" not in plan


def test_merge_reads_only_affected_partitions(spark, awkward_data, output):
    publish.listing_jsonl_sink(spark, awkward_data.path, output)
    updates_df = select_snapshots(
        read_table(spark, output, "listings"), [DAY], [("north", "harbour")]
    )
    existing_df = Outputs(spark, output).listings().read_partitions(updates_df)
    (file,) = existing_df.inputFiles()
    assert f"crawl_date={DAY}/prefecture=north/city=harbour/" in file


@pytest.fixture
def writes(monkeypatch):
    """Record the table name and DataFrame of every table write."""
    calls, original_write = [], Table._write

    def record_write(table, df, *args):
        calls.append((table.path.rpartition("/")[2], df))
        original_write(table, df, *args)

    monkeypatch.setattr(Table, "_write", record_write)
    return calls


@pytest.mark.parametrize(
    "name",
    ["crawl_all_locations", "page_archive_sink", "page_scan", "incremental_ingest"],
)
def test_archive_write_shuffles_html_once(spark, given, writes, name):
    JOBS[name](spark, given("sf0.001").path)
    (plan,) = (explain_plan(df) for table, df in writes if table == "raw_pages")
    assert sum("html#" in shuffle for shuffle in steps(plan, "Exchange")) == 1


@pytest.mark.parametrize(
    "name", ["publish_pages", "archive_backfill", "schema_upgrade"]
)
def test_new_listings_table_is_written_once(spark, given, writes, name):
    JOBS[name](spark, given("sf0.001").path)
    assert [table for table, _ in writes].count("listings") == 1


@pytest.mark.parametrize(
    "name",
    ["crawl_all_locations", "page_archive_sink", "publish_pages", "archive_backfill"],
)
def test_publish_jobs_filter_by_date_and_city(spark, awkward_data, output, name):
    all_rows = EXPECTED[name](awkward_data)
    day, *city = snapshot_key = get_key(all_rows[-1], SNAPSHOT_KEY)
    result_df = JOBS[name](spark, awkward_data.path, output, dates=[day], cities=[city])
    assert_same_rows(result_df, group_by(all_rows, SNAPSHOT_KEY)[snapshot_key])
    partition_dirs = {
        path.split("/", 1)[1].rpartition("/")[0] for path in read_data_files(output)
    }
    assert len(partition_dirs - {""}) == 1


def test_date_and_city_filters_are_pushed_down_to_fetches_scan(spark, awkward_data):
    fetches_df = read_table(spark, awkward_data.path, "fetches")
    plan = explain_plan(select_snapshots(fetches_df, [DAY], [("north", "harbour")]))
    assert (
        "GreaterThanOrEqual(run_started_at" in plan and "EqualTo(city,harbour)" in plan
    )


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up(spark):
    with workspace.scratch_scope(spark):
        path = workspace.materialize(spark.range(1)).inputFiles()[0]
        assert spark.conf.get("spark.checkpoint.dir") in path
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
