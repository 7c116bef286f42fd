"""Test job output on disk, idempotent reruns and crash recovery."""

import gzip
import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from rentmill.plans import crawl, extract, history, publish, staging
from rentmill.schemas import LISTINGS, PAGE_KEY, RECORD
from rentmill.sources import files
from rentmill.sources.inputs import MissingColumnsError, read_table
from rentmill.sources.outputs import Outputs
from rentmill.sources.store import Table, UnfinishedWriteError
from tests.support import naive_jobs
from tests.support.made_up import (
    BLOCKED_PAGE,
    EMPTY_PAGE,
    NOON,
    make_raw_page,
    day,
    make_fetch,
    file_key,
    make_listing,
    make_page,
    make_results_page,
    seconds,
)
from tests.support.tables import (
    assert_same_rows,
    read_data_files,
    parse_json_lines,
    collect_rows,
    session_settings,
)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def filter_files_by_day(data_files: dict[str, bytes], offset: int) -> dict[str, bytes]:
    day_files = {
        name: data
        for name, data in data_files.items()
        if f"crawl_date={day(offset)}" in name
    }
    assert day_files
    return day_files


def test_records_are_written_as_ordered_jsonl_with_record_schema(spark, make, output):
    links_by_page = {
        page: [f"{page}-{link}" for link in (9, 3, 7)] for page in (10, 2, 33, 1)
    }
    data = make(
        raw_pages=[
            make_raw_page(page, make_results_page(*links))
            for page, links in links_by_page.items()
        ]
    )
    for _ in range(2):
        extract.listing_records(spark, data.path, output)
        ((name, content),) = read_data_files(Path(output, "listings")).items()
        assert name.startswith("crawl_date=2025-03-08/prefecture=north/city=harbour/")
        assert "青葉".encode() in gzip.decompress(content)
        records = parse_json_lines(content)
        assert all(list(record) == RECORD.names for record in records)
        links = [record["url"].split("/")[-2] for record in records]
        assert links == [
            link for page in sorted(links_by_page) for link in links_by_page[page]
        ]


def test_crawl_all_locations_output_matches_manifest_on_every_run(
    spark, awkward_data, output
):
    attempts = naive_jobs.planned_attempts(awkward_data)
    expected_pages = map(
        naive_jobs.newest, naive_jobs.group_by(attempts, PAGE_KEY).values()
    )
    expected_pages = [
        naive_jobs.select_columns(row, [*PAGE_KEY, "fetched_at", "html"])
        for row in expected_pages
    ]
    expected_listings = [
        naive_jobs.select_columns(record, LISTINGS.names)
        for attempt in naive_jobs.get_latest_accepted_attempts(attempts).values()
        for record in naive_jobs.extract_records(attempt)
    ]
    for _ in range(2):
        manifest_df = publish.crawl_all_locations(spark, awkward_data.path, output)
        assert_same_rows(manifest_df, naive_jobs.crawl_all_locations(awkward_data))
        assert_same_rows(read_table(spark, output, "raw_pages"), expected_pages)
        assert_same_rows(read_table(spark, output, "listings"), expected_listings)


@pytest.fixture
def rerun(make):
    """Return the input data and expected listings for a recrawl.

    Three pages and an earlier day are already published. On the recrawl, page 1 has changed and
    page 2 is empty.
    """
    existing = [make_listing(n, listing_page=n) for n in (1, 2, 3)] + [
        make_listing(4, -1),
        make_listing(4, -1),
    ]
    fetches = [make_fetch(0, make_results_page(8, 9)), make_fetch(1, EMPTY_PAGE, 2)]
    return make(listings=existing, fetches=fetches), [
        make_listing(8),
        make_listing(9),
        *existing[1:],
    ]


def test_in_place_publish_replaces_pages_and_preserves_other_days(spark, rerun, output):
    data, expected = rerun
    publish.listing_jsonl_sink(spark, data.path, output)
    Path(output, "fetches.parquet").write_bytes(
        Path(data.path, "fetches.parquet").read_bytes()
    )
    before = read_data_files(Path(output, "listings"))
    for _ in range(2):
        assert_same_rows(publish.publish_pages(spark, output, output), expected)
    assert filter_files_by_day(
        read_data_files(Path(output, "listings")), -1
    ) == filter_files_by_day(before, -1)


def test_crash_during_partition_swap_loses_no_data(spark, rerun, output, monkeypatch):
    data, expected = rerun

    def delete_partition_and_crash(table, journal):
        for name in filter_files_by_day(read_data_files(Path(table.path)), 0):
            Path(table.path, name).unlink()
        raise SimulatedCrash

    publish.listing_jsonl_sink(spark, data.path, output)
    Path(output, "fetches.parquet").write_bytes(
        Path(data.path, "fetches.parquet").read_bytes()
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_apply", delete_partition_and_crash)
        publish.publish_pages(spark, output, output)
    with pytest.raises(UnfinishedWriteError):
        read_table(spark, output, "listings")
    assert_same_rows(publish.publish_pages(spark, output, output), expected)

    # A completed journal must never be replayed over newer rows.
    listings_table = Outputs(spark, output).listings()
    for link, page in ((5, 1), (6, 4)):
        update_df = spark.createDataFrame(
            [make_listing(link, listing_page=page)], LISTINGS
        )
        listings_table.upsert(update_df, PAGE_KEY)
    assert_same_rows(
        listings_table.read(),
        [make_listing(5), make_listing(6, listing_page=4), *expected[2:]],
    )


def test_uncommitted_files_from_killed_job_are_excluded(spark, make, output):
    table = Outputs(spark, output).listings()
    table.append(spark.createDataFrame([], LISTINGS))
    uncommitted_key = file_key("jsonl", 1).replace(
        "data/raw/example", "_temporary/0/task_1_m_1"
    )
    orphan_file = Path(table.path, uncommitted_key)
    orphan_file.parent.mkdir(parents=True)
    orphan_file.write_bytes(
        gzip.compress(naive_jobs.to_json_line(make_listing(1)).encode())
    )

    extract.listing_records(
        spark, make(raw_pages=[make_raw_page(1, make_results_page(1))]).path, output
    )
    assert_same_rows(table.read(), [make_listing(1)])


def test_interrupted_initial_load_is_retried(spark, rerun, output, monkeypatch):
    data, expected = rerun

    def move_one_day_and_crash(_, source, target):
        partition_dir = f"crawl_date={day(-1)}"
        Path(source, partition_dir).rename(Path(target, partition_dir))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move_into", move_one_day_and_crash)
        publish.publish_pages(spark, data.path, output)
    assert_same_rows(publish.publish_pages(spark, data.path, output), expected)


def test_input_table_is_merged_into_existing_output(spark, make, output):
    staged_file = {
        "object_key": file_key("html", 5),
        "modified_at": NOON,
        "body": EMPTY_PAGE,
    }
    tables = {
        "raw_pages": [make_raw_page(1, make_results_page(7))],
        "fetches": [make_fetch(0, make_results_page(8), 4)],
    }
    data = make(
        listings=[make_listing(2, listing_page=2)], staged_files=[staged_file], **tables
    )

    def get_page_numbers(df) -> list[int]:
        return sorted(row.listing_page for row in df.collect())

    extract.listing_records(spark, data.path, output)
    assert get_page_numbers(publish.publish_pages(spark, data.path, output)) == [
        1,
        2,
        4,
    ]
    staging.page_scan(spark, data.path, output)
    assert get_page_numbers(publish.page_archive_sink(spark, data.path, output)) == [
        1,
        4,
        5,
    ]
    new_data = make(listings=[make_listing(3, listing_page=3)] * 2, **tables)
    assert (
        publish.archive_backfill(spark, new_data.path, output).first().records_before
        == 5
    )


def test_reported_partition_paths_match_disk(spark, make, output):
    cities = ["a b", "a/b", "a+b", "50%", "港", "{x}", ""]
    pages = [
        make_raw_page(n, make_results_page(*range(n)), city=city)
        for city in cities
        for n in (1, 2)
    ]
    for _ in range(2):
        rows = extract.partitioned_layout(
            spark, make(raw_pages=pages).path, output
        ).collect()
        assert {row.city: (row.pages, row.records) for row in rows} == dict.fromkeys(
            cities, (2, 3)
        )
    partition_dirs = {
        str(Path(name).parent) for name in read_data_files(Path(output, "listings"))
    }
    assert {row.folder for row in rows} == partition_dirs


def test_in_place_schema_upgrade_rewrites_only_days_with_upgradable_records(
    spark, make, output
):
    v1_fields = {
        "schema_version": 1,
        "crawl_ts": f"{day(0)}T12:00:00Z",
        "url_key": "former",
    }
    unsupported = make_listing(4, -1, schema_version=1, crawl_ts="2025-02-30T00:00:00Z")
    rows = [
        make_listing(1, **v1_fields),
        make_listing(2, **v1_fields),
        make_listing(2),
        make_listing(3, -1),
        unsupported,
    ]
    publish.listing_jsonl_sink(spark, make(listings=rows).path, output)
    before = read_data_files(Path(output, "listings"))
    for expected_upgrades in (2, 0):
        result_df = publish.schema_upgrade(spark, output, output)
        assert result_df.filter("outcome = 'upgraded'").count() == expected_upgrades
        assert_same_rows(
            read_table(spark, output, "listings"),
            [make_listing(1), make_listing(2), *rows[2:]],
        )
        key_changes_df = spark.read.parquet(f"{output}/key_changes").select(
            "previous_key", "url_key"
        )
        assert sorted(key_changes_df.collect()) == sorted(
            ("former", make_listing(n)["url_key"]) for n in (1, 2)
        )
        assert spark.read.parquet(f"{output}/unsupported_listings").count() == 1
    assert filter_files_by_day(
        read_data_files(Path(output, "listings")), -1
    ) == filter_files_by_day(before, -1)


def test_write_failure_fails_job(spark, rerun, tmp_path):
    (tmp_path / "taken").write_text("a file where the output root should be")
    with pytest.raises(Py4JJavaError):
        publish.publish_pages(spark, rerun[0].path, str(tmp_path / "taken"))


def test_directory_with_unrelated_files_is_not_overwritten(spark, rerun, output):
    unrelated_file = Path(
        output, file_key("html", 1).replace("data/raw/example", "listings")
    )
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("not ours")
    with pytest.raises(FileExistsError):
        publish.publish_pages(spark, rerun[0].path, output)
    assert read_data_files(Path(output)) == {
        str(unrelated_file.relative_to(output)): b"not ours"
    }


def test_archive_keeps_latest_body_even_if_invalid(spark, make, output):
    existing = [
        make_raw_page(1, make_results_page(1)),
        make_raw_page(2, make_results_page(2), fetched_at=NOON + seconds(11)),
        make_raw_page(3, " kept\r\n"),
        make_raw_page(1, make_results_page(4), crawl_date=day(-1)),
    ]
    fetches = [
        make_fetch(0, BLOCKED_PAGE),
        make_fetch(1, EMPTY_PAGE, 2),
        make_fetch(2, None, 3),
        make_fetch(3, EMPTY_PAGE, is_probe=True),
    ]
    publish.page_archive_sink(spark, make(raw_pages=existing, fetches=[]).path, output)
    before = read_data_files(Path(output, "raw_pages"))
    for _ in range(2):
        publish.page_archive_sink(
            spark, make(raw_pages=existing, fetches=fetches).path, output
        )
        archive_df = read_table(spark, output, "raw_pages")
        assert_same_rows(archive_df, [make_raw_page(1, BLOCKED_PAGE), *existing[1:]])
    assert filter_files_by_day(
        read_data_files(Path(output, "raw_pages")), -1
    ) == filter_files_by_day(before, -1)


def test_backfill_is_idempotent(spark, make, output):
    data = make(
        listings=[make_listing(1)],
        raw_pages=[
            make_raw_page(1, make_results_page(7)),
            make_raw_page(2, make_results_page(8)),
        ],
    )
    assert (
        publish.archive_backfill(spark, data.path, output).first()["records_added"] == 1
    )
    before = read_data_files(Path(output, "listings"))
    assert (
        publish.archive_backfill(spark, data.path, output).first()["records_added"] == 0
    )
    assert read_data_files(Path(output, "listings")) == before
    expected = [make_listing(1), make_listing(8, listing_page=2)]
    assert_same_rows(read_table(spark, output, "listings"), expected)


def test_crawl_resume_overwrites_previous_work_list(spark, make, output):
    fetches = [
        make_fetch(0, make_page(last=2), is_probe=True),
        make_fetch(1, make_results_page(1)),
    ]
    assert crawl.crawl_resume(spark, make(fetches=fetches).path, output).count() == 1
    completed_crawl = make(fetches=[*fetches, make_fetch(2, make_results_page(2), 2)])
    assert crawl.crawl_resume(spark, completed_crawl.path, output).count() == 0


def test_skewed_partition_is_written_by_multiple_tasks(spark, output):
    city = F.expr("if(id % 3 = 0, 'hot', string(id % 7))")
    df = spark.range(0, 90_000, 1, 6).select(city.alias("city"), "id")
    table = Outputs(spark, output).table("ids", df.schema, ["city"])
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        table.overwrite(df)
    assert len(read_data_files(Path(table.path, "city=hot"))) > 2
    assert table.read().distinct().count() == 90_000


def test_missing_input_column_or_table_raises(spark, tmp_path):
    pq.write_table(pa.table({"city": ["harbour"]}), tmp_path / "locations.parquet")
    with pytest.raises(MissingColumnsError, match="prefecture"):
        crawl.location_seed(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="fetches"):
        crawl.fetch_flags(spark, str(tmp_path))


def test_reads_locations_from_csv(spark, tmp_path):
    (tmp_path / "locations.csv").write_text(
        "city,note,prefecture\n007,x,north\n,,south\n"
    )
    locations_df = read_table(spark, str(tmp_path), "locations")
    assert locations_df.collect() == [("north", "007"), ("south", "")]


@pytest.fixture
def tree(tmp_path):
    """Create a synthetic crawler staging directory with a truncated line and two corrupt files."""
    line = naive_jobs.to_json_line(make_listing(1))
    contents = {
        file_key("html", 1): gzip.compress("<p>\r\n家\n".encode()),
        file_key("html", 2): gzip.compress(b"<p>" * 99)[:-9],
        file_key("html", 1, city="港 1%"): gzip.compress(b""),
        file_key("jsonl", 1): gzip.compress(f"{line}\n\n{line}\n{line[:40]}".encode()),
        file_key("jsonl", 2): gzip.compress(b""),
        file_key("jsonl", 3): b"not gzip",
        file_key("jsonl", 1) + ".tmp": gzip.compress(line.encode()),
    }
    for key, content in contents.items():
        path = tmp_path / "disk/staged_files" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (0, 1_741_435_200))
    return tmp_path / "disk"


def test_page_scan_loads_directly_from_staging_directory(spark, tree, output):
    staging.page_scan(spark, str(tree / "staged_files"), output)
    expected = [make_raw_page(1, "<p>\r\n家\n"), make_raw_page(1, "", city="港 1%")]
    assert_same_rows(read_table(spark, output, "raw_pages"), expected)
    unreadable_df = spark.read.parquet(f"{output}/unreadable_pages").select(
        "object_key"
    )
    assert unreadable_df.collect() == [(file_key("html", 2),)]


def test_shards_load_from_directory_and_repaired_shard_leaves_quarantine(
    spark, tree, output
):
    def read_quarantine() -> set[tuple]:
        contents = read_data_files(Path(output, "shard_quarantine")).values()
        return {
            (row["object_key"], row["problem"])
            for data in contents
            for row in parse_json_lines(data)
        }

    truncated_key = file_key("jsonl", 1)
    corrupt_key = file_key("jsonl", 3)
    expected_row = {"object_key": truncated_key, **make_listing(1)}
    assert_same_rows(
        staging.shard_tree_load(spark, str(tree), output), [expected_row] * 2
    )
    assert read_quarantine() == {
        (truncated_key, "not_an_object"),
        (corrupt_key, "unreadable"),
    }

    repaired_jsonl = (naive_jobs.to_json_line(make_listing(1)) + "\n") * 3
    (tree / "staged_files" / truncated_key).write_bytes(
        gzip.compress(repaired_jsonl.encode())
    )
    assert_same_rows(
        staging.shard_tree_load(spark, str(tree), output), [expected_row] * 3
    )
    assert read_quarantine() == {(corrupt_key, "unreadable")}


def test_reads_listings_from_mixed_jsonl_and_html_directory(spark, tmp_path):
    record = json.dumps(naive_jobs.select_columns(make_listing(1), RECORD.names))
    for file_type, text in {"jsonl": record + "\n", "html": "<p>\n</p>\n"}.items():
        path = tmp_path / file_key(file_type, 1).replace("data/raw/example", "listings")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(text.encode()))
    assert_same_rows(read_table(spark, str(tmp_path), "listings"), [make_listing(1)])


@pytest.mark.parametrize(
    "job", [history.current_listings_upsert, history.price_history]
)
def test_merge_handles_late_and_duplicate_snapshots(spark, awkward_data, output, job):
    full_load_rows = collect_rows(job(spark, awkward_data.path))
    for offsets in ([-22, -8, 0], [-21, -1, -8, -15], [-7, -2, 0]):
        merged_df = job(spark, awkward_data.path, output, dates=map(day, offsets))
    assert_same_rows(merged_df, full_load_rows)
