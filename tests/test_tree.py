"""Tests for jobs on the crawler's directory tree, using synthetic files, some deliberately corrupt."""

import gzip
import itertools
import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from rentmill.plans import publish, staging
from rentmill.schemas import RECORD
from rentmill.sources.inputs import read_table
from rentmill.streaming import ingest
from tests.support.made_up import (
    BLOCKED_PAGE,
    NOON,
    day,
    make_fetch,
    file_key,
    make_listing,
    make_results_page,
    seconds,
)
from tests.support.naive_jobs import to_json_line, select_columns
from tests.support.tables import read_data_files, parse_json_lines

HTML = file_key("html", 1)
SHARD = file_key("jsonl", 1)


@pytest.fixture
def disk(tmp_path):
    return tmp_path / "crawler's disk 100%"


@pytest.fixture
def put(disk):
    """Return a file writer that gzips text, writes bytes as is, and advances mtime 1s per write."""
    mtimes = itertools.count(1_741_435_200)

    def write_file(key: str, content: str | bytes) -> None:
        path = disk / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            content if isinstance(content, bytes) else gzip.compress(content.encode())
        )
        os.utime(path, (0, next(mtimes)))

    return write_file


def read_quarantine(output_dir: str) -> set[tuple]:
    files = read_data_files(Path(output_dir, "shard_quarantine")).values()
    return {
        (row["object_key"], row["problem"])
        for data in files
        for row in parse_json_lines(data)
    }


def test_zero_byte_files_are_reported_as_unreadable(spark, disk, put, output):
    other_html = file_key("html", 2)
    other_shard = file_key("jsonl", 2)
    for key, content in {
        HTML: b"",
        SHARD: "",
        other_html: "<p>",
        other_shard: b"",
    }.items():
        put(key, content)
    assert staging.page_scan(spark, str(disk), output).count() == 1
    assert spark.read.parquet(f"{output}/unreadable_pages").first().object_key == HTML
    assert staging.shard_tree_load(spark, str(disk), output).count() == 0
    assert read_quarantine(output) == {(other_shard, "unreadable")}
    findings = (
        staging.staged_tree_audit(spark, str(disk))
        .select("object_key", "finding")
        .collect()
    )
    expected = {HTML: "unreadable", SHARD: "empty_shard", other_shard: "unreadable"}
    assert sorted(findings) == sorted(expected.items())


def test_reload_drops_records_of_emptied_or_truncated_shards(spark, disk, put, output):
    other_shard = file_key("jsonl", 1, city="hill")
    line = to_json_line(make_listing(1))
    for contents, expected_count in [
        ((line, line), 2),
        (("", line[:40]), 0),
        ((line, ""), 1),
    ]:
        for key, content in zip((SHARD, other_shard), contents):
            put(key, content)
        assert (
            staging.shard_tree_load(spark, str(disk), output).count() == expected_count
        )


def test_in_place_publish_writes_only_selected_pages(spark, disk, put, make):
    untouched_keys = [
        file_key("jsonl", 2),
        file_key("html", 3),
        "data/raw/example/notes.txt",
    ]
    for key in (HTML, SHARD, *untouched_keys):
        put(key, b"not even gzip")
    next_day_fetch = make_fetch(
        5, make_results_page(5), run_started_at=NOON + seconds(86_400)
    )
    fetches = [
        make_fetch(0, make_results_page(9, 3)),
        make_fetch(1, BLOCKED_PAGE, 2),
        make_fetch(2, BLOCKED_PAGE, city="hill"),
        next_day_fetch,
    ]
    options = {
        "tree_root": str(disk),
        "dates": [day(0)],
        "cities": [("north", "harbour")],
    }
    original_mtimes = [(disk / key).stat().st_mtime_ns for key in untouched_keys]
    snapshots = []
    for second_page_action in ("added", "replaced"):
        report_df = publish.publish_into_tree(
            spark, make(fetches=fetches).path, **options
        )
        expected_writes = {
            HTML: "replaced",
            SHARD: "replaced",
            file_key("html", 2): second_page_action,
        }
        actions = dict(report_df.select("object_key", "action").collect())
        assert actions == expected_writes | dict.fromkeys(untouched_keys, "kept")
        snapshots.append(read_data_files(disk))
    assert (
        snapshots[0] == snapshots[1]
        and set(snapshots[0]) == set(actions)
        and os.listdir(disk) == ["data"]
    )
    assert [
        (disk / key).stat().st_mtime_ns for key in untouched_keys
    ] == original_mtimes
    assert parse_json_lines(snapshots[0][SHARD]) == [
        select_columns(make_listing(link), RECORD.names) for link in (9, 3)
    ]


def test_publish_rejects_path_traversal(spark, disk, make):
    dataset = make(fetches=[make_fetch(0, make_results_page(1), city="x" + "/.." * 7)])
    with pytest.raises(Exception, match="not a plain path"):
        publish.publish_into_tree(spark, dataset.path, tree_root=str(disk))
    assert not read_data_files(disk.parent)


def test_stream_picks_up_new_rewritten_and_emptied_files(spark, disk, put, output):
    def ingest_and_get_states() -> dict:
        return dict(
            ingest.stream_tree_ingest(spark, str(disk), output)[
                "city", "state"
            ].collect()
        )

    def read_hill_partitions() -> dict:
        return {
            name: data
            for name, data in read_data_files(output).items()
            if "city=hill" in name
        }

    put(HTML, make_results_page(1))
    put(SHARD, to_json_line(make_listing(1))[:40])
    put(file_key("html", 1, city="hill"), BLOCKED_PAGE)
    assert ingest_and_get_states() == {"harbour": "damaged", "hill": "no_shard"}
    hill_files_before = read_hill_partitions()
    put(SHARD, to_json_line(make_listing(1)))
    assert ingest_and_get_states()["harbour"] == "complete" and not read_quarantine(
        output
    )
    put(HTML, b"")
    assert ingest_and_get_states()["harbour"] == "unreadable" and read_quarantine(
        output
    ) == {(HTML, "unreadable")}
    assert read_table(spark, output, "raw_pages").select("city").collect() == [
        ("hill",)
    ]
    assert read_hill_partitions() == hill_files_before


def test_stream_rescans_tree_on_each_trigger(spark, disk, put, output):
    def wait_for_partition(city: str) -> None:
        deadline = time.monotonic() + 300
        while not any(
            Path(output, "state/tree/files").glob(f"crawl_date=*/*/city={city}")
        ):
            assert time.monotonic() < deadline and not ingest_future.done()
            time.sleep(0.1)

    put(HTML, make_results_page(1))
    with ThreadPoolExecutor(1) as pool:
        ingest_future = pool.submit(
            ingest.stream_tree_ingest, spark, str(disk), output, every="1 second"
        )
        try:
            wait_for_partition("harbour")
            put(file_key("html", 1, city="hill"), b"")
            wait_for_partition("hill")
        finally:
            for query in spark.streams.active:
                query.stop()
    assert ingest.stream_tree_ingest(spark, str(disk), output).count() == 2
