"""Test that streaming jobs converge to the batch result regardless of arrival order or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rentmill.jobs import JOBS, load_reference_sql
from rentmill.schemas import PAGE_KEY
from rentmill.sources.inputs import read_table
from rentmill.sources.store import MAX_SMALL_FILES, Table
from rentmill.streaming import ingest, monitor
from rentmill.streaming.runner import StateTable
from tests.support import naive_jobs
from tests.support.made_up import (
    EMPTY_PAGE,
    NOON,
    make_fetch,
    file_key,
    make_listing,
    make_results_page,
    seconds,
)
from tests.support.tables import assert_same_rows, read_data_files, write_rows

STREAMED_TABLES = {
    "incremental_ingest": ["fetches"],
    "stream_new_listings": ["fetches"],
    "stream_page_outcomes": ["fetches"],
    "stream_block_rate": ["fetches"],
    "stream_crawl_sessions": ["fetches"],
    "stream_rent_changes": ["listings"],
    "stream_upload_confirmation": ["staged_files", "uploads"],
    "stream_tree_ingest": ["staged_files"],
}


class StreamingInputFolder:
    """A streaming source directory whose tables are appended to one Parquet file at a time."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)
        self.files = 0

    def add(self, table: str, rows: list[dict]) -> None:
        self.files += 1
        temp_file = self.folder / f"{table}.parquet/_{self.files}"
        write_rows(temp_file, table, rows)
        temp_file.rename(temp_file.with_name(f"{self.files}.parquet"))


@pytest.fixture
def inbox(tmp_path):
    return StreamingInputFolder(tmp_path / "inbox")


@pytest.fixture
def fresh(tmp_path):
    """Return a factory that provides an input folder and output root for a named stream."""
    return lambda name: (
        StreamingInputFolder(tmp_path / name / "inbox"),
        str(tmp_path / name / "output"),
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    request, spark, awkward_data, fresh, side_by_side, monkeypatch, name
):
    def crash_in_second_batch(table, *args):
        original_write(table, *args)
        for root in failing_roots & set(Path(table.path).parents):
            if any(root.glob("state/*/checkpoint/commits/0")):
                raise RuntimeError("made-up crash")

    def run_stream(name: str) -> tuple:
        def add_batch(batch_index: int) -> None:
            for table in STREAMED_TABLES[name]:
                rows = awkward_data[table]
                source.add(
                    table, random.Random(1).sample(rows, len(rows))[batch_index::3]
                )

        source, output = fresh(name)
        if name == "stream_new_listings":
            source.add("listings", awkward_data["listings"])
        add_batch(0)
        add_batch(1)
        failing_roots.add(Path(output))
        with pytest.raises(StreamingQueryException, match="made-up"):
            JOBS[name](spark, source.path, output, files_per_batch=1)
        failing_roots.remove(Path(output))
        add_batch(2)
        return JOBS[name](spark, source.path, output, files_per_batch=1), output

    original_write = Table._write
    failing_roots = set()
    monkeypatch.setattr(Table, "_write", crash_in_second_batch)
    result_df, output = side_by_side(request, run_stream)

    reference_job = naive_jobs.EXPECTED.get(
        name, lambda data: data.sql(load_reference_sql()[name])
    )
    assert_same_rows(result_df, reference_job(awkward_data))
    if name == "incremental_ingest":
        page_attempts = naive_jobs.group_by(
            naive_jobs.attempts(awkward_data), PAGE_KEY
        ).values()
        archive_df = read_table(spark, output, "raw_pages")
        latest_attempts = [
            naive_jobs.select_columns(naive_jobs.newest(rows), archive_df.columns)
            for rows in page_attempts
        ]
        assert_same_rows(archive_df, latest_attempts)


def make_row(table: str, seq: int, city: str) -> dict:
    key = file_key("html", seq + 1, city=city)
    ts = NOON + seconds(seq)
    return {
        "fetches": make_fetch(
            seq, make_results_page(100 + seq), seq + 1, city=city, run_id=city
        ),
        "listings": make_listing(1, seq, city=city, monthly_rent=f"{5 + seq}万円"),
        "staged_files": {"object_key": key, "modified_at": ts, "body": EMPTY_PAGE},
        "uploads": {
            "upload_id": seq,
            "object_key": key,
            "finished_at": ts,
            "succeeded": True,
        },
    }[table]


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_batch_preserves_other_city_partitions_and_replay_is_noop(
    request, spark, fresh, side_by_side, name
):
    def run_stream(name: str) -> list[dict[str, bytes]]:
        (source, output), file_snapshots = fresh(name), []
        if name == "stream_new_listings":
            source.add("listings", [make_listing(1)])
        for batch in (
            [(0, "harbour"), (0, "hill"), (1, "hill")],
            [(1, "harbour")],
            [(1, "harbour")],
        ):
            for table in STREAMED_TABLES[name]:
                source.add(table, [make_row(table, *row) for row in batch])
            JOBS[name](spark, source.path, output)
            files = read_data_files(output)
            file_snapshots.append(
                {path: files[path] for path in files if "checkpoint" not in path}
            )
        return file_snapshots

    def get_hill_partition_files(files: dict[str, bytes]) -> dict[str, bytes]:
        return {path: data for path, data in files.items() if "city=hill" in path}

    first, second, replayed = side_by_side(request, run_stream)
    assert all("city=" in path for path in first)
    assert (
        second != first
        and get_hill_partition_files(second) == get_hill_partition_files(first) != {}
    )
    assert replayed == second


def test_state_table_file_count_stays_bounded(spark, output):
    def make_batch(batch_id: int):
        return spark.range(batch_id, batch_id + 1, 1, 1).selectExpr(
            "id", "'harbour' AS city"
        )

    state = StateTable(Table(spark, output, make_batch(0).schema, ["city"]), ["id"])
    for batch_id in range(50):
        state.record(make_batch(batch_id), lambda _: None)
        assert len(read_data_files(output)) <= MAX_SMALL_FILES
    assert sorted(row.id for row in state.table.read().collect()) == list(range(50))


def test_late_fetch_merges_sessions_across_midnight(spark, inbox, output):
    def make_fetch_at(seq: int, offset: int) -> dict:
        return make_fetch(seq, EMPTY_PAGE, fetched_at=NOON + seconds(43_200 + offset))

    inbox.add(
        "fetches",
        [
            make_fetch_at(0, -9_000),
            make_fetch_at(1, -500),
            make_fetch_at(2, -250),
            make_fetch_at(4, 350),
            make_fetch_at(5, 9_000),
        ],
    )
    assert monitor.stream_crawl_sessions(spark, inbox.path, output).count() == 4
    inbox.add("fetches", [make_fetch_at(3, 50)])
    sessions_df = monitor.stream_crawl_sessions(spark, inbox.path, output).orderBy(
        "started_at"
    )
    assert [row.fetches for row in sessions_df.collect()] == [1, 4, 1]


def test_rent_changes_stream_consumes_published_listings(spark, make, tmp_path, output):
    lake_path = str(tmp_path / "lake")
    next_day_fetch = make_fetch(
        0, make_results_page(1), run_started_at=NOON + seconds(86_400)
    )
    for fetches, expected in (([], []), ([next_day_fetch], [(-5_000,)])):
        data = make(listings=[make_listing(1, monthly_rent="7万円")], fetches=fetches)
        JOBS["publish_pages"](spark, data.path, lake_path)
        assert (
            ingest.stream_rent_changes(spark, lake_path, output)[
                ["change_yen"]
            ].collect()
            == expected
        )


def test_late_fetch_that_exhausts_page_retries_retracts_records(spark, inbox, output):
    inbox.add(
        "fetches",
        [
            *(make_fetch(seq, EMPTY_PAGE) for seq in range(1, 20)),
            make_fetch(20, make_results_page(1)),
        ],
    )
    assert ingest.incremental_ingest(spark, inbox.path, output).count() == 1
    inbox.add("fetches", [make_fetch(0, EMPTY_PAGE)])
    assert ingest.incremental_ingest(spark, inbox.path, output).count() == 0

    before = read_data_files(Path(output))
    assert ingest.incremental_ingest(spark, inbox.path, output).count() == 0
    assert read_data_files(Path(output)) == before


def test_batch_of_new_pages_does_not_rewrite_existing_files(spark, inbox, output):
    inbox.add("fetches", [make_fetch(0, make_results_page(1))])
    ingest.incremental_ingest(spark, inbox.path, output)
    before = read_data_files(Path(output))
    inbox.add("fetches", [make_fetch(1, make_results_page(2), 2)])
    assert ingest.incremental_ingest(spark, inbox.path, output).count() == 2
    assert before.items() <= read_data_files(Path(output)).items()


def test_late_record_can_retract_rent_change(spark, inbox, output):
    inbox.add(
        "listings", [make_listing(1, 0), make_listing(1, 2, monthly_rent="7万円")]
    )
    assert (
        ingest.stream_rent_changes(spark, inbox.path, output).first()["change_yen"]
        == 5_000
    )
    inbox.add("listings", [make_listing(1, 2, monthly_rent="65,000円", listing_page=2)])
    assert ingest.stream_rent_changes(spark, inbox.path, output).count() == 0


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, inbox, output
):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 300
        while not Path(
            output, f"state/block_rates/checkpoint/commits/{batch_id}"
        ).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    inbox.add("fetches", [make_fetch(0, EMPTY_PAGE)])
    with ThreadPoolExecutor(1) as pool:
        job = monitor.stream_block_rate
        future = pool.submit(job, spark, inbox.path, output, every="1 second")
        try:
            wait_for_batch(0)
            inbox.add("fetches", [make_fetch(1, EMPTY_PAGE)])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().select("fetches").collect() == [(2,), (2,)]
