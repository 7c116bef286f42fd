"""Tests for Python worker memory usage while parsing page bodies. All pages are synthetic."""

import gzip
import tracemalloc
from functools import partial
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentmill.functions import markup
from rentmill.jobs import JOBS
from rentmill.operators import layouts, repair
from rentmill.settings import DEFAULT_SITE
from rentmill.sources.inputs import read_table
from rentmill.workspace import materialize
from tests.support import made_up
from tests.support.tables import collect_rows, session_settings
from tests.test_plan_shapes import explain_plan, steps

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
PAGE_NUMBERS = range(1, 161)


def pad_html(html: str) -> str:
    return html + " " * 250_000


def workers_per_task(monkeypatch, module, operator) -> int:
    """Count the Python workers per task for the first DataFrame the operator materializes."""
    mock_materialize = Mock(side_effect=InterruptedError)
    monkeypatch.setattr(module, "materialize", mock_materialize)
    with pytest.raises(InterruptedError):
        operator()
    return len(steps(explain_plan(*mock_materialize.call_args.args), "ArrowEvalPython"))


@pytest.fixture
def run_in_small_batches(spark, monkeypatch):
    """Return a job runner that unsets the Arrow batch size and asserts no UDF batch exceeds 5 MiB."""
    small_batches, oversized_batches = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    original_arrow_udf = F.arrow_udf

    def instrumented_arrow_udf(func, return_type):
        def wrapper(batch: pa.Array) -> pa.Array:
            (oversized_batches if batch.nbytes > 5 << 20 else small_batches).add(1)
            return func(batch)

        return original_arrow_udf(wrapper, return_type)

    def run_job(job_name: str, data_dir: str) -> list[dict]:
        with session_settings(spark, {BATCH_BYTES_KEY: "64m"}):
            spark.conf.unset(BATCH_BYTES_KEY)
            rows = collect_rows(JOBS[job_name](spark, data_dir))
        assert small_batches.value > 0 and oversized_batches.value == 0
        return rows

    monkeypatch.setattr(F, "arrow_udf", instrumented_arrow_udf)
    return run_job


def test_large_batch_is_scanned_without_copying(monkeypatch):
    monkeypatch.setattr(
        F, "arrow_udf", lambda f, _: SimpleNamespace(asNondeterministic=lambda: f)
    )
    titles = [None if n % 7 == 0 else str(n % 150) for n in PAGE_NUMBERS]
    bodies = [
        title and pad_html(made_up.make_page(title=title)).encode() for title in titles
    ]
    # The last body is deliberately invalid UTF-8.
    batch = pa.array([*bodies, b"<title>\xff</title>"]).view(pa.string())
    markup.extract_page_title(batch[:1])
    tracemalloc.start()
    try:
        extracted_titles = markup.extract_page_title(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert extracted_titles.to_pylist() == [*titles, "�"]
    assert peak_bytes < batch.nbytes / 4


def test_read_table_preserves_configured_batch_size(spark, make):
    with session_settings(spark, {BATCH_BYTES_KEY: "32m"}):
        read_table(spark, make(fetches=[]).path, "fetches")
        assert spark.conf.get(BATCH_BYTES_KEY) == "32m"


def test_fetches_are_flagged_in_small_batches(run_in_small_batches, make):
    fetches = [
        made_up.make_fetch(n, pad_html(made_up.make_results_page(*range(n % 5))), n)
        for n in PAGE_NUMBERS
    ]
    flags = run_in_small_batches("fetch_flags", make(fetches=fetches).path)
    assert sorted((row["fetch_seq"], row["records"]) for row in flags) == [
        (n, n % 5) for n in PAGE_NUMBERS
    ]


def test_archived_pages_are_flattened_in_small_batches(run_in_small_batches, make):
    cards = {
        n: made_up.building(made_up.unit(), made_up.unit(), name=f"House {n}")
        for n in PAGE_NUMBERS
    }
    pages = [
        made_up.make_raw_page(n, pad_html(made_up.make_page(card)))
        for n, card in cards.items()
    ]
    units = run_in_small_batches("building_unit_flatten", make(raw_pages=pages).path)
    actual = sorted(
        (row["listing_page"], row["unit_pos"], row["property_name"]) for row in units
    )
    assert actual == [
        (n, position, f"House {n}") for n in PAGE_NUMBERS for position in (0, 1)
    ]


def test_fields_are_learned_with_one_worker_per_task(spark, make, monkeypatch):
    dataset = make(
        fetches=[made_up.make_fetch(1, made_up.make_results_page(1))],
        listings=[made_up.make_listing(1)],
    )
    fetches_df, listings_df = (
        read_table(spark, dataset.path, name) for name in ("fetches", "listings")
    )
    damaged_df = materialize(repair.find_damaged_pages(fetches_df, DEFAULT_SITE))
    learn_fields = partial(repair.learn_fields, damaged_df, listings_df, DEFAULT_SITE)
    assert workers_per_task(monkeypatch, repair, learn_fields) == 1


@pytest.mark.parametrize("as_tree", [False, True])
def test_staged_files_are_ingested_in_small_batches(
    run_in_small_batches, make, tmp_path, as_tree
):
    files = {
        made_up.file_key("html", n): pad_html(made_up.make_results_page(n))
        for n in PAGE_NUMBERS
    }
    if as_tree:
        for key, body in files.items():
            (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / key).write_bytes(gzip.compress(body.encode()))
        data_dir = str(tmp_path)
    else:
        rows = [
            {"object_key": k, "modified_at": made_up.NOON, "body": v}
            for k, v in files.items()
        ]
        data_dir = make(staged_files=rows).path
    states = run_in_small_batches("stream_tree_ingest", data_dir)
    assert [(row["html_records"], row["state"]) for row in states] == [
        (1, "no_shard")
    ] * len(PAGE_NUMBERS)


def test_bodies_are_clustered_with_one_worker_per_task(spark, make, monkeypatch):
    dataset = make(fetches=[made_up.make_fetch(1, made_up.make_results_page(1))])
    cluster_bodies = partial(
        layouts.cluster_bodies, read_table(spark, dataset.path, "fetches"), DEFAULT_SITE
    )
    assert workers_per_task(monkeypatch, layouts, cluster_bodies) == 1


def test_pacing_is_audited_in_small_batches(run_in_small_batches, make):
    fetches = [
        made_up.make_fetch(
            n, pad_html(made_up.make_results_page(n)), n, fetched_at=made_up.NOON
        )
        for n in PAGE_NUMBERS
    ]
    violations = run_in_small_batches("pacing_violations", make(fetches=fetches).path)
    assert sorted(row["fetch_seq"] for row in violations) == list(PAGE_NUMBERS[1:])


def test_backoff_is_computed_in_small_batches(run_in_small_batches, make):
    fetches = [
        made_up.make_fetch(n, pad_html(made_up.BLOCKED_PAGE)) for n in PAGE_NUMBERS
    ]
    backoffs = run_in_small_batches("retry_backoff", make(fetches=fetches).path)
    assert sorted((row["fetch_seq"], row["attempt"]) for row in backoffs) == [
        (n, n) for n in PAGE_NUMBERS
    ]
