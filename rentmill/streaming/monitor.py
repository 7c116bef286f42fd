"""Streaming jobs that monitor a running crawl."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentmill.operators import activity, fetch_log, staging
from rentmill.schemas import CITY_KEY, RUN_PAGE_KEY, SNAPSHOT_KEY
from rentmill.settings import DEFAULT_SITE, Site
from rentmill.sources.inputs import repartition_small_scan, stream_table
from rentmill.sources.outputs import Outputs
from rentmill.streaming.runner import StateTable, run_stream
from rentmill.workspace import materialize

_CITY_DAY_KEY = ["day", *CITY_KEY]


def stream_page_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each page's retry state in ``page_states``. A late fetch can revise a final outcome."""
    outputs = Outputs(spark, output_root)

    def classify_attempts(fetches: DataFrame) -> DataFrame:
        classified = fetch_log.classify_fetches(
            fetch_log.filter_attempts(fetches), site
        )
        return classified.select(*fetch_log.REQUEST_COLUMNS, "blocked", "records")

    def compute_page_states(attempts: DataFrame) -> DataFrame:
        labelled = fetch_log.label_attempts(attempts.distinct(), site.retry)
        outcomes = fetch_log.compute_page_outcomes(labelled)
        return outcomes.select(
            *RUN_PAGE_KEY, "outcome", "attempts", "last_seq", "records"
        )

    def process_batch(batch: DataFrame) -> None:
        state.record(
            classify_attempts(repartition_small_scan(batch)),
            lambda df: table.upsert(compute_page_states(df), RUN_PAGE_KEY),
        )

    fetches = stream_table(spark, data_dir, "fetches", files_per_batch)
    attempts_table = outputs.table(
        "state/page_states/attempts", classify_attempts(fetches).schema, SNAPSHOT_KEY
    )
    state = StateTable(attempts_table, RUN_PAGE_KEY)
    table = outputs.table(
        "page_states",
        compute_page_states(classify_attempts(fetches)).schema,
        SNAPSHOT_KEY,
    )
    run_stream(
        fetches, outputs.path("state/page_states/checkpoint"), process_batch, every
    )
    return table.read()


def stream_block_rate(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track sliding windows per city in ``block_rates``, alerting when most fetches are blocked."""
    outputs = Outputs(spark, output_root)
    window_key = [*CITY_KEY, "window_start"]
    fetches = stream_table(spark, data_dir, "fetches", files_per_batch)
    windowed = activity.assign_sliding_windows(
        fetch_log.flag_blocked_fetches(fetches, site)
    )
    state = StateTable(
        outputs.table("state/block_rates/fetches", windowed.schema, _CITY_DAY_KEY),
        window_key,
    )
    table = outputs.table(
        "block_rates", activity.compute_block_rates(windowed).schema, _CITY_DAY_KEY
    )

    def process_batch(batch: DataFrame) -> None:
        state.record(
            batch, lambda df: table.upsert(activity.compute_block_rates(df), window_key)
        )

    run_stream(
        windowed, outputs.path("state/block_rates/checkpoint"), process_batch, every
    )
    return table.read().drop("day")


def stream_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each city's fetches into ``crawl_sessions`` to show stalls and restarts."""
    outputs = Outputs(spark, output_root)
    bucket_key = [*CITY_KEY, "slot"]
    fetches = stream_table(spark, data_dir, "fetches", files_per_batch)
    bucketed = activity.assign_time_buckets(fetch_log.describe(fetches))
    state = StateTable(
        outputs.table("state/crawl_sessions/fetches", bucketed.schema, _CITY_DAY_KEY),
        bucket_key,
    )
    bucket_totals = activity.aggregate_time_buckets(bucketed)
    buckets_table = outputs.table(
        "state/crawl_sessions/slots", bucket_totals.schema, _CITY_DAY_KEY
    )
    schema = activity.sessionize(bucket_totals).schema
    session_key = [*CITY_KEY, "started_at"]
    sessions_table = outputs.table(
        "crawl_sessions", schema, CITY_KEY, ["started_at"], never_null="fetches"
    )

    def update_sessions(requests: DataFrame) -> None:
        updated_buckets = materialize(activity.aggregate_time_buckets(requests))
        buckets_table.upsert(updated_buckets, bucket_key, is_stored=True)
        adjacent_sessions = materialize(
            activity.filter_near_time_range(
                sessions_table.read_partitions(updated_buckets), updated_buckets
            )
        )
        time_ranges = updated_buckets.unionByName(
            adjacent_sessions, allowMissingColumns=True
        )
        candidate_buckets = buckets_table.read_partitions(
            activity.explode_date_range(time_ranges)
        )
        merged_sessions = materialize(
            activity.sessionize(
                activity.filter_near_time_range(
                    candidate_buckets, time_ranges, seconds=0
                )
            )
        )
        sessions_table.upsert(
            merged_sessions,
            session_key,
            scope=merged_sessions.unionByName(adjacent_sessions),
            is_stored=True,
        )

    process_batch = partial(state.record, update=update_sessions)
    run_stream(
        bucketed, outputs.path("state/crawl_sessions/checkpoint"), process_batch, every
    )
    return sessions_table.read()


def stream_upload_confirmation(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track in ``upload_confirmations`` whether each staged file was uploaded within ten minutes.

    A file counts as missed until a successful upload within that deadline is seen, regardless of
    which stream is ahead.
    """
    outputs = Outputs(spark, output_root)
    file_key = ["day", "object_key"]
    files = stream_table(spark, data_dir, "staged_files", files_per_batch)
    uploads = stream_table(spark, data_dir, "uploads", files_per_batch)
    events = activity.build_upload_events(
        staging.select_uploadable_files(files, site), uploads
    )
    events = (
        staging.identify(events, site)
        .filter("kind IS NOT NULL")
        .select(*events.columns, *CITY_KEY)
    )
    events_table = outputs.table(
        "state/upload_confirmations/events", events.schema, _CITY_DAY_KEY
    )
    state = StateTable(events_table, file_key)
    table = outputs.table(
        "upload_confirmations", activity.CONFIRMATION_SCHEMA, _CITY_DAY_KEY
    )

    def process_batch(batch: DataFrame) -> None:
        state.record(
            batch, lambda df: table.upsert(activity.compute_confirmations(df), file_key)
        )

    run_stream(
        events,
        outputs.path("state/upload_confirmations/checkpoint"),
        process_batch,
        every,
    )
    return table.read().drop(*_CITY_DAY_KEY)
