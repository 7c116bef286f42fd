"""Time-based request and upload metrics: sliding windows, sessions and deadlines.

Each metric is computed in two steps. The first is stateless, so it also works on a stream, and tags
each row with its ``day`` and grouping key. The second deduplicates the rows and aggregates by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentmill.functions.clock import seconds_between, time_bucket, utc_date
from rentmill.operators.skew import join_lookup
from rentmill.schemas import (
    CITY_KEY,
    DATE,
    FETCH_KEY,
    BOOLEAN,
    LONG,
    TEXT,
    TIMESTAMP,
    struct,
)

WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "5 minutes"
MIN_FETCHES_FOR_ALERT = 5
SESSION_GAP_SECONDS = 300
UPLOAD_DEADLINE_SECONDS = 600

CONFIRMATION_SCHEMA = struct(
    day=DATE,
    prefecture=TEXT,
    city=TEXT,
    object_key=TEXT,
    modified_at=TIMESTAMP,
    tries=LONG,
    confirmed=BOOLEAN,
    confirmed_at=TIMESTAMP,
)


def assign_sliding_windows(flagged_fetches: DataFrame) -> DataFrame:
    """Emit one row per flagged fetch for each sliding window that contains it."""
    windowed = flagged_fetches.withColumn(
        "window", F.window("fetched_at", WINDOW_LENGTH, WINDOW_SLIDE)
    )
    return windowed.select(
        utc_date("window.start").alias("day"),
        *CITY_KEY,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *FETCH_KEY,
        "blocked",
        "http_error",
    )


def compute_block_rates(windowed: DataFrame) -> DataFrame:
    """Count fetches, blocks and HTTP errors per city and window.

    ``alert`` is set if a window has at least ``MIN_FETCHES_FOR_ALERT`` fetches and half or more of
    them were blocked.
    """
    fetch_count = F.col("fetches")
    return (
        windowed.distinct()
        .groupBy("day", *CITY_KEY, "window_start", "window_end")
        .agg(
            F.count("*").alias("fetches"),
            F.count_if("blocked").alias("blocked"),
            F.count_if("http_error").alias("http_errors"),
        )
        .withColumn(
            "alert",
            (fetch_count >= MIN_FETCHES_FOR_ALERT)
            & (2 * F.col("blocked") >= fetch_count),
        )
    )


def assign_time_buckets(fetches: DataFrame) -> DataFrame:
    """Assign each fetch to a time bucket (``slot``) too short to contain a session gap."""
    return fetches.select(
        utc_date("fetched_at").alias("day"),
        *CITY_KEY,
        time_bucket("fetched_at", SESSION_GAP_SECONDS).alias("slot"),
        *FETCH_KEY,
        "fetched_at",
        "is_probe",
        "answered",
    )


def aggregate_time_buckets(bucketed: DataFrame) -> DataFrame:
    """Compute first and last fetch times and partial session counts per city and time bucket."""
    return (
        bucketed.distinct()
        .groupBy("day", *CITY_KEY, "slot")
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("fetches"),
            F.count_if("is_probe").alias("probes"),
            F.count_if(~F.col("answered")).alias("unanswered"),
        )
    )


def sessionize(buckets: DataFrame) -> DataFrame:
    """Merge each city's time buckets into sessions.

    Skew is bounded because even the busiest city has at most 288 buckets per day.
    """
    city_window = Window.partitionBy(*CITY_KEY).orderBy("slot")
    gap = seconds_between(F.lag("ended_at").over(city_window), "started_at")
    return (
        buckets.withColumn("resumes", gap > SESSION_GAP_SECONDS)
        .withColumn("session", F.count_if("resumes").over(city_window))
        .groupBy(*CITY_KEY, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in ("fetches", "probes", "unanswered")),
        )
        .drop("session")
    )


def filter_near_time_range(
    df: DataFrame, reference_df: DataFrame, seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Keep buckets or sessions within ``seconds`` of their city's range in ``reference_df``."""
    with_range = join_lookup(df, _get_time_range_by_city(reference_df), CITY_KEY)
    gap = F.greatest(
        seconds_between("ended_at", "since"), seconds_between("until", "started_at")
    )
    return with_range.filter(gap <= seconds).select(*df.columns)


def explode_date_range(intervals: DataFrame) -> DataFrame:
    """Emit one row per city and ``day``, from the city's first bucket or session to its last."""
    days = F.explode(F.sequence(utc_date("since"), utc_date("until")))
    return _get_time_range_by_city(intervals).select(*CITY_KEY, days.alias("day"))


def build_upload_events(uploadable_files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Union file writes and upload attempts, keyed by ``day``.

    A write gets its own day. An attempt is emitted for each day whose writes it could confirm
    within the deadline.
    """
    writes = uploadable_files.select(
        utc_date("modified_at").alias("day"), "object_key", "modified_at"
    )
    earliest_write = F.timestamp_seconds(
        F.unix_seconds("finished_at") - UPLOAD_DEADLINE_SECONDS
    )
    days = F.explode(
        F.array_distinct(F.array(utc_date(earliest_write), utc_date("finished_at")))
    )
    attempts = uploads.select(
        days.alias("day"), "object_key", "upload_id", "finished_at", "succeeded"
    )
    return writes.unionByName(attempts, allowMissingColumns=True)


def compute_confirmations(events: DataFrame) -> DataFrame:
    """Count each write's upload attempts that met the deadline and find the first to succeed."""
    key = ["day", *CITY_KEY, "object_key"]
    writes = events.dropna(subset="modified_at").select(*key, "modified_at").distinct()
    attempts = events.dropna(subset="upload_id").drop("modified_at").distinct()
    delay = seconds_between("modified_at", "finished_at")
    confirmed_at = F.min(F.when(F.col("succeeded"), F.col("finished_at")))
    return (
        join_lookup(attempts, writes, key)
        .filter(delay.between(0, UPLOAD_DEADLINE_SECONDS))
        .unionByName(writes, allowMissingColumns=True)
        .groupBy(*key, "modified_at")
        .agg(
            F.count("upload_id").alias("tries"),
            confirmed_at.isNotNull().alias("confirmed"),
            confirmed_at.alias("confirmed_at"),
        )
    )


def _get_time_range_by_city(intervals: DataFrame) -> DataFrame:
    return intervals.groupBy(*CITY_KEY).agg(
        F.min("started_at").alias("since"), F.max("ended_at").alias("until")
    )
