"""Classify the responses in the fetch log and label the crawler's retry decisions.

An *attempt* is a request for a page's results that received a response. A *probe* requests page 1
only to read the page count. Response bodies are reduced to a few summary columns in the stage that
reads them, so they are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentmill.functions import page as rules
from rentmill.functions.clock import add_seconds, backoff_seconds, utc_date
from rentmill.functions.markup import extract_page_title
from rentmill.operators import extraction
from rentmill.operators.skew import (
    counter_chunk,
    preceding_rows_window,
    with_preceding_aggregates,
)
from rentmill.schemas import RUN_PAGE_KEY
from rentmill.settings import RetryPolicy, Site
from rentmill.workspace import materialize

ACCEPTED = "accepted"
ABANDONED = "abandoned"
RETRY_BLOCKED = "retry_blocked"
RETRY_EMPTY = "retry_empty"
IGNORED = "ignored"
PENDING = "pending"

REQUEST_COLUMNS = [
    *RUN_PAGE_KEY,
    "fetch_seq",
    "fetched_at",
    "is_probe",
    "answered",
    "http_error",
]


def describe(fetches: DataFrame) -> DataFrame:
    """Add metadata columns that need no parsing. ``crawl_date`` is the UTC date the run started."""
    return fetches.withColumns(
        {
            "crawl_date": utc_date("run_started_at"),
            "answered": F.col("html").isNotNull(),
            "http_error": F.coalesce(F.col("status").between(400, 599), F.lit(False)),
            "html_bytes": F.zeroifnull(F.octet_length("html")).cast("long"),
        }
    )


def flag_blocked_fetches(
    fetches: DataFrame, site: Site, **html_exprs: Column
) -> DataFrame:
    """Apply :func:`describe` and add ``blocked``, which only requires extracting the page title.

    ``html_exprs`` adds further columns derived from the HTML, in the same Python worker as the title.
    """
    with_title = (
        describe(fetches)
        .withColumns({**html_exprs, "title": extract_page_title("html")})
        .drop("html")
    )
    return with_title.withColumn("blocked", rules.is_blocked(F.col("title"), site))


def classify_fetches(fetches: DataFrame, site: Site, values: bool = False) -> DataFrame:
    """Parse each response body and add its title, block flag, page count and record count.

    The HTTP status is ignored: an error response can have a valid body, and a 200 an invalid one.
    Building and unit text is extracted only when ``values`` is true.
    """
    return extraction.parse(describe(fetches), site, values).withColumns(
        {
            "title": F.col("page.title"),
            "page_count": rules.page_count(F.col("page")),
            "records": extraction.count_page_records().cast("long"),
        }
    )


def filter_attempts(fetches: DataFrame) -> DataFrame:
    """Filter out probes and requests with no response. Works before or after parsing."""
    has_response = (
        F.col("answered")
        if "answered" in fetches.columns
        else F.col("html").isNotNull()
    )
    return fetches.filter(~F.col("is_probe") & has_response)


def deduplicate_fetches(fetches: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``REQUEST_COLUMNS`` and ``extra_columns``, and deduplicate to one row per fetch."""
    return fetches.select(*REQUEST_COLUMNS, *extra_columns).distinct()


def digest(fetches: DataFrame, site: Site) -> DataFrame:
    """Materialize one summary row per fetch, for jobs that read the log more than once."""
    return materialize(
        deduplicate_fetches(
            classify_fetches(fetches, site), "blocked", "page_count", "records"
        )
    )


def number_attempts(attempts: DataFrame) -> DataFrame:
    """Add only the ``attempt`` number of :func:`label_attempts`, which needs no response body."""
    chunk = counter_chunk(attempts, "fetch_seq")
    counter = {"attempt": F.lit(1)}
    with_prior_count = with_preceding_aggregates(
        attempts, RUN_PAGE_KEY, ["fetch_seq"], chunk, sums=counter
    )
    return with_prior_count.withColumn("attempt", (F.col("attempt") + 1).cast("int"))


def label_attempts(attempts: DataFrame, retry_policy: RetryPolicy) -> DataFrame:
    """Add the attempt number, retry decision and backoff to each attempt from :func:`digest`.

    A page reaches a terminal state at its first attempt that has records, or that is empty at or
    past the attempt limit. Blocked attempts are never terminal, so attempts per page are unbounded.
    They are therefore numbered in chunks, each taking its initial state from the preceding chunks.
    """

    def is_terminal(record_count: Column, unblocked_attempt: Column) -> Column:
        return (record_count > 0) | F.coalesce(
            unblocked_attempt >= retry_policy.max_attempts, F.lit(False)
        )

    chunk_key = [*RUN_PAGE_KEY, "_chunk"]
    blocked = F.col("blocked")
    record_count = F.col("records")
    attempt = F.col("attempt")
    chunked_attempts = attempts.withColumn(
        "_chunk", counter_chunk(attempts, "fetch_seq")
    ).withColumn(
        "_number",
        F.row_number().over(Window.partitionBy(*chunk_key).orderBy("fetch_seq")),
    )
    preceding_chunks = preceding_rows_window(RUN_PAGE_KEY, ["_chunk"])
    is_terminal_chunk = is_terminal(
        record_count, F.col("_offset") + F.col("last_unblocked")
    )
    chunk_state = (
        chunked_attempts.groupBy(*chunk_key)
        .agg(
            F.max("_number").alias("size"),
            F.max(record_count).alias("records"),
            F.max(F.when(~blocked, F.col("_number"))).alias("last_unblocked"),
        )
        .withColumn("_offset", F.zeroifnull(F.sum("size").over(preceding_chunks)))
        .select(
            *chunk_key,
            "_offset",
            F.bool_or(is_terminal_chunk).over(preceding_chunks).alias("_settled"),
        )
        .filter("_offset > 0")
    )
    is_terminal_attempt = is_terminal(record_count, F.when(~blocked, attempt))
    already_terminal = F.col("_settled") | F.bool_or(is_terminal_attempt).over(
        preceding_rows_window(chunk_key, ["fetch_seq"])
    )
    label = (
        F.when(already_terminal, IGNORED)
        .when(blocked, RETRY_BLOCKED)
        .when(record_count > 0, ACCEPTED)
        .when(is_terminal_attempt, ABANDONED)
        .otherwise(RETRY_EMPTY)
    )
    should_retry = F.col("label").isin(RETRY_BLOCKED, RETRY_EMPTY)
    return (
        chunked_attempts.join(chunk_state, chunk_key, "left")
        .withColumn("attempt", (F.zeroifnull("_offset") + F.col("_number")).cast("int"))
        .select(*attempts.columns, "attempt", label.alias("label"))
        .withColumn(
            "wait_seconds", F.when(should_retry, backoff_seconds(attempt, retry_policy))
        )
    )


def label_attempts_from_log(fetches: DataFrame, site: Site) -> DataFrame:
    """Parse the attempts in the raw fetch log and apply :func:`label_attempts`."""
    return label_attempts(digest(filter_attempts(fetches), site), site.retry)


def compute_page_outcomes(labelled_attempts: DataFrame) -> DataFrame:
    """Return the outcome (accepted, abandoned or pending) and retry metrics per run and page."""
    label = F.col("label")
    outcome = (
        F.when(F.bool_or(label == ACCEPTED), ACCEPTED)
        .when(F.bool_or(label == ABANDONED), ABANDONED)
        .otherwise(PENDING)
    )
    retry_after = add_seconds("fetched_at", F.col("wait_seconds"))
    return (
        labelled_attempts.filter(label != IGNORED)
        .groupBy(*RUN_PAGE_KEY)
        .agg(
            outcome.alias("outcome"),
            F.max("attempt").alias("attempts"),
            F.count_if(label == RETRY_BLOCKED).cast("int").alias("blocked_attempts"),
            F.count_if("http_error").cast("int").alias("http_errors"),
            F.max("records").alias("records"),
            F.zeroifnull(F.sum("wait_seconds")).alias("backoff_seconds"),
            F.max_by(retry_after, "attempt").alias("retry_after"),
            F.max("fetch_seq").alias("last_seq"),
        )
    )
