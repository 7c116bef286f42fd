"""Features for predicting whether a crawl run's next attempt will be blocked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmill.functions.clock import seconds_between
from rentmill.models import linear
from rentmill.operators import fetch_log
from rentmill.operators.skew import counter_chunk, with_preceding_aggregates
from rentmill.schemas import FETCH_KEY, RUN_KEY
from rentmill.settings import Site
from rentmill.workspace import materialize_with_metric


def build_examples(fetches: DataFrame, site: Site) -> DataFrame:
    """Build one feature row per attempt from earlier fetches in the same run.

    The last day is held out as the test set.
    """
    is_attempt = ~F.col("is_probe") & F.col("answered")
    deduplicated, last_day = materialize_with_metric(
        fetch_log.deduplicate_fetches(
            fetch_log.flag_blocked_fetches(fetches, site), "blocked"
        ),
        F.max(F.when(is_attempt, F.unix_date("crawl_date"))),
    )
    blocked = F.col("blocked")
    fetch = F.struct("fetch_seq", "fetched_at", "listing_page", "blocked", "http_error")
    with_history = with_preceding_aggregates(
        deduplicated,
        RUN_KEY,
        ["fetch_seq"],
        counter_chunk(deduplicated, "fetch_seq"),
        sums={"fetches": F.lit(1), "blocks": blocked.cast("int")},
        maxima={
            "last": fetch,
            "block": F.when(blocked, fetch),
            "clear": F.when(~blocked, fetch),
        },
    )

    def log_seconds_since(event: str) -> Column:
        return F.log1p(F.abs(seconds_between(f"{event}.fetched_at", "fetched_at")))

    numeric_features = {
        "block_share": (F.col("blocks") + 1) / (F.col("fetches") + 4),
        "pause": log_seconds_since("last"),
        "since_block": log_seconds_since("block"),
        "since_clear": log_seconds_since("clear"),
        "pages_since_block": F.log1p(
            F.abs(F.col("listing_page") - F.col("block.listing_page"))
        ),
    }
    last_response = F.concat_ws("/", "last.blocked", "last.http_error")
    is_holdout = F.unix_date("crawl_date") == F.lit(last_day)
    return with_history.filter(is_attempt).select(
        *FETCH_KEY,
        "crawl_date",
        F.when(is_holdout, linear.TEST).otherwise(linear.TRAIN).alias("split"),
        blocked.alias("label"),
        *linear.feature_columns(numeric_features, {"last_answer": last_response}),
    )
