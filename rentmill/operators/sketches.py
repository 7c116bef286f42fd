"""Approximate distinct counts and quantiles using fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentmill.functions.clock import week_start
from rentmill.functions.display import yen
from rentmill.schemas import CITY_KEY, SNAPSHOT_KEY

# 2^14 registers: at most 8 KB per snapshot, and a standard error of 0.8%.
_SKETCH_BITS = 14

# A rank error of at most 0.1%.
_QUANTILE_ACCURACY = 1_000


def build_link_sketches(listings: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the links in each snapshot."""
    sketch = F.hll_sketch_agg("url_key", _SKETCH_BITS)
    return listings.groupBy(*SNAPSHOT_KEY).agg(sketch.alias("sketch"))


def estimate_distinct_links(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge sketches from any set of days and cities to estimate distinct ``links`` per group."""
    link_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy(*group_cols).agg(link_count.alias("links"))


def estimate_active_links(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct link counts, per city and overall."""
    overall = sketches.groupBy("crawl_date").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    levels = sketches.withColumn("level", F.lit("city")).unionByName(
        overall.withColumn("level", F.lit("all")), allowMissingColumns=True
    )
    week_window = (
        Window.partitionBy("level", *CITY_KEY)
        .orderBy(F.unix_date("crawl_date"))
        .rangeBetween(-6, 0)
    )
    return levels.select(
        "crawl_date",
        "level",
        *CITY_KEY,
        F.hll_sketch_estimate("sketch").alias("day_links"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "week_links"
        ),
    )


def estimate_weekly_rent_quantiles(
    listings: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of all published rents, per prefecture and week."""
    week_key = ["prefecture", "week_start"]
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        listings.withColumn("rent", F.nullifzero(yen("monthly_rent")))
        .groupBy("prefecture", week_start("crawl_date").alias("week_start"))
        .agg(
            F.lit(list(percentiles)).alias("percent"),
            F.count("rent").alias("records"),
            F.percentile_approx("rent", probabilities, _QUANTILE_ACCURACY).alias(
                "rent_yen"
            ),
        )
        .select(*week_key, "records", F.inline(F.arrays_zip("percent", "rent_yen")))
        .select(*week_key, "percent", "records", "rent_yen")
    )
