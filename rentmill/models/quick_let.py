"""Features for predicting whether a new advert will be delisted within a week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentmill.functions.text import fold
from rentmill.models import linear
from rentmill.models.rent import flat_numbers
from rentmill.operators import adverts
from rentmill.operators.skew import join_lookup
from rentmill.schemas import ADVERT, CITY_KEY, CONTENT_COLUMNS
from rentmill.workspace import materialize

_HORIZON_DAYS = 7


def examples(listings: DataFrame) -> DataFrame:
    """Build one feature row per advert that appeared after its city's first snapshot.

    To avoid leakage, features use only data available on the advert's first day: its first
    sighting, and the mean log rent per square metre of its city's adverts up to that day.
    ``label`` is null until the prediction horizon has elapsed.
    """
    lifetimes = listings.groupBy(*adverts.ADVERT_KEY).agg(
        adverts.first_sighting(CONTENT_COLUMNS).alias("first"),
        F.min("crawl_date").alias("first_seen"),
        F.max("crawl_date").alias("last_seen"),
    )
    parsed = adverts.with_measures(lifetimes.select("*", "first.*"), *adverts.MEASURES)
    first_sightings = materialize(
        parsed.select(*ADVERT, "first_seen", "last_seen", "madori", *adverts.MEASURES)
    )

    log_rent_per_m2 = F.log("rent_yen") - F.log("area_m2")
    city_window = Window.partitionBy(*CITY_KEY)
    running_window = city_window.orderBy("first_seen")
    daily_totals = first_sightings.groupBy(*CITY_KEY, "first_seen").agg(
        F.sum(log_rent_per_m2).alias("total"),
        F.count(log_rent_per_m2).alias("count"),
        F.max("last_seen").alias("last"),
    )
    city_stats = daily_totals.select(
        *CITY_KEY,
        "first_seen",
        F.try_divide(
            F.sum("total").over(running_window), F.sum("count").over(running_window)
        ).alias("city_rate"),
        F.min("first_seen").over(city_window).alias("first_date"),
        F.max("last").over(city_window).alias("last_date"),
    )

    has_label = F.date_diff("last_date", "first_seen") >= _HORIZON_DAYS
    numeric_features = {
        **flat_numbers(),
        # tanh limits the influence of outliers, such as a rent that is off by a factor of ten.
        "dearness": F.tanh(log_rent_per_m2 - F.col("city_rate")),
        "no_deposit": F.col("deposit_yen") == 0,
        "no_gratuity": F.col("gratuity_yen") == 0,
    }
    return join_lookup(
        first_sightings,
        city_stats.filter("first_seen > first_date"),
        [*CITY_KEY, "first_seen"],
    ).select(
        *ADVERT,
        "first_seen",
        F.when(has_label, linear.split_by_link()).otherwise("score").alias("split"),
        F.when(has_label, F.date_diff("last_seen", "first_seen") < _HORIZON_DAYS).alias(
            "label"
        ),
        *linear.feature_columns(numeric_features, {"plan": fold("madori")}),
    )
