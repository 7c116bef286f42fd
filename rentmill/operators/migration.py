"""Migrate version 1 records to the current schema version.

Version 1 timestamps end in a bare ``Z`` and its keys were derived differently, so an advert seen
under both versions has two keys until its old records are rekeyed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmill.functions.clock import format_crawl_ts, parse_crawl_ts
from rentmill.functions.keys import url_key
from rentmill.schemas import CITY_KEY, RECORD_VERSION

CURRENT = "current"
UPGRADED = "upgraded"
UNSUPPORTED = "unsupported"


def upgrade_listings(listings: DataFrame) -> DataFrame:
    """Upgrade records to the current schema version, adding ``outcome`` and ``previous_key``.

    Records with an unknown version and version 1 records without a valid timestamp are unchanged.
    """
    version = F.col("schema_version")
    crawl_ts = parse_crawl_ts("crawl_ts")
    is_upgradable = (version == 1) & crawl_ts.isNotNull()
    new_values = {
        "schema_version": F.lit(RECORD_VERSION),
        "crawl_ts": format_crawl_ts(crawl_ts),
        "url_key": url_key("url"),
    }
    outcome = F.when(version == RECORD_VERSION, CURRENT).when(is_upgradable, UPGRADED)
    return listings.withColumns(
        {
            name: F.when(is_upgradable, value).otherwise(F.col(name))
            for name, value in new_values.items()
        }
        | {"outcome": outcome.otherwise(UNSUPPORTED)}
        | {"previous_key": F.when(is_upgradable, F.col("url_key"))}
    )


def get_key_changes(upgraded: DataFrame) -> DataFrame:
    """Return the distinct mappings from ``previous_key`` to the new ``url_key`` per city."""
    changed = upgraded.filter(F.col("outcome") == UPGRADED)
    return changed.select(*CITY_KEY, "previous_key", "url_key").distinct()
