"""UTC date and timestamp expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentmill.functions.text import matches
from rentmill.settings import RetryPolicy

# Published timestamps end in both an offset and a "Z". Version 1 records have only the "Z".
_TIMESTAMP_SUFFIX = "+00:00Z"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9](\+00:00)?Z"
)

_END_OF_YEAR_9999_MICROS = 253_402_300_800_000_000


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Return the timestamp's bucket index since the epoch, for buckets ``seconds`` wide."""
    return F.floor(F.unix_seconds(ts) / seconds)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(ts, 86_400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(time_bucket(ts, 3_600) * 3_600)


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def format_crawl_ts(ts: Column | str) -> Column:
    """An instant as records carry it, such as ``2025-01-02T03:04:05+00:00Z``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_text = F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")
    return F.concat(
        F.replace(utc_text, F.lit(" "), F.lit("T")), F.lit(_TIMESTAMP_SUFFIX)
    )


def parse_crawl_ts(crawl_ts: Column | str) -> Column:
    """Parse a crawl timestamp in the current or version 1 format; return null if invalid."""
    ts = F.concat(F.substring(crawl_ts, 1, 19), F.lit("Z")).try_cast("timestamp")
    return F.when(matches(crawl_ts, _TIMESTAMP_PATTERN), ts)


def is_current_crawl_ts(crawl_ts: Column | str) -> Column:
    """Check whether a string is a valid timestamp in the :func:`format_crawl_ts` format."""
    return (
        F.endswith(crawl_ts, F.lit(_TIMESTAMP_SUFFIX))
        & parse_crawl_ts(crawl_ts).isNotNull()
    )


def backoff_seconds(attempt: Column | str, retry: RetryPolicy) -> Column:
    """Return the crawler's uncapped exponential backoff after the given failed attempt."""
    return retry.base_delay * F.pow(F.lit(retry.multiplier), attempt)


def add_seconds(ts: Column | str, seconds: Column) -> Column:
    """Add seconds, rounded to the millisecond, to a timestamp; return null past the year 9999."""
    capped_seconds = F.least(seconds, F.lit(1e12))
    micros = F.unix_micros(ts) + F.round(capped_seconds * 1_000).cast("long") * 1_000
    in_range = seconds.isNotNull() & (micros < _END_OF_YEAR_9999_MICROS)
    return F.when(in_range, F.timestamp_micros(micros))
