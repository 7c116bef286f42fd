"""Output tables for data loaded from the crawler's shards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rentmill.schemas import SNAPSHOT_KEY
from rentmill.session import run_concurrently
from rentmill.sources.outputs import Outputs
from rentmill.sources.store import Table


def replace_shards(outputs: Outputs, shards: DataFrame, lines: DataFrame) -> Table:
    """Replace all rows previously loaded from ``shards`` with their materialized ``lines``.

    Valid lines go to ``shard_records``, which is returned, and invalid ones to ``shard_quarantine``.
    A shard's existing rows are deleted even if it now has no lines.
    """
    key = ["object_key"]
    invalid_lines = lines.filter("problem IS NOT NULL").drop("record")
    quarantine = outputs.table(
        "shard_quarantine", invalid_lines.schema, SNAPSHOT_KEY, file_format="json"
    )
    valid_records = lines.filter("problem IS NULL").select(
        *key, *SNAPSHOT_KEY, "record.*"
    )
    records = outputs.table(
        "shard_records",
        valid_records.schema,
        SNAPSHOT_KEY,
        key,
        never_null="object_key",
    )
    run_concurrently(
        outputs.spark,
        lambda: quarantine.upsert(invalid_lines, key, scope=shards, is_stored=True),
        lambda: records.upsert(valid_records, key, scope=shards, is_stored=True),
    )
    return records
