"""Shared streaming utilities: the micro-batch runner and the state table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmill.operators.skew import join_lookup
from rentmill.sources.store import Table
from rentmill.workspace import materialize, materialize_with_metric, scratch_scope


def run_stream(
    stream: DataFrame,
    checkpoint: str,
    update: Callable[[DataFrame], None],
    every: str | None,
) -> None:
    """Call ``update`` on each micro-batch not yet committed to the checkpoint.

    Returns once all available input is processed. If ``every`` is a trigger interval such as
    ``5 minutes``, keeps polling for new input until the query is stopped.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope(batch.sparkSession):
            update(batch)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    writer.trigger(**trigger).start().awaitTermination()


@dataclass(frozen=True)
class StateTable:
    """A table of the records seen so far, where records with the same ``key`` share a partition.

    It may contain duplicates, which readers must tolerate.
    """

    table: Table
    key: Sequence[str]

    def record(self, batch: DataFrame, update: Callable[[DataFrame], None]) -> None:
        """Call ``update`` with the full history of every key that has new records in ``batch``.

        Each record carries an ``is_new`` flag. A batch with no new records is a no-op. New records
        are stored only after the update succeeds, so an interrupted update is retried.
        """
        batch = materialize(batch)
        is_first_batch = not self.table.open()
        if is_first_batch:
            update(batch.withColumn("is_new", F.lit(True)))
            self.table.append(batch)
            return
        batch_keys = batch.select(*self.key).distinct()
        partition_records = self.table.read_partitions(batch)
        existing = materialize(
            join_lookup(partition_records, batch_keys, self.key, "left_semi").select(
                *batch.columns
            )
        )
        new_records, new_count = materialize_with_metric(
            batch.subtract(existing), F.count("*")
        )
        if new_count:
            history = join_lookup(
                existing,
                new_records.select(*self.key).distinct(),
                self.key,
                "left_semi",
            )
            flagged_history = history.withColumn("is_new", F.lit(False))
            update(
                materialize(
                    flagged_history.unionByName(
                        new_records.withColumn("is_new", F.lit(True))
                    )
                )
            )
            self.table.append(new_records)
            self.table.compact(new_records)
