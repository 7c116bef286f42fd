"""Consistent hashing of rows to shards with a lookup table, in pure Spark SQL.

Each shard's name determines its permutation of the slots in a prime-sized table. In round-robin
order, each shard takes the next free slot in its permutation (Eisenbud et al., "Maglev", NSDI
2016). Equally weighted shards differ by at most one slot, and adding or removing a shard remaps few
slots between the others. The table size is configurable and independent of data volume.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import math
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The table is built on the driver and broadcast, so cap it at about 16 MB.
MAX_SLOTS = 1_000_003


class ShardTable:
    """Lookup table that maps hash slots to shards.

    Args:
        shards: Shard names, or a mapping of names to positive weights. Order is ignored.
        num_slots: Table size, which must be prime. 100 slots per shard keeps imbalance within 1%.
            Keep it constant when the shards change, or every key is remapped.
    """

    def __init__(
        self, shards: Iterable[str] | Mapping[str, float], num_slots: int = 65_537
    ):
        weights = (
            dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
        )
        if not weights or not all(
            name and weight > 0 for name, weight in weights.items()
        ):
            raise ValueError(
                "give at least one shard, each with a name and a positive weight"
            )
        if not len(weights) <= num_slots <= MAX_SLOTS or not _is_prime(num_slots):
            raise ValueError(
                f"slots must be a prime from {len(weights)} to {MAX_SLOTS}"
            )
        self.owners = _assign_slots(dict(sorted(weights.items())), num_slots)

    @classmethod
    def numbered(cls, num_shards: int, num_slots: int = 65_537) -> ShardTable:
        """Create a table of equally weighted shards named ``shard-00000`` and so on."""
        return cls([f"shard-{index:05d}" for index in range(num_shards)], num_slots)

    def place(self, df: DataFrame, key: Column | str = "doc_id") -> DataFrame:
        """Add ``slot`` and ``shard`` columns without a shuffle.

        Existing columns with those names are replaced. Equal keys, including nulls, map to the same
        shard. Keys are hashed as strings, so the assignment does not depend on integer width.
        """
        key = F.col(key) if isinstance(key, str) else key
        slot = F.pmod(F.xxhash64(key.cast("string")), F.lit(len(self.owners))).cast(
            "int"
        )
        hashed_df = df.withColumn("slot", slot).drop("shard")
        lookup_df = self._frame(df.sparkSession)
        sharded_df = hashed_df.join(
            F.broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"]
        )
        return sharded_df.drop(lookup_df["slot"])

    def write(
        self, df: DataFrame, path: str, key: Column | str = "doc_id"
    ) -> DataFrame:
        """Write ``df`` to a new ``path`` as Parquet partitioned by shard, and read it back.

        Large shards are split across tasks, so neither shard size nor a hot key is a bottleneck.
        """
        sharded_df = self.place(df, key)
        sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
        return df.sparkSession.read.schema(sharded_df.schema).parquet(path)

    def _frame(self, spark: SparkSession) -> DataFrame:
        shard_names = F.from_json(F.lit(json.dumps(self.owners)), "array<string>")
        return spark.range(1, numPartitions=1).select(
            F.posexplode(shard_names).alias("slot", "shard")
        )


def _assign_slots(weights: Mapping[str, float], num_slots: int) -> list[str]:
    permutations = {name: _slot_permutation(name, num_slots) for name in weights}
    slot_to_shard: dict[int, str] = {}
    for name in itertools.islice(_weighted_round_robin(weights), num_slots):
        slot_to_shard[
            next(slot for slot in permutations[name] if slot not in slot_to_shard)
        ] = name
    return [slot_to_shard[slot] for slot in range(num_slots)]


def _weighted_round_robin(weights: Mapping[str, float]) -> Iterator[str]:
    """Yield shard names indefinitely, in proportion to their weights."""
    max_weight = max(weights.values())
    credit = dict.fromkeys(weights, 0.0)
    for name in itertools.cycle(weights):
        credit[name] += weights[name]
        if credit[name] >= max_weight:
            credit[name] -= max_weight
            yield name


def _slot_permutation(name: str, num_slots: int) -> Iterator[int]:
    """Permute slots by a start and stride hashed from ``name``. A prime size allows any stride."""
    digest = hashlib.sha256(name.encode()).digest()
    start = int.from_bytes(digest[:8]) % num_slots
    stride = int.from_bytes(digest[8:16]) % (num_slots - 1) + 1
    return ((start + step * stride) % num_slots for step in range(num_slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
