"""Size limits for individual tasks and broadcasts.

The limits control how work is partitioned and never affect results. Each can be set per session,
for example with ``--conf spark.rentmill.broadcast_bytes=268435456``.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ExecutionLimits:
    """Size thresholds above which operators switch to a partitioned plan.

    Attributes:
        broadcast_bytes: Maximum measured size of a lookup table to broadcast.
        group_rows: Maximum rows per key in one task before the key is split across tasks.
        chunk_width: Number of consecutive counter values per window partition.
        cell_points: Number of points per cell in the nearest-neighbour search.
        dense_unknowns: Maximum number of unknowns for solving a linear system directly.
    """

    broadcast_bytes: int = 32 << 20
    group_rows: int = 250_000
    chunk_width: int = 4_096
    cell_points: int = 2_048
    dense_unknowns: int = 512

    @classmethod
    def of(cls, df: DataFrame) -> ExecutionLimits:
        """Read the limits from the Spark session configuration of ``df``."""
        conf = df.sparkSession.conf
        return cls(
            *(
                int(conf.get(f"spark.rentmill.{f.name}", str(f.default)))
                for f in fields(cls)
            )
        )
