"""Exact k-nearest-neighbour search for low-dimensional points, within groups of any size.

Each group is recursively partitioned at quantiles of its highest-variance axis until every cell is
within capacity. Each point first searches its own cell. The distance to its k-th neighbour there
bounds the search radius, so it then only needs to search the other cells within that radius.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rentmill.limits import ExecutionLimits
from rentmill.operators.skew import Lookup
from rentmill.schemas import INT, struct
from rentmill.workspace import materialize

_MAX_SLICES = 8

# Upper bound on the jitter added during cell assignment, so identical points can be split up.
_JITTER = 1e-7

_QUERIES_PER_BLOCK = 64


def find_nearest_neighbours(
    points: DataFrame,
    group_columns: Sequence[str],
    key: str,
    axes: Sequence[str],
    k: int,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours in its group, with rank (``place``) and distance."""
    if k < 1:
        raise ValueError("the number of neighbours must be positive")
    axes, cell_key = list(axes), [*group_columns, "_cell"]
    capacity = max(ExecutionLimits.of(points).cell_points, 4 * (k + 1))
    partitioned, splits = _assign_cells(
        points.select(*group_columns, key, *axes), group_columns, key, axes, capacity
    )
    match_schema = struct(
        partitioned.schema,
        place=INT,
        neighbour=partitioned.schema[key].dataType,
        distance=DoubleType(),
    )
    output_columns = [*group_columns, key, "place", "neighbour", "distance"]

    def search_within_cell(cell_points: pd.DataFrame) -> pd.DataFrame:
        return _search(cell_points, cell_points, key, axes, k)

    def search_across_cells(
        queries: pd.DataFrame, cell_points: pd.DataFrame
    ) -> pd.DataFrame:
        pairs = _search(queries, cell_points, key, axes, k)
        return pairs[pairs["distance"] < pairs["_radius"]].drop(columns="_radius")

    local_matches = partitioned.groupBy(*cell_key).applyInPandas(
        search_within_cell, match_schema
    )
    if not splits:
        return local_matches.select(*output_columns)

    local_matches = materialize(local_matches)
    kth_matches = local_matches.where((F.col("place") == k) & (F.col("distance") > 0))
    radius_queries = kth_matches.select(
        *partitioned.columns, F.col("distance").alias("_radius")
    )
    queries = _replicate_to_overlapping_cells(radius_queries, splits, axes).groupBy(
        *cell_key
    )
    cross_cell_matches = queries.cogroup(partitioned.groupBy(*cell_key)).applyInPandas(
        search_across_cells, match_schema
    )
    distance_window = Window.partitionBy(key, *group_columns).orderBy(
        "distance", "neighbour"
    )
    ranked = local_matches.unionByName(cross_cell_matches).withColumn(
        "place", F.row_number().over(distance_window)
    )
    return ranked.where(F.col("place") <= k).select(*output_columns)


def _assign_cells(
    points: DataFrame,
    group_columns: Sequence[str],
    key: str,
    axes: list[str],
    capacity: int,
) -> tuple[DataFrame, list[Lookup]]:
    """Return the points with their assigned ``_cell``, and the split boundaries of each tree level."""
    cell_key, splits = [*group_columns, "_cell"], []
    jittered = [
        F.col(axis) + _JITTER * (F.xxhash64(key, F.lit(axis)) / 2.0**64 + 0.5)
        for axis in axes
    ]
    size = F.count("*")
    variances = F.array(*map(F.var_pop, jittered))
    split_axis = (F.array_position(variances, F.array_max(variances)) - 1).cast("int")
    quantiles = [step / _MAX_SLICES for step in range(1, _MAX_SLICES)]
    boundaries = F.get(
        F.array(*(F.percentile_approx(axis, quantiles, 1_000) for axis in jittered)),
        split_axis,
    )
    # Split moderately oversized cells only two or four ways to avoid nearly empty child cells.
    stride = F.when(size <= 2 * capacity, 4).when(size <= 4 * capacity, 2).otherwise(1)

    partitioned = materialize(points.withColumn("_cell", F.lit(1).cast("long")))
    while True:
        oversized_cells = (
            partitioned.groupBy(*cell_key)
            .agg(
                size.alias("n"),
                split_axis.alias("_axis"),
                boundaries.alias("all"),
                stride.alias("stride"),
            )
            .where(F.col("n") > capacity)
            .withColumn(
                "_edges", F.filter("all", lambda _, i: (i + 1) % F.col("stride") == 0)
            )
        )
        level = Lookup(oversized_cells.select(*cell_key, "_axis", "_edges"), cell_key)
        if not level.bytes:
            return partitioned, splits
        splits.append(level)
        reassigned = level.join(partitioned, "left").withColumn(
            "_cell", _child_cell_id(_split_axis_coordinate(jittered))
        )
        partitioned = materialize(reassigned.select(*partitioned.columns))


def _replicate_to_overlapping_cells(
    queries: DataFrame, splits: list[Lookup], axes: list[str]
) -> DataFrame:
    """Replicate each query point to every cell within its ``_radius``, excluding its own."""
    centre = _split_axis_coordinate(axes)
    radius = F.col("_radius")
    children = F.explode(
        F.sequence(
            _child_cell_id(centre - radius), _child_cell_id(centre + radius + _JITTER)
        )
    )
    routed = queries.withColumns(
        {"_home": F.col("_cell"), "_cell": F.lit(1).cast("long")}
    )
    for level in splits:
        routed = (
            level.join(routed, "left")
            .withColumn("_cell", children)
            .select(*routed.columns)
        )
    return routed.where("_cell != _home").drop("_home")


def _split_axis_coordinate(coordinates: Sequence[Column | str]) -> Column:
    return F.get(F.array(*coordinates), "_axis")


def _child_cell_id(coordinate: Column) -> Column:
    """Return the child cell containing a coordinate, or the current cell if it was not split."""
    index = F.size(F.filter("_edges", lambda boundary: boundary < coordinate))
    cell = F.col("_cell")
    return F.when(F.col("_edges").isNull(), cell).otherwise(cell * _MAX_SLICES + index)


def _search(
    queries: pd.DataFrame, targets: pd.DataFrame, key: str, axes: list[str], k: int
) -> pd.DataFrame:
    """Return a row for each of a query's ``k`` nearest targets, excluding self-matches."""
    is_self_join = queries is targets
    k = min(k, len(targets) - is_self_join)
    query_coords = queries[axes].to_numpy()
    target_coords = targets[axes].to_numpy().T.copy()
    nearest_indices = np.zeros((len(queries), k), dtype=np.intp)
    nearest_sq_distances = np.zeros((len(queries), k))
    for start in range(0, len(queries) if k else 0, _QUERIES_PER_BLOCK):
        block = slice(start, start + _QUERIES_PER_BLOCK)
        sq_distances = sum(
            np.square(query_coords[block, [axis]] - coords)
            for axis, coords in enumerate(target_coords)
        )
        rows = np.arange(len(sq_distances))
        if is_self_join:
            sq_distances[rows, rows + start] = np.inf
        for rank in range(k):
            closest = sq_distances.argmin(axis=1)
            nearest_indices[block, rank], nearest_sq_distances[block, rank] = (
                closest,
                sq_distances[rows, closest],
            )
            sq_distances[rows, closest] = np.inf
    return queries.iloc[np.arange(len(queries)).repeat(k)].assign(
        place=np.tile(np.arange(1, k + 1), len(queries)),
        neighbour=targets[key].to_numpy()[nearest_indices.ravel()],
        distance=np.sqrt(nearest_sq_distances.ravel()),
    )
