"""Connected components and hop distances for graphs partitioned by a scope, such as a city.

No graph is collected into a single task: it is either contracted with joins or processed in blocks
of bounded size, over as many Spark jobs as needed.
"""

from __future__ import annotations

import heapq
import itertools
from collections import defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentmill.limits import ExecutionLimits
from rentmill.operators.skew import Lookup, join_lookup
from rentmill.workspace import materialize_with_metric


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label each ``vertex`` in the edge list (``vertex``, ``other``) with its ``component``.

    Until no edges remain, every vertex merges into the first of its neighbours in a pseudo-random
    order, which shrinks the graph by a constant factor per iteration (Łącki, Mirrokni and Włodarczyk,
    "Connected Components at Scale via Local Contractions", 2018). The label is one of the
    component's vertices.
    """
    vertex_key, contractions = [*scope, "vertex"], []
    edges, edge_count = materialize_with_metric(
        edges.select(*vertex_key, "other"), F.count("*")
    )
    while edge_count:
        contractions.append(
            Lookup(
                _find_min_neighbours(edges, scope, step=len(contractions)), vertex_key
            )
        )
        half_relabelled = (
            contractions[-1]
            .join(edges)
            .select(*scope, "other", "component")
            .toDF(*vertex_key, "other")
        )
        endpoints = (F.least("component", "other"), F.greatest("component", "other"))
        contracted = (
            contractions[-1]
            .join(half_relabelled)
            .where("component != other")
            .select(*scope, *endpoints)
        )
        contracted = contracted.toDF(*vertex_key, "other").distinct()
        edges, edge_count = materialize_with_metric(contracted, F.count("*"))

    labels = (
        contractions.pop().table
        if contractions
        else edges.withColumnRenamed("other", "component")
    )
    for contraction in reversed(contractions):
        final_labels = labels.toDF(*scope, "component", "final")
        labels = join_lookup(
            contraction.table, final_labels, [*scope, "component"], "left"
        )
        labels = labels.select(
            *vertex_key, F.coalesce("final", "component").alias("component")
        )
    return labels


def hop_distances(
    cliques: DataFrame, sources: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return each ``vertex`` with its minimum ``hops`` from its scope's ``source``, or null if unreachable.

    Each row of ``cliques`` lists mutually adjacent ``members``, which are never expanded into
    pairwise edges. Cliques are hashed into blocks of bounded size. Each block computes its local
    distances, and blocks then exchange their minimum distances until they converge.
    """
    block_key = [*scope, "block"]
    max_block_size = ExecutionLimits.of(cliques).group_rows
    block_counts = cliques.groupBy(*scope).agg(
        F.ceil(F.sum(F.size("members")) / max_block_size).alias("blocks")
    )
    scope_lookup = Lookup(block_counts.join(sources, list(scope)), scope)
    partitioned_cliques = scope_lookup.join(cliques).withColumn(
        "block", F.pmod(F.xxhash64("members"), F.col("blocks"))
    )
    partitioned_cliques = partitioned_cliques.select(*block_key, "members")
    distances = scope_lookup.table.select(
        *scope,
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias(
            "block"
        ),
        F.col("source").alias("vertex"),
        F.lit(0).alias("hops"),
    )
    schema = distances.schema.toNullable()

    def compute_distances(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return _shortest_paths(group).assign(**dict(zip(block_key, key)))

    min_hops = F.min("hops").over(Window.partitionBy(*scope, "vertex"))
    while True:
        inputs = partitioned_cliques.unionByName(
            distances.dropna(subset="hops"), allowMissingColumns=True
        )
        block_distances = (
            inputs.groupBy(*block_key)
            .applyInPandas(compute_distances, schema)
            .withColumn("best", min_hops)
        )
        unconverged_metric = F.count_if(~F.col("hops").eqNullSafe(F.col("best")))
        block_distances, unconverged_count = materialize_with_metric(
            block_distances, unconverged_metric
        )
        distances = block_distances.select(
            *block_key, "vertex", F.col("best").alias("hops")
        )
        if not unconverged_count:
            return distances.drop("block").distinct()


def _find_min_neighbours(
    edges: DataFrame, scope: Sequence[str], step: int
) -> DataFrame:
    def sort_key(name: str) -> Column:
        # The first step uses natural order, which contracts pairs and stars centred on their minimum vertex.
        # Each later ordering is used for two steps, so that any star contracts fully.
        rank = F.xxhash64(name, F.lit((step + 1) // 2)) if step else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(name).alias("id"))

    min_endpoint = F.least(sort_key("vertex"), sort_key("other")).alias("first")
    endpoints = edges.select(
        *scope, min_endpoint, F.explode(F.array("vertex", "other")).alias("vertex")
    )
    return endpoints.groupBy(*scope, "vertex").agg(
        F.min("first")["id"].alias("component")
    )


def _shortest_paths(block: pd.DataFrame) -> pd.DataFrame:
    """Run multi-source Dijkstra on one block. Each row holds either a vertex's hops or a clique's members."""
    unvisited_cliques = dict(enumerate(block["members"].dropna()))
    cliques_by_vertex = defaultdict(list)
    for clique, members in unvisited_cliques.items():
        for member in members:
            cliques_by_vertex[member].append(clique)
    seeds = block.dropna(subset="hops")
    queue = sorted(zip(seeds["hops"].astype(int), seeds["vertex"]))
    distances = {}
    while queue:
        hops, vertex = heapq.heappop(queue)
        if vertex not in distances:
            distances[vertex] = hops
            neighbour_lists = (
                unvisited_cliques.pop(clique, ())
                for clique in cliques_by_vertex[vertex]
            )
            for member in set(itertools.chain.from_iterable(neighbour_lists)):
                heapq.heappush(queue, (hops + 1, member))
    hops = pd.array(
        [distances.get(vertex) for vertex in cliques_by_vertex], dtype="Int32"
    )
    return pd.DataFrame({"vertex": list(cliques_by_vertex), "hops": hops})
