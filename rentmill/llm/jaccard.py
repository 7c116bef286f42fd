"""An exact Jaccard self-join on word shingles, using T-occurrence search.

1. Group documents with identical shingle sets into classes, and search one representative of each.
2. Apply a prefix filter. A match needs an overlap of T, so it must share one of the document's
   *prefix* posting lists: those left after dropping the longest lists with a total weight below T.
   Most documents have a total shared weight below T and are pruned here.
3. Index each remaining document in one *home* bucket: its most frequent prefix list, which
   near-duplicates tend to share. Route it as a query to the buckets that its prefix lists reach.
4. Split each bucket into tiles of bounded size. A task builds a tile's inverted index and runs its
   queries with DivideSkip, which gives the exact overlaps.

Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a shingle
counts as one shingle. A text that is null or has no words has an empty set and matches nothing.
Duplicate rows, and rows with a null or duplicate doc_id, are treated like any other document.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentmill.llm.divide_skip import divide_skip
from rentmill.llm.rows import identify, dedup_sort_key, exclude_rows
from rentmill.llm.shingle_index import ShingleIndex
from rentmill.operators.graph import connected_components
from rentmill.operators.skew import join_lookup
from rentmill.workspace import materialize

_LINK_SCHEMA = pa.schema(
    dict.fromkeys(["home", "row_id", "other", "overlap", "union"], pa.int64())
)
_TILE_KEY = ["home", "side", "index_part", "query_part"]
_LINKS_PER_BATCH = 10_000
_SORT_KEY = itemgetter("size", "row_id")

_Link = tuple[int, int, int, int]


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose Jaccard similarity is at least ``percent`` / 100.

    Attributes:
        width: Number of words per shingle.
        percent: Similarity threshold as a percentage, compared using integer arithmetic.
        tile_rows: Approximate number of indexed documents per tile, and of queries per tile.
    """

    width: int = 5
    percent: int = 80
    tile_rows: int = 256

    def __post_init__(self) -> None:
        if min(self.width, self.tile_rows) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "width and tile_rows must be positive, and percent from 1 to 100"
            )

    def links(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links between distinct shingle sets, and each document's equivalence class.

        The first DataFrame has one row per pair: class_id, other_class_id, overlap and jaccard. The
        second has doc_id, n_shingles, class_id (the smallest doc_id with that set) and n_links (the
        number of other documents linked to it). The pair count is quadratic in the size of a
        near-duplicate cluster; :meth:`components` avoids enumerating all pairs.
        """
        members, routes = self._route(identify(documents))
        edges = materialize(
            self._search(_assign_roles(routes, indexed=F.col("own"), asks=F.lit(True)))
        )
        classes = members.groupBy("vertex").agg(
            F.min("doc_id").alias("class_id"), F.count("*").alias("copies")
        )
        class_edges = join_lookup(
            edges.withColumnRenamed("row_id", "vertex"), classes, ["vertex"]
        )
        class_edges = join_lookup(
            class_edges, classes.toDF("other", "other_id", "other_copies"), ["other"]
        )
        pairs = class_edges.select(
            F.least("class_id", "other_id").alias("class_id"),
            F.greatest("class_id", "other_id").alias("other_class_id"),
            "overlap",
            (F.col("overlap") / F.col("union")).alias("jaccard"),
        )
        endpoints = class_edges.select("vertex", "other_copies").union(
            class_edges.select("other", "copies")
        )
        neighbour_counts = endpoints.groupBy("vertex").agg(
            F.sum("other_copies").alias("partners")
        )
        with_counts = join_lookup(
            members, classes.join(neighbour_counts, "vertex", "left"), ["vertex"]
        )
        n_links = (F.col("copies") - 1 + F.zeroifnull("partners")).alias("n_links")
        return pairs, with_counts.select("doc_id", "n_shingles", "class_id", n_links)

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each row's doc_id, n_shingles, component_id, component_size and ``kept`` flag.

        The component id is the smallest doc_id in the connected component; one row with it is kept.
        """
        return self._components(identify(documents)).drop("row_id")

    def keep_one_per_component(self, documents: DataFrame) -> DataFrame:
        """Deduplicate the documents, returning those that :meth:`components` marks as kept."""
        docs_with_ids = identify(documents)
        return exclude_rows(
            docs_with_ids, self._components(docs_with_ids).where("NOT kept")
        )

    def _components(self, docs_with_ids: DataFrame) -> DataFrame:
        members, routes = self._route(docs_with_ids)
        edges = self._spanning_links(routes).select(
            F.col("row_id").alias("vertex"), "other"
        )
        labelled = join_lookup(members, connected_components(edges), ["vertex"], "left")
        labelled = labelled.withColumn("component", F.coalesce("component", "vertex"))
        component_stats = labelled.groupBy("component").agg(
            F.min(dedup_sort_key("digest")).alias("first"), F.count("*").alias("rows")
        )
        return join_lookup(
            labelled, component_stats.where("rows > 1"), ["component"], "left"
        ).select(
            *("row_id", "doc_id", "n_shingles"),
            F.coalesce("first.doc_id", "doc_id").alias("component_id"),
            F.coalesce("rows", F.lit(1)).alias("component_size"),
            (F.coalesce("first.row_id", "row_id") == F.col("row_id")).alias("kept"),
        )

    def _route(self, docs_with_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Map rows to their representative ``vertex``, and those to the buckets they query."""
        index = ShingleIndex(self.width)
        shingle_stats = index.describe(docs_with_ids)
        classes = shingle_stats.where("size > 0").groupBy("digest")
        classes = classes.agg(
            F.min("row_id").alias("vertex"), F.count("*").alias("copies")
        )
        members = join_lookup(
            shingle_stats.drop("sampled"),
            classes.where("copies > 1"),
            ["digest"],
            "left",
        )
        members = materialize(
            members.select(
                *("row_id", "doc_id", "digest", F.col("size").alias("n_shingles")),
                F.coalesce("vertex", "row_id").alias("vertex"),
            )
        )
        sizes = members.where("row_id = vertex").select(
            "row_id", F.col("n_shingles").alias("size")
        )
        slack = F.expr(f"(100 * shared - {self.percent} * size) div 100")
        candidates = materialize(
            index.lists(docs_with_ids, shingle_stats)
            .join(sizes, "row_id")
            .where(100 * F.col("shared") >= self.percent * F.col("size"))
            .withColumn("short", _get_prefix_list_ids(F.col("lists"), slack))
        )

        prefix_lists = candidates.select("row_id", F.explode("short").alias("list_id"))
        list_counts = (
            prefix_lists.groupBy("list_id")
            .agg(F.count("*").alias("users"))
            .where("users > 1")
        )
        home_bucket = F.max(F.struct("users", "list_id")).over(
            Window.partitionBy("row_id")
        )
        prefix_lists = materialize(
            join_lookup(prefix_lists, list_counts, ["list_id"]).withColumn(
                "home", home_bucket
            )
        )
        list_targets = prefix_lists.select(
            "list_id", F.col("home").alias("target")
        ).distinct()
        # Search each pair of buckets in one direction only: the less frequent one sends the queries.
        query_targets = join_lookup(prefix_lists, list_targets, ["list_id"]).where(
            "target >= home"
        )
        query_targets = query_targets.select(
            "row_id", "target", F.expr("target = home AS own")
        ).distinct()
        weighted_frequency = F.aggregate(
            "lists",
            F.lit(0.0),
            lambda acc, entry: acc
            + entry["weight"] * F.least(entry["length"], "target.users"),
        )
        keys = F.transform(
            "lists", lambda entry: F.xxhash64(entry["length"], entry["list_id"])
        )
        routes = query_targets.join(candidates, "row_id").select(
            F.col("target.list_id").alias("home"),
            *(
                "row_id",
                "own",
                "size",
                "shared",
                (weighted_frequency / F.col("size")).alias("typicality"),
            ),
            *(keys.alias("keys"), F.col("lists.weight").alias("weights")),
        )
        return members, materialize(routes)

    def _spanning_links(self, routes: DataFrame) -> DataFrame:
        """Return a subset of the links that preserves the connected components.

        Each bucket first indexes only its anchor, the document with the highest ``typicality``.
        Documents that match the anchor are already connected and are never compared with each
        other, so a cluster of near-duplicates of one text takes linear rather than quadratic time.
        Unanchored documents are searched further only if they share enough shingles with the corpus
        to match the smallest set they are compared with.
        """

        def can_meet_threshold(size_col: str) -> Column:
            return F.expr(
                f"{100 + self.percent} * shared >= {self.percent} * (size + {size_col})"
            )

        is_home = F.col("own")
        anchors = routes.groupBy("home").agg(
            F.max(F.when(is_home, F.struct("typicality", "row_id")))["row_id"].alias(
                "anchor"
            ),
            F.min(F.when(is_home, F.col("size"))).alias("smallest_own"),
            F.min("size").alias("smallest"),
        )
        routes = join_lookup(routes, anchors, ["home"])
        is_anchor = F.expr("row_id = anchor")
        anchor_links = materialize(
            self._search(_assign_roles(routes, indexed=is_anchor, asks=~is_anchor))
        )

        anchored = anchor_links.select("home", "row_id", "other")
        remaining = routes.where(~is_anchor & can_meet_threshold("smallest"))
        remaining = remaining.join(anchored, ["home", "row_id"], "left")
        remaining = materialize(
            remaining.withColumn("tree", F.coalesce("other", "row_id"))
        )
        unanchored = F.isnull("other")
        eligible = can_meet_threshold("smallest_own")
        unanchored_search = _assign_roles(
            remaining,
            indexed=is_home & unanchored,
            asks=eligible & (unanchored | ~is_home),
        )
        # Query with unanchored rows: their overlap with the cluster is too small to need list merging.
        anchored_search = _assign_roles(
            remaining, indexed=is_home & ~unanchored, asks=eligible & unanchored, side=1
        )
        return anchor_links.union(
            self._search(unanchored_search.union(anchored_search), forest=True)
        )

    def _search(self, routes: DataFrame, forest: bool = False) -> DataFrame:
        """Find links from query rows to indexed rows in the same bucket, or a spanning forest.

        With ``forest``, rows that have the same ``tree`` are treated as already connected.
        """

        def count_parts(role_col: str) -> Column:
            return F.ceil(F.count_if(role_col) / self.tile_rows)

        def hash_to_part(count_col: str) -> Column:
            return F.pmod(F.xxhash64("row_id"), F.col(count_col))

        def replicate(
            role_col: str, count_col: str, tile_fn: Callable[[Column], Column]
        ) -> Column:
            return F.transform(
                F.expr(f"if({role_col}, sequence(0, {count_col} - 1), array())"),
                tile_fn,
            )

        def make_tile(index_part: Column, query_part: Column) -> Column:
            return F.struct(
                index_part.alias("index_part"), query_part.alias("query_part")
            )

        part_counts = routes.groupBy("home", "side").agg(
            count_parts("indexed").alias("index_parts"),
            count_parts("asks").alias("query_parts"),
        )
        with_counts = join_lookup(
            routes,
            part_counts.where("index_parts > 0 AND query_parts > 0"),
            ["home", "side"],
        )
        row_index_part = hash_to_part("index_parts")
        row_query_part = hash_to_part("query_parts")
        tiles = F.array_union(
            replicate(
                "indexed", "query_parts", lambda part: make_tile(row_index_part, part)
            ),
            replicate(
                "asks", "index_parts", lambda part: make_tile(part, row_query_part)
            ),
        )
        tiled = with_counts.select("*", F.inline(tiles)).select(
            *_TILE_KEY,
            *("size", "row_id", F.col("indexed").alias("resident")),
            (F.col("indexed") & (F.col("index_part") == row_index_part)).alias(
                "indexed"
            ),
            (F.col("asks") & (F.col("query_part") == row_query_part)).alias("asks"),
            *("keys", "weights", F.col("tree" if forest else "row_id").alias("tree")),
        )

        percent = self.percent
        find_links = _Tile.spanning_links if forest else _Tile.all_links

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            links = (
                (key[0], *link)
                for key, group in itertools.groupby(
                    _iter_tile_rows(batches), itemgetter(*_TILE_KEY)
                )
                for link in find_links(_Tile(list(group), percent))
            )
            while link_batch := list(itertools.islice(links, _LINKS_PER_BATCH)):
                yield pa.record_batch(list(zip(*link_batch)), _LINK_SCHEMA)

        partitioned = tiled.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)
        return partitioned.mapInArrow(search_partition, from_arrow_schema(_LINK_SCHEMA))


class _Tile:
    """One tile's queries, and an inverted index over its indexed rows sorted by size.

    Links are (row_id, other, overlap, union) tuples.
    """

    def __init__(self, rows: list[dict], percent: int):
        self.percent = percent
        self.queries = [row for row in rows if row["asks"]]
        self.indexed = sorted((row for row in rows if row["indexed"]), key=_SORT_KEY)
        self.sizes = [row["size"] for row in self.indexed]
        self.inverted = defaultdict(list)
        for position, row in enumerate(self.indexed):
            for key in zip(row["keys"], row["weights"]):
                self.inverted[key].append(position)

    def all_links(self) -> Iterator[_Link]:
        """Yield every link from a query to an indexed row."""
        for query in self.queries:
            yield from (link for _, link in self._partners(query, *self._bounds(query)))

    def spanning_links(self) -> Iterator[_Link]:
        """Yield links that merge two trees, skipping rows already in the query's tree."""
        trees = np.array([row["tree"] for row in self.indexed + self.queries], np.int64)
        for query_pos, query in enumerate(self.queries, len(self.indexed)):
            start, stop = self._bounds(query)
            while len(
                unconnected := np.flatnonzero(trees[start:stop] != trees[query_pos])
                + start
            ):
                first_match = next(
                    self._partners(
                        query, int(unconnected[0]), int(unconnected[-1]) + 1
                    ),
                    None,
                )
                if not first_match:
                    break
                position, link = first_match
                if trees[position] != trees[query_pos]:
                    trees[trees == trees[position]] = trees[query_pos]
                    yield link
                start = position + 1

    def _bounds(self, query: dict) -> tuple[int, int]:
        """Return the (start, stop) range of indexed rows that pass the size filter."""
        start = bisect_left(self.sizes, -(-self.percent * query["size"] // 100))
        # A query that is also indexed is found by later rows, so it only searches earlier ones.
        if query["resident"]:
            return start, bisect_left(self.indexed, _SORT_KEY(query), key=_SORT_KEY)
        return start, bisect_right(self.sizes, 100 * query["size"] // self.percent)

    def _partners(
        self, query: dict, start: int, stop: int
    ) -> Iterator[tuple[int, _Link]]:
        """Yield (position, link) for each indexed row in the range that matches the query."""
        if start >= stop:
            return
        size, percent = query["size"], self.percent
        min_overlap = -(-percent * (size + self.sizes[start]) // (100 + percent))
        keys = zip(query["keys"], query["weights"])
        posting_lists = [
            (self.inverted[key], key[1]) for key in keys if key in self.inverted
        ]
        for position, overlap in divide_skip(
            posting_lists, min_overlap, range(start, stop)
        ):
            union = size + self.sizes[position] - overlap
            if 100 * overlap >= percent * union:
                yield position, (
                    query["row_id"],
                    self.indexed[position]["row_id"],
                    overlap,
                    union,
                )


def _get_prefix_list_ids(posting_lists: Column, slack: Column) -> Column:
    """Return the list ids in the shortest prefix whose cumulative weight exceeds ``slack``."""

    def accumulate(acc: Column, entry: Column) -> Column:
        prefix_length = acc["taken"] + (acc["weight"] <= slack).cast("int")
        return F.struct(
            (acc["weight"] + entry["weight"]).alias("weight"),
            prefix_length.alias("taken"),
        )

    initial = F.struct(F.lit(0).cast("long").alias("weight"), F.lit(0).alias("taken"))
    return F.slice(
        posting_lists["list_id"],
        1,
        F.aggregate(posting_lists, initial, accumulate)["taken"],
    )


def _assign_roles(
    routes: DataFrame, indexed: Column, asks: Column, side: int = 0
) -> DataFrame:
    """Flag routes as indexed and/or query rows for one search per bucket, and drop the rest."""
    roles = {"side": F.lit(side), "indexed": indexed, "asks": asks}
    return routes.withColumns(roles).where("indexed OR asks")


def _iter_tile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch.slice(start, 64).to_pylist()
