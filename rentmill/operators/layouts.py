"""Cluster response bodies by HTML structure, ignoring their text.

A body's *layout* is the set of parent-to-child steps in its markup. Similar layouts form a
*template*, such as the result page or an error page. A template's *core* is the steps common to
nearly all its pages on the day it was first seen. Its pages form a *cluster* if they lack the same
core steps and add the same *discriminative* steps: those that replace a frequent step (e.g. a
renamed class) or co-occur with a whole block of elements (e.g. an A/B test). An isolated element,
such as a badge, is not discriminative.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmill.functions.structure import extract_page_outline
from rentmill.operators import fetch_log
from rentmill.operators.graph import connected_components
from rentmill.operators.skew import join_lookup
from rentmill.schemas import FETCH_KEY, FETCH_ORDER
from rentmill.settings import Site
from rentmill.workspace import materialize

# MinHash LSH bands. Layouts at the similarity threshold share a bucket with 99% probability.
_NUM_BANDS = 12
_HASHES_PER_BAND = 3
_MIN_SIMILARITY = 0.7

_COMMON_STEP_MIN_SUPPORT = 0.8
_MIN_BODIES = 2
# Minimum block size: this many elements, or this fraction of the core's elements if that is fewer.
_BLOCK_ELEMENTS, _BLOCK_SHARE = 3, 0.1
# Maximum p-value for treating two steps that rarely co-occur as mutually exclusive.
_SIGNIFICANCE_LEVEL = 0.001


def cluster_bodies(fetches: DataFrame, site: Site) -> DataFrame:
    """Return fetches that have a body with ``layout``, ``template``, ``cluster`` and missing steps."""
    responses = fetches.filter(F.col("html").isNotNull())
    flagged = fetch_log.flag_blocked_fetches(
        responses, site, layout=extract_page_outline("html")
    )
    bodies = materialize(fetch_log.deduplicate_fetches(flagged, "blocked", "layout"))

    templates = _assign_templates(materialize(bodies.groupBy("layout").count()))
    bodies = materialize(join_lookup(bodies, templates, ["layout"]))
    first_seen_dates = bodies.groupBy("template").agg(
        F.min("crawl_date").alias("crawl_date")
    )
    baseline_bodies = join_lookup(bodies, first_seen_dates, ["template", "crawl_date"])
    core_steps = _find_common_steps(baseline_bodies, "template").withColumnRenamed(
        "common", "core"
    )
    bodies = join_lookup(bodies, core_steps, ["template"], "left").withColumn(
        "core", _coalesce_empty_array("core")
    )
    added_steps = F.array_intersect("layout", _coalesce_empty_array("telling"))
    return (
        join_lookup(bodies, _find_discriminative_steps(bodies), ["template"], "left")
        .withColumn("missing_steps", F.array_except("core", "layout"))
        .withColumn(
            "cluster",
            _short_id(F.concat(F.array("template"), "missing_steps", added_steps)),
        )
    )


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Summarize each cluster with its time range, template differences and an example fetch."""
    latest_fetch = F.max(F.struct(*FETCH_ORDER))
    cluster_stats = clustered.groupBy(
        "template", "cluster", "core", "missing_steps"
    ).agg(
        F.count("*").alias("cluster_fetches"),
        F.count_if("blocked").alias("known_blocks"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        *(latest_fetch[name].alias(f"example_{name}") for name in FETCH_KEY),
    )
    return (
        cluster_stats.join(_find_common_steps(clustered, "cluster"), "cluster", "left")
        .withColumn(
            "added_steps", F.array_except(_coalesce_empty_array("common"), "core")
        )
        .drop("core", "common")
    )


def _assign_templates(layouts: DataFrame) -> DataFrame:
    """Assign each layout to a template, identified by the template's most frequent layout.

    A layout is compared only with the most frequent layout of each of its MinHash buckets, so the
    cost is linear even when nearly all layouts share a bucket.
    """

    def min_hash(seed: int) -> Column:
        return F.array_min(
            F.transform("hashes", lambda step: F.xxhash64(F.lit(seed), step))
        )

    vertices = layouts.withColumn("vertex", _short_id(F.col("layout")))
    seeds = range(0, _NUM_BANDS * _HASHES_PER_BAND, _HASHES_PER_BAND)
    bands = [
        F.xxhash64(*map(min_hash, range(start, start + _HASHES_PER_BAND)))
        for start in seeds
    ]
    members = vertices.withColumn(
        "hashes", F.transform("layout", lambda step: F.xxhash64(step))
    )
    members = members.withColumn("bucket", F.explode(F.array(*bands))).drop("layout")
    representative = F.max(F.struct("count", "vertex", "hashes")).alias("leader")
    intersection_size = F.size(F.array_intersect("hashes", "leader.hashes"))
    edges = (
        join_lookup(members, members.groupBy("bucket").agg(representative), ["bucket"])
        .filter(
            intersection_size
            >= _MIN_SIMILARITY * F.size(F.array_union("hashes", "leader.hashes"))
        )
        .select("vertex", F.col("leader.vertex").alias("other"))
        .distinct()
    )
    components = vertices.join(connected_components(edges), "vertex", "left")
    components = materialize(
        components.withColumn("component", F.coalesce("component", "vertex"))
    )
    template_id = F.max_by("vertex", F.struct("count", "vertex")).alias("template")
    templates = components.groupBy("component").agg(template_id)
    return join_lookup(components, templates, ["component"]).select(
        "layout", "template"
    )


def _find_discriminative_steps(bodies: DataFrame) -> DataFrame:
    """Find the non-core steps that distinguish a template's variants, pairing steps only per page."""
    step, template_size = F.col("step"), F.col("size")
    layouts = materialize(bodies.groupBy("template", "core", "layout").count())
    steps = layouts.withColumn("step", F.explode("layout")).groupBy("template", "step")
    support = materialize(steps.agg(F.sum("count").alias("bodies")))
    sizes = layouts.groupBy("template").agg(F.sum("count").alias("size"))
    frequent_steps = join_lookup(support, sizes, ["template"]).filter(
        F.col("bodies") >= (1 - _COMMON_STEP_MIN_SUPPORT) * template_size
    )
    frequent_steps = frequent_steps.groupBy("template", "size").agg(
        F.collect_list("step").alias("usual")
    )

    added_steps = F.array_except("layout", "core")
    alternative_steps = F.filter(
        F.array_except("usual", "layout"),
        lambda s: _strip_class(s) == _strip_class(step),
    )
    min_block_size = F.least(
        F.lit(_BLOCK_ELEMENTS),
        _BLOCK_SHARE * F.size(_filter_classless_steps(F.col("core"))),
    )
    pairs = (
        join_lookup(layouts, frequent_steps, ["template"])
        .withColumn("step", F.explode(added_steps))
        .withColumn(
            "other",
            F.explode(
                F.concat(_filter_classless_steps(added_steps), alternative_steps)
            ),
        )
        .withColumns(
            {
                "block": min_block_size,
                "beside": F.array_contains("layout", F.col("other")),
            }
        )
        .groupBy("template", "size", "block", "step", "other", "beside")
        .agg(F.sum("count").alias("count"))
    )
    pairs = join_lookup(
        pairs, support.filter(F.col("bodies") >= _MIN_BODIES), ["template", "step"]
    )
    pairs = join_lookup(
        pairs, support.toDF("template", "other", "others"), ["template", "other"]
    )

    cooccurs, pair_count, step_support, other_support = map(
        F.col, ("beside", "count", "bodies", "others")
    )
    block_size = F.count_if(
        cooccurs
        & (
            pair_count
            >= _COMMON_STEP_MIN_SUPPORT * F.greatest(step_support, other_support)
        )
    )
    rarely_cooccurs = (
        step_support - pair_count
        <= (1 - _COMMON_STEP_MIN_SUPPORT) * step_support * other_support / template_size
    )
    is_significant = pair_count * F.log1p(-other_support / template_size) <= math.log(
        _SIGNIFICANCE_LEVEL
    )
    is_discriminative = (block_size >= F.greatest("block", F.lit(1))) | F.bool_or(
        ~cooccurs & rarely_cooccurs & is_significant
    )
    flagged_steps = pairs.groupBy("template", "block", "step").agg(
        is_discriminative.alias("tells")
    )
    return (
        flagged_steps.filter("tells")
        .groupBy("template")
        .agg(F.collect_list("step").alias("telling"))
    )


def _strip_class(step: Column) -> Column:
    """Remove the CSS class suffix from a step."""
    return F.substring_index(step, ".", 1)


def _filter_classless_steps(steps: Column) -> Column:
    return F.filter(steps, lambda step: _strip_class(step) == step)


def _find_common_steps(bodies: DataFrame, group_column: str) -> DataFrame:
    """Collect the steps that occur in nearly all bodies of each group.

    The collected array is never much larger than a single body's layout.
    """
    counts = (
        bodies.groupBy(group_column, "layout")
        .count()
        .withColumn("step", F.explode("layout"))
        .groupBy(group_column, "step")
        .agg(F.sum("count").alias("count"))
    )
    sizes = bodies.groupBy(group_column).agg(F.count("*").alias("size"))
    return (
        join_lookup(counts, sizes, [group_column])
        .filter(F.col("count") >= _COMMON_STEP_MIN_SUPPORT * F.col("size"))
        .groupBy(group_column)
        .agg(F.sort_array(F.collect_list("step")).alias("common"))
    )


def _short_id(texts: Column) -> Column:
    return F.substring(F.sha1(F.array_join(texts, " ")), 1, 16)


def _coalesce_empty_array(column: str) -> Column:
    return F.coalesce(column, F.array().cast("array<string>"))
