"""Test the generic operators on adversarial inputs."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentmill.operators.fuzzy import generate_candidate_pairs, find_similar_pairs
from rentmill.operators.graph import connected_components, hop_distances
from rentmill.operators.skew import join_lookup, with_previous_row
from tests.support.tables import session_settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_limits, how):
    df = spark.range(900).selectExpr("if(id % 3 = 0, 0, nullif(id % 50, 7)) key", "id")
    lookup_df = spark.range(0, 90, 2).selectExpr("id key", "-id value")
    expected = df.join(lookup_df, "key", how).orderBy("id").collect()
    assert join_lookup(df, lookup_df, ["key"], how).orderBy("id").collect() == expected


def test_salted_join_distributes_hot_key_across_partitions(spark, tiny_limits):
    df = spark.range(3_000).selectExpr("if(id % 3 = 0, 0, id) key", "id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = join_lookup(df, spark.range(3_000).toDF("key"), ["key"])
        counts_df = joined_df.groupBy("key", F.spark_partition_id()).count()
        assert counts_df.agg(F.max("count")).first()[0] < 500


def test_with_previous_row_skips_empty_chunks(spark, tiny_limits):
    counters = [-15, -1, 0, 6, 7, 500, 2**62]
    df = spark.createDataFrame(
        list(itertools.product("ab", counters)), "key string, n long"
    )
    actual = (
        with_previous_row(df, ["key"], "n")
        .orderBy("key", "n")
        .select("previous.n")
        .collect()
    )
    assert [row[0] for row in actual] == [None, *counters[:-1]] * 2


def test_connected_components_handles_long_chain_and_large_star(spark, tiny_limits):
    chain = random.Random(4).sample(range(200), 200)
    edges = [("big", *pair) for pair in itertools.pairwise(chain)]
    edges += [("big", 1_000, leaf) for leaf in range(1_001, 1_100)]
    edges += [("small", 0, 1), ("small", 1, 0), ("small", 2, 3)]
    edges_df = spark.createDataFrame(edges, "city string, vertex long, other long")
    by_component = connected_components(edges_df, ["city"]).groupBy("city", "component")
    actual = by_component.agg(F.sort_array(F.collect_list("vertex"))).collect()
    assert sorted((city, vertices) for city, _, vertices in actual) == [
        ("big", [*range(200)]),
        ("big", [*range(1_000, 1_100)]),
        ("small", [0, 1]),
        ("small", [2, 3]),
    ]


def test_hop_distances_has_no_depth_limit(spark):
    cliques = [[stop, stop + 1] for stop in range(1_000)] + [
        [0, 5, 2_000],
        [3_000, 3_001],
    ]
    graph_df = spark.createDataFrame(
        [("a", c) for c in cliques], "city string, members array<long>"
    )
    source_df = spark.createDataFrame([("a", 0)], "city string, source long")
    hops = dict(
        hop_distances(graph_df, source_df, ["city"]).select("vertex", "hops").collect()
    )
    chain_hops = {stop: min(stop, abs(stop - 5) + 1) for stop in range(1_001)}
    assert hops == chain_hops | {2_000: 1, 3_000: None, 3_001: None}


def test_find_similar_pairs_matches_brute_force(spark):
    rng = random.Random(6)

    def mutate(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.choice([0, len(text) - 1, len(text), rng.randrange(len(text))])
            text = (
                text[:pos]
                + rng.choice(["", "a", "𠮷"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    originals = [
        "".join(rng.choices("ab館", k=size))
        for size in (6, 27, 28, 29, 30, 31, 64, 300)
    ]
    names = {
        (scope, mutate(text)) for scope in "xy" for text in originals for _ in range(25)
    }
    df = spark.createDataFrame(sorted(names), "scope string, name string")
    all_pairs_df = (
        df.toDF("scope", "a").join(df.toDF("scope", "b"), "scope").filter("a < b")
    )
    expected = (
        all_pairs_df.withColumn("d", F.levenshtein("a", "b")).filter("d <= 2").collect()
    )
    assert len(expected) > 500
    assert sorted(find_similar_pairs(df, ["scope"], "name").collect()) == sorted(
        expected
    )


def test_find_similar_pairs_is_complete_for_many_similar_long_names(spark):
    rng = random.Random(3)

    def make_typo() -> str:
        return "".join(rng.choices("ab𠮷", k=rng.randrange(5)))

    stem = "".join(rng.choices("cdefg", k=200))
    templates = [
        "{}" + stem[:40],
        stem[:30] + "{}{}",
        f"{stem[:20]}{{}}{stem[20:170]}{{}}{stem[170:]}",
    ]
    names = sorted(
        {
            ("x", template.format(make_typo(), make_typo()))
            for template in templates
            for _ in range(150)
        }
    )
    df = spark.createDataFrame(names, "scope string, name string")
    all_pairs_df = (
        df.toDF("scope", "a").join(df.toDF("scope", "b"), "scope").filter("a < b")
    )
    expected = (
        all_pairs_df.withColumn("d", F.levenshtein("a", "b", 2))
        .filter("d > 0")
        .collect()
    )
    with session_settings(spark, {"spark.rentmill.group_rows": "400"}):
        assert sorted(find_similar_pairs(df, ["scope"], "name").collect()) == sorted(
            expected
        )


def test_candidate_pairs_are_bounded_for_long_names_with_shared_prefix(spark):
    suffix_sql = "substr(base64(unhex(sha1(string(id)))), 1, 10)"
    df = spark.range(20_000).selectExpr(
        "id", "0L AS scope", f"repeat('x', 30) || {suffix_sql} text"
    )
    # Brute force would yield 10,000 pairs per name, but no signature ends up with over 32 names.
    assert generate_candidate_pairs(df).count() < 32 * 20_000
