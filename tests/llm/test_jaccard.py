"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from rentmill.llm import jobs, words
from rentmill.llm.divide_skip import divide_skip, merge_skip
from rentmill.llm.jaccard import JaccardJoin, _Tile
from rentmill.llm.rows import identify
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_edits,
    sort_rows,
    make_text,
    collect_tuples,
)
from tests.support.tables import assert_same_rows


def shingle_set(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def all_links(sets, percent):
    pairs = itertools.combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def expected_components(rows, width, percent):
    sets = [shingle_set(text, width) for _, text in rows]
    components = [{node} for node in range(len(rows))]
    for src, dst in all_links(sets, percent):
        merged = components[src] | components[dst]
        for node in merged:
            components[node] = merged
    min_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(
        zip((row[0] for row in rows), map(len, sets), min_ids, map(len, components))
    )


def make_near_duplicate_corpus(seed):
    """Build a corpus of loose and tight clusters, an edit chain, prefixes and exact duplicates.

    About a third of the documents share a boilerplate passage.
    """
    rng = random.Random(seed)
    passage = make_text("passage", 60)
    texts = [
        apply_edits(make_text("crowd", 120), rng.randint(0, 5), n) for n in range(90)
    ]
    texts += itertools.accumulate(
        range(25), lambda t, n: apply_edits(t, 1, n), initial=make_text(1, 70)
    )
    texts += [
        " ".join(make_text(2, 200).split()[:length]) for length in range(1, 200, 9)
    ]
    texts += [
        f"{passage} {make_text(n, rng.choice([2, 5, 9, 80]))}" for n in range(100, 190)
    ]
    texts += [make_text(n, rng.randint(3, 9), "a") for n in range(40)]
    texts += rng.choices(texts, k=30)
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=300, deadline=None)
@for_all(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 15), min_size=1).map(sorted), st.integers(1, 5)
        )
    ),
    st.integers(1, 15),
    st.builds(range, st.integers(0, 6), st.integers(6, 17)),
)
def test_merge_skip_and_divide_skip_match_brute_force_counts(
    posting_lists, threshold, id_range
):
    totals = Counter(
        entry for entries, weight in posting_lists for entry in entries * weight
    )
    expected = [
        (entry, totals[entry]) for entry in id_range if totals[entry] >= threshold
    ]
    assert list(merge_skip(posting_lists, threshold, id_range)) == expected
    assert list(divide_skip(posting_lists, threshold, id_range)) == expected


@settings(max_examples=200, deadline=None)
@for_all(
    st.lists(st.none() | st.text("aAbbbbbbé\x00 \n", max_size=60)), st.integers(1, 4)
)
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, width):
    word_hashes = words.hash_words(
        pa.array(texts, pa.string()), words.WHITESPACE_SPLIT_TABLE
    )
    values, offsets = words.distinct(words.hash_shingles(word_hashes, width))
    hashes = [
        values[start:stop].tolist() for start, stop in itertools.pairwise(offsets)
    ]
    expected_sets = [shingle_set(text, width) for text in texts]
    assert list(map(len, hashes)) == list(map(len, expected_sets))
    for i, j in itertools.combinations(range(len(texts)), 2):
        assert len(set(hashes[i]) & set(hashes[j])) == len(
            expected_sets[i] & expected_sets[j]
        )


@settings(max_examples=300, deadline=None)
@for_all(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 15)),
        max_size=20,
    ),
    st.integers(30, 100),
)
def test_tile_spanning_links_yield_same_components_as_all_links(members, percent):
    roles = dict.fromkeys(["indexed", "resident", "asks"], True)
    rows = [
        dict(
            roles,
            row_id=n,
            tree=label,
            size=len(keys),
            keys=list(keys),
            weights=[1] * len(keys),
        )
        for n, (keys, label) in enumerate(members)
    ]

    def merge_components(links):
        labels = [label for _, label in members]
        for src, dst, *_ in links:
            low, high = sorted([labels[src], labels[dst]])
            labels = [low if label == high else label for label in labels]
        return labels

    spanning_links = list(_Tile(rows, percent).spanning_links())
    expected = merge_components(all_links([keys for keys, _ in members], percent))
    assert merge_components(spanning_links) == expected
    assert len(spanning_links) == len(set(merge_components([]))) - len(set(expected))


def test_components_match_reference_sql(spark, given):
    data = given("sf0.01")
    expected = data.sql(jobs.load_reference_sql("jaccard_components"))
    assert_same_rows(jobs.jaccard_components(spark, data.path), expected)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (2, 50)])
def test_components_with_skewed_shingles_and_small_tiles(
    spark, tiny_limits, width, percent
):
    rows = make_near_duplicate_corpus(percent)
    components_df = JaccardJoin(width, percent, tile_rows=9).components(
        make_documents(spark, rows)
    )
    assert collect_tuples(components_df.drop("kept")) == expected_components(
        rows, width, percent
    )


def test_finds_each_link_exactly_once(spark):
    rows = make_near_duplicate_corpus(3)
    sets = [shingle_set(text, 5) for _, text in rows]
    links = all_links(sets, 80)
    class_ids = [sets.index(shingles) for shingles in sets]
    pairs_df, members_df = JaccardJoin(tile_rows=16).links(make_documents(spark, rows))
    class_links = {(i, j) for i, j in links if (class_ids[i], class_ids[j]) == (i, j)}
    expected = [(i, j, len(sets[i] & sets[j])) for i, j in sorted(class_links)]
    assert collect_tuples(pairs_df.drop("jaccard")) == expected
    degrees = Counter(itertools.chain.from_iterable(links))
    assert collect_tuples(members_df) == [
        (n, len(sets[n]), class_ids[n], degrees[n]) for n, _ in rows
    ]


def test_spanning_link_count_is_linear_for_near_duplicate_cluster(spark):
    rows = [(n, apply_edits(make_text(7, 150), 1, n)) for n in range(3_000)]
    join = JaccardJoin()
    _, routes = join._route(identify(make_documents(spark, rows)))
    assert len(rows) - 1 <= join._spanning_links(routes).count() < 1.2 * len(rows)


def test_variants_below_threshold_are_compared_only_with_anchor(spark, monkeypatch):
    rows = [(n, apply_edits(make_text(7, 150), n % 6, n)) for n in range(1_500)]
    base, *_ = sets = [shingle_set(text, 5) for _, text in rows]
    dissimilar_ids = {
        n for n, shingles in enumerate(sets) if not all_links([shingles, base], 80)
    }
    original_search = JaccardJoin._search
    searched_ids = []

    def search_spy(join, roles, forest=False):
        searched_ids.append({row.row_id for row in roles.select("row_id").collect()})
        return original_search(join, roles, forest)

    monkeypatch.setattr(JaccardJoin, "_search", search_spy)
    join = JaccardJoin()
    join._spanning_links(join._route(identify(make_documents(spark, rows)))[1])
    anchor_pass_ids, second_pass_ids = searched_ids
    assert len(dissimilar_ids & anchor_pass_ids) > 300
    assert not dissimilar_ids & second_pass_ids


def test_handles_edge_case_rows(spark):
    actual = (
        JaccardJoin(4, 85).components(make_documents(spark, EDGE_CASE_ROWS)).collect()
    )
    assert sort_rows(row[:4] for row in actual) == expected_components(
        EDGE_CASE_ROWS, 4, 85
    )
    assert sum(row.kept for row in actual) == round(
        sum(1 / row.component_size for row in actual)
    )


def test_handles_empty_input(spark):
    assert JaccardJoin().components(make_documents(spark, [])).count() == 0
    assert [df.count() for df in JaccardJoin().links(make_documents(spark, []))] == [
        0,
        0,
    ]
