"""Test decontamination against a brute-force comparison of all windows and benchmark items."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rentmill.llm import jobs
from rentmill.llm.decontamination import Decontaminator
from rentmill.llm.hamming import HammingIndex, simhash
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_edits,
    make_text,
    collect_tuples,
)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def tokenize(text):
    return re.findall(r"[^\W_]+", text.casefold())


def shingles(text):
    tokens = tokenize(text)
    return [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]


def expected_similarities(rows, items):
    item_freq = Counter(shingle for _, text in items for shingle in set(shingles(text)))

    def total_weight(counts):
        idf = {s: math.log1p(len(items) / max(item_freq[s], 1)) for s in counts}
        return sum(
            n * round(64 * idf[s] / math.log1p(len(items))) for s, n in counts.items()
        )

    best_scores = {}
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        for item_id, item in items:
            item_counts, size = Counter(shingles(item)), len(shingles(item))
            if not item_counts.keys().isdisjoint(doc_shingles):
                windows = (
                    Counter(doc_shingles[n : n + size])
                    for n in range(max(len(doc_shingles) - size, 0) + 1)
                )
                scores = (
                    total_weight(window & item_counts)
                    / total_weight(window | item_counts)
                    for window in windows
                )
                best_scores[doc_id, item_id] = max(scores)
    return {
        pair: similarity
        for pair, similarity in best_scores.items()
        if similarity >= 0.8
    }


def collect_similarities(matches_df):
    return {
        (row.doc_id, m.item_id): m.similarity
        for row in matches_df.collect()
        for m in row.matches
    }


def test_window_simhash_matches_weighted_bit_majority():
    rng = np.random.default_rng(1)
    features = rng.integers(2**64, size=9_000, dtype="u8")
    weights = rng.integers(1, 65, 9_000)
    starts = np.flatnonzero((rng.random(8_990) < 0.7) & (np.arange(8_990) % 200 > 30))
    bits = (features[:, None] >> np.arange(64, dtype="u8") & 1).astype(int)
    votes = (2 * bits - 1) * weights[:, None]
    for start, fingerprint in zip(
        starts, simhash(features, weights, starts, starts + 9)
    ):
        set_bits = np.flatnonzero(votes[start : start + 9].sum(axis=0) > 0)
        assert int(fingerprint) == sum(1 << int(bit) for bit in set_bits)


@pytest.mark.parametrize("radius", [0, 3, 4, 10, 19])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(40)] * 2
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 23)) for n in range(900)
    )
    queries = [rng.choice(fingerprints) ^ mask for mask in flip_masks]
    batches = HammingIndex(np.array(fingerprints, "u8"), radius).search(
        np.array(queries, "u8")
    )
    entries = list(enumerate(fingerprints))
    distances = (
        (i, j, (q ^ fp).bit_count()) for i, q in enumerate(queries) for j, fp in entries
    )
    actual = sorted(triple for batch in batches for triple in zip(*batch))
    assert actual == [triple for triple in distances if triple[2] <= radius]


def test_similarities_match_brute_force_for_edited_and_truncated_items(spark):
    rng = random.Random(5)
    prompt = "Choose the best of the following four answers to this question"
    items = [
        (n, f"{prompt if n % 2 else ''} {make_text(n, rng.randint(8, 140))}")
        for n in range(16)
    ]
    rows = []
    for n in range(150):
        passage = apply_edits(rng.choice(items)[1], rng.randint(0, 2), n).split()[
            rng.randint(0, 3) :
        ]
        padding = [
            make_text(-n - seed_offset, rng.choice([0, 25])) for seed_offset in (1, 500)
        ]
        rows.append((n, " ".join([padding[0], *passage, padding[1]])))
    rows += [(n, f"{prompt} {make_text(n, 30)}") for n in range(200, 205)]
    expected = expected_similarities(rows, items)
    assert sum(similarity < 1 for similarity in expected.values()) > 40
    input_dfs = make_documents(spark, rows), make_benchmark(spark, items)
    for decontaminator in Decontaminator(), Decontaminator(block_shingles=400):
        assert collect_similarities(
            decontaminator.matches(*input_dfs)
        ) == pytest.approx(expected)


def test_decontamination_job_matches_substring_search(spark, given):
    data = given("sf0.01")
    items = [f" {' '.join(tokenize(row['text']))} " for row in data["benchmark"]]
    texts = {
        row["doc_id"]: f" {' '.join(tokenize(row['text']))} "
        for row in data["documents"]
    }
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        collect_tuples(jobs.decontamination(spark, data.path), "doc_id", "contaminated")
        == expected
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = "Die Straße ist über “zwei” Meter breit, sagt er."
    items = [(1, item), (2, item), (3, None), (4, "?!"), (None, "Two, three")]
    contaminated_rows = [
        (70, f"{make_text(1, 90_000)} DIE STRASSE IST ÜBER ZWEI\nMETER BREIT SAGT ER")
    ] * 2
    split_item_rows = [(71, item[:24]), (72, item[24:])]
    docs_df = make_documents(
        spark, [*EDGE_CASE_ROWS, *contaminated_rows, *split_item_rows], partitions=1
    )
    matches_df = (
        Decontaminator()
        .matches(docs_df, make_benchmark(spark, items))
        .filter("size(matches) > 0")
    )
    expected = [(doc_id, [(1.0, None, 1, 2, 0)]) for doc_id in (4, 5, 6)]
    assert collect_tuples(matches_df) == expected + [(70, [(1.0, 1, 90_000, 9, 0)])] * 2
    clean_df = Decontaminator().keep_clean(docs_df, make_benchmark(spark, items))
    assert collect_tuples(clean_df) == collect_tuples(
        docs_df.filter("doc_id IS NULL OR doc_id NOT IN (4, 5, 6, 70)")
    )


def test_handles_empty_corpus_or_benchmark(spark):
    keep_clean = Decontaminator().keep_clean
    assert (
        keep_clean(
            make_documents(spark, []), make_benchmark(spark, [(1, "a b")])
        ).count()
        == 0
    )
    assert (
        keep_clean(
            make_documents(spark, [(1, "a b")]), make_benchmark(spark, [])
        ).count()
        == 1
    )
