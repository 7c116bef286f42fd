"""Tests for exact deduplication with the digest index."""

import hashlib
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rentmill.llm import jobs
from rentmill.llm.exact_dedup import DigestIndex
from tests.llm.support import EDGE_CASE_ROWS, make_documents, sort_rows, collect_tuples
from tests.support.tables import assert_same_rows, read_data_files


def digest(text):
    return hashlib.sha256(
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
    ).hexdigest()


def test_exact_duplicates_match_reference_sql(spark, given):
    data = given("sf0.01")
    expected = data.sql(jobs.load_reference_sql("exact_duplicates"))
    assert_same_rows(jobs.exact_duplicates(spark, data.path), expected)


@pytest.mark.parametrize("increments", [1, 3])
def test_handles_edge_case_rows_and_hot_key(spark, tiny_limits, increments):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "hot" + " " * (1 + n % 3) + "text") for n in range(100, 400)),
    ]
    ids_by_digest = {}
    for doc_id, text in sort_rows(rows):
        ids_by_digest.setdefault(digest(text), []).append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), position == 0, key)
        for key, ids in ids_by_digest.items()
        for position, doc_id in enumerate(ids)
    ]
    assert collect_tuples(
        DigestIndex(spark).add(make_documents(spark, rows), increments)
    ) == sort_rows(expected)


def test_deduplicates_new_batch_against_persisted_index(spark, output):
    initial_index = DigestIndex(spark, output, buckets=3)
    initial_index.add(make_documents(spark, [(5, "a b"), (6, "c")]))
    files_before = read_data_files(output)
    spark.sql(f"DROP TABLE {initial_index.table.name}")

    batch_df = make_documents(spark, [(1, "a\nb"), (2, "d"), (3, "d")])
    deduplicated_df = DigestIndex(spark, output).keep_new(batch_df)
    assert deduplicated_df.collect() == batch_df.filter("doc_id = 2").collect()
    files_after = read_data_files(output)
    assert files_before.items() < files_after.items()

    rerun_df = DigestIndex(spark, output).add(batch_df)
    decisions = collect_tuples(rerun_df, "doc_id", "keep_id", "kept")
    assert decisions == [(1, 5, False), (2, 2, True), (3, 2, False)]
    assert DigestIndex(spark, output).table.read().count() == 3
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, output, buckets=4)


def test_index_is_sorted_and_joins_distinct_digests_without_being_shuffled(
    spark, output
):
    index = DigestIndex(spark, output, buckets=5)
    index.add(make_documents(spark, [(n, str(n)) for n in range(200)]))
    buckets = [
        pq.read_table(f"{output}/{name}")[0].to_pylist()
        for name in read_data_files(output)
    ]
    assert len(buckets) == 5 and all(digests == sorted(digests) for digests in buckets)

    min_ids_df = (
        spark.range(9).groupBy(F.expr("string(id % 2) AS text_sha256")).min("id")
    )
    plan = (
        index.table.lacking(min_ids_df)._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.index("SortMergeJoin") < plan.index("HashAggregate")
    assert "Exchange" not in plan[plan.index("Range") :]


def test_ignores_uncommitted_files_from_killed_job(spark, output):
    index = DigestIndex(spark, output, buckets=1)
    index.add(make_documents(spark, [(1, "a")]))
    ((name, content),) = read_data_files(output).items()
    uncommitted_file = Path(
        output, name.replace("/part-", "/_temporary/0/task_1_m_1/part-9")
    )
    uncommitted_file.parent.mkdir(parents=True)
    uncommitted_file.write_bytes(content)
    assert index.add(make_documents(spark, [(2, "a"), (3, "b")])).count() == 2
    assert index.table.read().count() == 2


def test_handles_empty_input(spark):
    assert DigestIndex(spark).add(make_documents(spark, []), increments=2).count() == 0
