"""End-to-end tests for the five-stage corpus pipeline. All test data is synthetic."""

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_edits,
    sort_rows,
    make_text,
    collect_tuples,
)

ITEM = make_text("item", 20)
PASSAGE = make_text("passage", 60)
CLEAN_ROWS = [
    (n, f"{make_text(n, 120)} {PASSAGE if n % 3 == 0 else ''}") for n in range(100, 130)
]


def folder(spark, path, rows):
    labelled_rows = [(*row, "aa" if row in CLEAN_ROWS else None) for row in rows]
    make_documents(spark, labelled_rows).write.parquet(f"{path}/documents.parquet")
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    edge_cases = [row for row in EDGE_CASE_ROWS if row[0] in (12, 51, -(2**63))] + [
        (None, make_text(53, 30))
    ]
    dropped_by_stage = {
        "language_id": [
            (1, None),
            (None, ""),
            (3, "12 34"),
            (4, "совсем другой текст"),
        ],
        "exact_dedup": [
            CLEAN_ROWS[0],
            (200, CLEAN_ROWS[1][1].replace(" ", "\n ")),
            (None, CLEAN_ROWS[2][1]),
        ],
        "jaccard_join": [
            (201, apply_edits(CLEAN_ROWS[3][1], 1, 0)),
            (2**63 - 1, CLEAN_ROWS[4][1].upper()),
        ],
        "decontamination": [
            (202, f"{make_text(1, 40)} {ITEM.title()}! {make_text(2, 40)}")
        ],
    }
    remaining_rows = [
        *CLEAN_ROWS,
        *edge_cases,
        *(row for rows in dropped_by_stage.values() for row in rows),
    ]
    data_dir = folder(spark, tmp_path, remaining_rows)
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        for row in dropped_by_stage[name]:
            remaining_rows.remove(row)
        assert docs_df.schema == input_df.schema
        assert collect_tuples(docs_df, "doc_id", "text") == sort_rows(remaining_rows)
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert collect_tuples(chunks_df.filter("start = 0"), "doc_id") == sort_rows(
        row[:1] for row in remaining_rows
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path, [])).count() == 0
