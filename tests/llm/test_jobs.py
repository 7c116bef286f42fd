"""Tests for the job CLI and for recovery from repeated loss of shuffle output."""

from pathlib import Path

import pytest

from rentmill.llm import __main__ as command_line
from rentmill.llm.jobs import JOBS
from tests.llm.support import collect_tuples
from tests.test_resilience import losing_shuffle_output


def test_cli_writes_output_and_persists_store(spark, given, tmp_path, output):
    data = given("sf0.001")
    arguments = [
        "--input",
        data.path,
        "--output",
        output,
        "--store",
        f"{tmp_path}/index",
    ]
    command_line.run(
        spark, command_line.parse_arguments(["exact_duplicates", *arguments])
    )
    assert spark.read.parquet(output).count() == len(data["documents"])
    assert any(Path(tmp_path, "index").rglob("*.parquet"))
    with pytest.raises(SystemExit):
        command_line.parse_arguments(["language_id", *arguments])


@pytest.mark.parametrize(
    "name", ["token_blocks", "exact_duplicates", "jaccard_components"]
)
def test_stage_retries_do_not_change_results(spark, given, name):
    data = given("sf0.001")
    with losing_shuffle_output(spark):
        rows_with_retries = collect_tuples(JOBS[name](spark, data.path))
    assert rows_with_retries == collect_tuples(JOBS[name](spark, data.path))
