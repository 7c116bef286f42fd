"""Test every job that has an exact reference result on the shared and edge-case datasets."""

import pytest

from rentmill.jobs import JOBS, load_reference_sql
from rentmill.schemas import INPUT_SCHEMAS
from tests.support.naive_jobs import EXPECTED
from tests.support.tables import DataFolder, assert_same_rows, collect_rows

STATEMENTS = load_reference_sql()


@pytest.fixture(scope="module")
def result_of(spark, side_by_side):
    def run_job(name: str, folder: DataFolder) -> list[dict]:
        return collect_rows(JOBS[name](spark, folder.path))

    return lambda request, folder: side_by_side(request, run_job, folder)


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    return DataFolder.create(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, [])
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_python_reference(request, result_of, data, name):
    assert_same_rows(result_of(request, data), EXPECTED[name](data))


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_reference(request, result_of, data, name):
    assert_same_rows(result_of(request, data), data.sql(STATEMENTS[name]))


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(request, result_of, empty_data, name):
    assert result_of(request, empty_data) == []


def test_reference_results_are_non_empty_on_edge_case_data(awkward_data):
    empty_jobs = [
        name
        for name, reference_job in EXPECTED.items()
        if not reference_job(awkward_data)
    ]
    empty_jobs += [
        name for name, query in STATEMENTS.items() if not awkward_data.sql(query)
    ]
    assert not empty_jobs
