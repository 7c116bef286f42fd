"""Test that job results are unaffected by repeated shuffle output loss, as on executor failure."""

import random
import threading
from contextlib import contextmanager

import pytest

from rentmill.jobs import JOBS, load_reference_sql
from tests.support.naive_jobs import EXPECTED
from tests.support.tables import assert_same_rows, collect_rows


@contextmanager
def losing_shuffle_output(spark):
    spark_env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    stop_event = threading.Event()
    rng = random.Random(8)

    def drop_map_outputs() -> None:
        while not stop_event.wait(rng.uniform(0.2, 1.5)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_map_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name", ["publish_pages", "incremental_ingest", "building_name_matches"]
)
def test_stage_retries_do_not_change_results(spark, awkward_data, tiny_limits, name):
    reference_job = EXPECTED.get(
        name, lambda data: data.sql(load_reference_sql()[name])
    )
    with losing_shuffle_output(spark):
        rows = collect_rows(JOBS[name](spark, awkward_data.path))
    assert_same_rows(rows, reference_job(awkward_data))
