"""Helpers for reading, writing and comparing small tables without Spark."""

from __future__ import annotations

import datetime
import gzip
import json
import math
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from rentmill.schemas import INPUT_SCHEMAS


class DataFolder:
    """A directory of Parquet tables. Rows are dicts with naive UTC timestamps."""

    def __init__(self, path):
        self.path = str(path)

    @classmethod
    def create(cls, path: Path, **tables: list[dict]) -> DataFolder:
        for name, rows in tables.items():
            write_rows(path / f"{name}.parquet", name, rows)
        return cls(path)

    @cache
    def __getitem__(self, name: str) -> list[dict]:
        return normalise_value(pq.read_table(f"{self.path}/{name}.parquet").to_pylist())

    def sql(self, statement: str) -> list[dict]:
        with duckdb.connect() as connection:
            for path in Path(self.path).glob("*.parquet"):
                connection.read_parquet(str(path)).create_view(path.stem)
            result = connection.sql(statement)
            return normalise_value(
                [dict(zip(result.columns, row)) for row in result.fetchall()]
            )


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name])), path
    )


def normalise_value(value):
    if isinstance(value, dict):
        return {key: normalise_value(item) for key, item in value.items()}
    if isinstance(value, list):
        return [normalise_value(item) for item in value]
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def collect_rows(df: DataFrame) -> list[dict]:
    return normalise_value(df.toArrow().to_pylist())


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that columns match in order and rows match in any order, with a float tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    if actual and expected:
        assert list(actual[0]) == list(
            expected[0]
        ), f"{list(actual[0])} != {list(expected[0])}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        mismatches = {
            key: (row[key], expected_row[key])
            for key in row
            if not _is_close(row[key], expected_row[key])
        }
        assert (
            not mismatches
        ), f"(got, wanted) {mismatches} in {row}; {len(actual)}/{len(expected)} rows"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def read_data_files(root) -> dict[str, bytes]:
    """Return the contents of a table's non-hidden files, keyed by relative path."""
    relative_paths = (
        path.relative_to(root) for path in Path(root).rglob("*") if path.is_file()
    )
    data_paths = (
        path
        for path in relative_paths
        if not any(part[0] in "._" for part in path.parts)
    )
    return {str(path): (root / path).read_bytes() for path in data_paths}


def parse_json_lines(content: bytes) -> list[dict]:
    return [
        json.loads(line)
        for line in gzip.decompress(content).decode().split("\n")
        if line
    ]


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def _sort_key(row: dict) -> list[str]:
    return [repr(value) for value in row.values() if not isinstance(value, float)]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
