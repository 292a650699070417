"""Test helpers for writing small tables, comparing results and injecting failures."""

import io
import itertools
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from peerlake.schema import ALL_TABLES, RECORD_TABLES
from peerlake.sources.files import Location
from peerlake.sources.store import Store

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "array<string>": pa.list_(pa.string()),
}


class Stop(Exception):
    """Raised to simulate a job failure."""


class Dataset:
    """A directory of Parquet tables that tests can also read without Spark."""

    def __init__(self, folder: Path):
        self.path = str(folder)

    @classmethod
    def write(cls, folder: Path, tables: dict[str, list]) -> "Dataset":
        for table in ALL_TABLES:
            write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
        return cls(folder)

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{table}.parquet").to_pylist()

    def records(self) -> dict[str, list[dict]]:
        return {table: self.rows(table) for table in RECORD_TABLES}

    def sql(self, statement: str) -> pa.Table:
        return self._database.sql(statement).to_arrow_table()

    @cached_property
    def _database(self):
        connection = duckdb.connect()
        for table in ALL_TABLES:
            connection.read_parquet(f"{self.path}/{table}.parquet").create_view(table)
        return connection


def write_rows(path: Path, table: str, rows: list) -> None:
    columns = ALL_TABLES[table].columns
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def to_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, an Arrow table or a list of dicts or tuples to a list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row.values() if isinstance(row, dict) else row) for row in rows]


def assert_same_rows(actual, expected, label: str = "rows") -> None:
    """Assert that two results match, ignoring row order and rounding floats to eight decimals."""
    actual_counts, expected_counts = (
        Counter(
            tuple(
                round(value, 8) if isinstance(value, float) else value for value in row
            )
            for row in to_tuples(rows)
        )
        for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if extra or missing:
        raise AssertionError(
            f"{label}: {len(extra)} extra, such as {sorted(extra, key=repr)[:4]}; "
            f"{len(missing)} missing, such as {sorted(missing, key=repr)[:4]}"
        )


def assert_store_matches(spark, store_path: str, tables: dict[str, list[dict]]) -> None:
    store = Store(spark, store_path)
    for table, rows in tables.items():
        assert_same_rows(store.read(table), rows, table)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def assert_plan_scales(df: DataFrame) -> None:
    """Assert no Cartesian or nested loop joins, row-wise Python UDFs or unpartitioned windows."""
    unpartitioned_window = r"Window \[.*\n.*Sort .*\n.*Exchange SinglePartition"
    assert not re.findall(
        f"Cartesian|NestedLoop|BatchEvalPython|{unpartitioned_window}",
        get_query_plan(df),
    )


@contextmanager
def stopping_after_folders(monkeypatch, count: int):
    """Let `count` exports or reports finish staging, then raise `Stop` before the next does."""
    original_create = Location.create_text
    call_counter = itertools.count()

    def create_or_fail(location, text):
        if next(call_counter) >= count:
            raise Stop
        original_create(location, text)

    with monkeypatch.context() as patch:
        patch.setattr(Location, "create_text", create_or_fail)
        yield


@contextmanager
def stopping_at_version(monkeypatch, version: int, after_commit: bool = False):
    """Raise `Stop` when a job commits the given store version, after its data is written."""
    original_save = Store._save_manifest

    def save_or_fail(store, *args):
        should_fail = store.version + 1 >= version
        if after_commit or not should_fail:
            original_save(store, *args)
        if should_fail:
            raise Stop

    with monkeypatch.context() as patch:
        patch.setattr(Store, "_save_manifest", save_or_fail)
        yield
