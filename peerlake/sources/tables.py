"""A consistent snapshot of the programme's tables, read with their declared schemas."""

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from peerlake.schema import ALL_TABLES, INBOX_TABLES, RECORD_TABLES
from peerlake.sources.files import Location
from peerlake.sources.store import Files, Store


class Tables:
    """Tables accessed by name, as `tables.checks` or `tables["checks"]`. Files are opened lazily."""

    def __init__(self, spark: SparkSession, contents: Mapping[str, DataFrame | Files]):
        self.spark = spark
        self.contents = dict(contents)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            if table not in self.contents:
                raise KeyError(
                    f"no table {table!r} in the source, which has {list(self.contents)}"
                )
            source = self.contents[table]
            columns = ALL_TABLES[table].columns
            if isinstance(source, Files):
                self._opened[table] = source.read(self.spark).selectExpr(*columns)
            else:
                cast_exprs = [
                    f"CAST({name} AS {sql_type}) AS {name}"
                    for name, sql_type in columns.items()
                ]
                self._opened[table] = source.selectExpr(*cast_exprs)
        return self._opened[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table not in ALL_TABLES:
            raise AttributeError(table)
        return self[table]

    def fingerprint(self, *settings) -> str | None:
        """Hash the record tables' file signatures and `settings`; None if any table is a DataFrame."""
        sources = [
            self.contents[table] for table in RECORD_TABLES if table in self.contents
        ]
        if not all(isinstance(source, Files) for source in sources):
            return None
        paths = [path for files in sources for path in files.folders]
        signatures = [Location(self.spark, path).signature() for path in paths]
        return hashlib.sha256(repr((settings, signatures)).encode()).hexdigest()


Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a directory of `<table>.parquet` entries, or the latest version of a store.

    A `Tables` instance is returned unchanged, so every job can also run on DataFrames.
    """
    if isinstance(source, Tables):
        return source
    location = Location(spark, source)
    entries, root = location.names("*"), str(location)
    if not entries:
        raise FileNotFoundError(f"no tables in {root}")
    parquet_tables = {
        table: Files(spec.ddl, [f"{root}/{table}.parquet"])
        for table, spec in ALL_TABLES.items()
        if f"{table}.parquet" in entries
    }
    versioned_tables = Store(spark, root).files if "_versions" in entries else {}
    return Tables(spark, parquet_tables | versioned_tables)


def open_or_init_store(tables: Tables, target: str | None) -> Store:
    """Open a job's target store, initializing any missing record tables from `tables`.

    File-backed tables are referenced rather than copied, so their files must not be moved. A new
    store initialized from another also inherits its journals, which prevents reprocessing.
    """
    store = Store(tables.spark, target)
    required_tables = (
        RECORD_TABLES if store.version else tables.contents.keys() - INBOX_TABLES
    )
    missing_tables = {
        table: source
        for table, source in tables.contents.items()
        if table in required_tables and table not in store
    }
    if missing_tables:
        store.commit(replace=missing_tables)
    return store
