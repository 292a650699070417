"""A versioned store of Parquet tables with atomic multi-table commits.

Data is only written to new subdirectories. Each version is a small manifest that lists the
directories of each table, and it is written last. A job that fails midway therefore leaves the
previous version current, and readers of older versions are unaffected.

    <folder>/<table>/v<version>-<token>/part-*.parquet
    <folder>/_versions/<version>.json
"""

import dataclasses
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peerlake.operators.frames import create_local_df, union_by_name
from peerlake.operators.joins import prefilter_by_keys, sparse_lookup
from peerlake.session import run_concurrently
from peerlake.sources.files import Location
from peerlake.sources.scratch import COMPRESSION, new_scratch_path

# A table is compacted, with its upserts applied, once this many upserts are pending.
MAX_UPSERT_PARTS = 16
# Once appends grow a table to this many directories, the smaller half of them are compacted.
MAX_APPEND_PARTS = 64

# A job's changes to a store, as keyword arguments for `Store.commit`.
Changes = dict[str, dict]

# A data file's parent directory and file name, which stay the same when a store is moved.
_FILE_PATH_EXPR = "substring_index(_metadata.file_path, '/', -2)"


@dataclass(frozen=True)
class Files:
    """A table's data directories. Rows in `updates` supersede older rows with the same `key`.

    Files listed in `dropped` were rewritten by a delete and are excluded from reads.
    In a `partitioned` table, some directories have a subdirectory per partition value.
    """

    schema: str
    paths: Sequence[str]
    key: Sequence[str] = ()
    updates: Sequence[str] = ()
    dropped: Sequence[str] = ()
    partitioned: bool = False

    @property
    def folders(self) -> list[str]:
        return [*self.paths, *self.updates]

    def scan(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read the given directories, adding each row's source file as `_file`."""

        def read_parquet(*directories: str) -> DataFrame:
            df = spark.read.schema(self.schema).parquet(*directories)
            columns = (
                StructType.fromDDL(self.schema).names if self.partitioned else ["*"]
            )
            return df.selectExpr(*columns, f"{_FILE_PATH_EXPR} AS _file")

        # Spark's partition discovery supports only one root directory at a time.
        df = (
            union_by_name(map(read_parquet, paths))
            if self.partitioned
            else read_parquet(*paths)
        )
        return df.where(~F.col("_file").isin(*self.dropped)) if self.dropped else df

    def read(self, spark: SparkSession, matching: DataFrame | None = None) -> DataFrame:
        """Read the table with upserts applied, optionally semi-joined to `matching`."""

        def read_paths(*paths: str) -> DataFrame:
            if not paths:
                return create_local_df(spark, [], self.schema)
            if self.dropped or self.partitioned:
                df = self.scan(spark, paths).drop("_file")
            else:
                df = spark.read.schema(self.schema).parquet(*paths)
            if matching is None:
                return df
            return df.join(matching, matching.columns, "left_semi").select(*df.columns)

        base_df = read_paths(*self.paths)
        if not self.updates:
            return base_df
        update_dfs = [
            read_paths(path).withColumn("_age", F.lit(-i))
            for i, path in enumerate(self.updates)
        ]
        latest_values = [
            F.min_by(c, "_age").alias(c) for c in base_df.columns if c not in self.key
        ]
        updated_df = union_by_name(update_dfs).groupBy(*self.key).agg(*latest_values)
        unchanged_df = base_df.join(
            union_by_name(update_dfs), list(self.key), "left_anti"
        )
        return unchanged_df.unionByName(updated_df).select(*base_df.columns)


@dataclass(frozen=True)
class Upsert:
    """Rows, unique by `key`, that are inserted into a table or replace rows with the same key.

    They may add new columns, which are null in the table's other rows.
    """

    rows: DataFrame
    key: Sequence[str]


class Store:
    """Reads the latest version of a directory of tables and commits new versions.

    A store supports one writer at a time. If another writer has committed in the meantime, `commit`
    raises FileExistsError and changes nothing. If `folder` is omitted, a new directory in the
    cluster's shared storage is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(Location(spark, folder or new_scratch_path(spark, "output")))
        self.files: dict[str, Files] = {}
        self.notes: dict = {}
        manifests = Location(spark, f"{self.folder}/_versions").names("*.json")
        self.version = int(manifests[-1].removesuffix(".json")) if manifests else 0
        if self.version:
            self._load_manifest()

    def __contains__(self, table: str) -> bool:
        return table in self.files

    def read(self, table: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtered to the keys in `matching`."""
        return self.files[table].read(self.spark, matching)

    def get(
        self, table: str, schema: str, matching: DataFrame | None = None
    ) -> DataFrame:
        """Like `read`, but return an empty DataFrame with `schema` if the table does not exist."""
        if table in self:
            return self.read(table, matching)
        return Files(schema, []).read(self.spark)

    def new_path(self, table: str) -> str:
        """Return a unique data directory path for the table's next version."""
        return f"{self.folder}/{table}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def write(self, table: str, rows: DataFrame) -> Files:
        """Stage rows as files that are not visible to readers until passed to `commit`."""
        path = self.new_path(table)
        rows.write.parquet(path, compression=COMPRESSION)
        return Files(_schema_ddl(rows), [path])

    def write_split(
        self,
        table: str,
        rows: DataFrame,
        condition: Column,
        partition_by: Sequence[str] = (),
    ) -> tuple[Files, Files]:
        """Stage rows in one pass, split by `condition` into (accepted, rejected) files."""
        path = self.new_path(table)
        split_label = F.when(condition, "accepted").otherwise("rejected")
        rows = rows.hint("rebalance", *partition_by) if partition_by else rows
        rows.withColumn("rows", split_label).write.parquet(
            path, partitionBy=["rows", *partition_by], compression=COMPRESSION
        )
        written_partitions = Location(self.spark, path).names("rows=*")
        empty = Files(_schema_ddl(rows), [], partitioned=bool(partition_by))
        return tuple(
            (
                dataclasses.replace(empty, paths=[f"{path}/{partition}"])
                if partition in written_partitions
                else empty
            )
            for partition in ("rows=accepted", "rows=rejected")
        )

    def commit(
        self,
        replace: Mapping[str, DataFrame | Files] | None = None,
        append: Mapping[str, DataFrame | Files] | None = None,
        upsert: Mapping[str, Upsert] | None = None,
        delete: Mapping[str, DataFrame] | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Commit all changes atomically as one new version. Other tables and notes carry over.

        `delete` matches rows on the columns of the given DataFrame. Multiple changes to one table
        are applied in this order: replace, delete, append, upsert.
        """
        operations = (
            (self._replaced, replace or {}),
            (self._without, delete or {}),
            (self._appended, append or {}),
            (self._upserted, upsert or {}),
        )

        def apply_changes(table: str) -> Files:
            files = self.files.get(table)
            for operation, changes in operations:
                if table in changes:
                    files = operation(table, files, changes[table])
            return files

        tables = list(
            dict.fromkeys(table for _, changes in operations for table in changes)
        )
        updated_files = run_concurrently(
            self.spark, [partial(apply_changes, table) for table in tables]
        )
        self._save_manifest(
            self.files | dict(zip(tables, updated_files)),
            self.notes | dict(notes or {}),
        )

    def _replaced(
        self, table: str, existing: Files | None, data: DataFrame | Files
    ) -> Files:
        return data if isinstance(data, Files) else self.write(table, data)

    def _without(self, table: str, existing: Files, keys_df: DataFrame) -> Files:
        """Delete matching rows, rewriting only the affected files and any pending upserts.

        An upsert may have changed any non-key column. Deleting by such a column requires applying
        all upserts first, which rewrites the whole table.
        """
        key_count = keys_df.count()

        def write_remaining(rows: DataFrame) -> Files:
            remaining_df = sparse_lookup(
                rows, keys_df, keys_df.columns, "left_anti", key_count
            )
            return self.write(table, remaining_df.select(rows.columns))

        if existing.updates:
            if not set(keys_df.columns) <= set(existing.key):
                return write_remaining(existing.read(self.spark))
            pending_df = dataclasses.replace(existing, paths=[]).read(self.spark)
            existing = dataclasses.replace(
                existing, updates=write_remaining(pending_df).paths
            )
        if not existing.paths:
            return existing
        df = existing.scan(self.spark, existing.paths)
        matched_df = prefilter_by_keys(df, keys_df, keys_df.columns, key_count).join(
            keys_df, keys_df.columns, "left_semi"
        )
        affected_files = [
            name for (name,) in matched_df.select("_file").distinct().collect()
        ]
        if not affected_files:
            return existing
        rewritten = write_remaining(
            df.where(F.col("_file").isin(affected_files)).drop("_file")
        )
        paths = [*existing.paths, *rewritten.paths]
        return dataclasses.replace(
            existing, paths=paths, dropped=[*existing.dropped, *affected_files]
        )

    def _appended(
        self, table: str, existing: Files | None, data: DataFrame | Files
    ) -> Files:
        staged = self._replaced(table, existing, data)
        if existing is None:
            return staged
        paths = list(existing.paths)
        if len(paths) >= MAX_APPEND_PARTS:
            paths.sort(key=lambda path: Location(self.spark, path).size())
            to_compact = slice(len(paths) // 2)
            paths[to_compact] = self.write(
                table, existing.scan(self.spark, paths[to_compact]).drop("_file")
            ).paths
        return dataclasses.replace(existing, paths=[*paths, *staged.paths])

    def _upserted(self, table: str, existing: Files | None, upsert: Upsert) -> Files:
        staged = self.write(table, upsert.rows)
        if existing is None:
            return staged
        updates = [*existing.updates, *staged.paths]
        files = dataclasses.replace(
            existing, schema=staged.schema, key=list(upsert.key), updates=updates
        )
        if len(files.updates) >= MAX_UPSERT_PARTS:
            return self.write(table, files.read(self.spark))
        return files

    def _manifest(self, version: int) -> Location:
        return Location(self.spark, f"{self.folder}/_versions/{version:010d}.json")

    def _load_manifest(self) -> None:
        manifest = json.loads(self._manifest(self.version).read_text())
        self.notes = manifest["notes"]
        for table, entry in manifest["tables"].items():
            for field in ("paths", "updates"):
                entry[field] = [
                    p if ":" in p else f"{self.folder}/{p}" for p in entry[field]
                ]
            self.files[table] = Files(**entry)

    def _save_manifest(self, files: dict[str, Files], notes: dict) -> None:
        """Write the next manifest. Internal paths are relative so the store can be moved or copied."""
        tables = {table: asdict(entry) for table, entry in files.items()}
        for entry in tables.values():
            for field in ("paths", "updates"):
                entry[field] = [
                    path.removeprefix(f"{self.folder}/") for path in entry[field]
                ]
        manifest = json.dumps({"tables": tables, "notes": notes}, indent=1)
        self._manifest(self.version + 1).create_text(manifest)
        self.files, self.notes, self.version = files, notes, self.version + 1


def publish_table(rows: DataFrame, target: str | None, table: str) -> DataFrame:
    """Overwrite a table with `rows` and return the committed table, read back from the store."""
    store = Store(rows.sparkSession, target)
    store.commit(replace={table: rows})
    return store.read(table)


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in rows.dtypes)
