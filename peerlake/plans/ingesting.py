"""Ingest delimited files into the record tables, enforcing all integrity constraints.

Only files with no bad records are ingested. Each table is deduplicated by key, keeping the first
record by file name and line number. The store also records each file's import status and the bad,
duplicate and rejected records. The jobs return record counts per table and outcome.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.maintenance.apply import deleted_before
from peerlake.maintenance.ledger import ledger_after_import
from peerlake.operators.frames import all_not_null, union_by_name
from peerlake.operators.joins import prefilter_by_keys, sparse_lookup
from peerlake.plans.exporting import list_exports, export_tables
from peerlake.plans.importing import LINE_KEY, Delivery, get_typed_records
from peerlake.plans.loading import Load, load_tables, refuse_any
from peerlake.schema import FOLLOWUP_LINES, RECORD_TABLES, TABLES_WITH_IDS
from peerlake.session import run_concurrently
from peerlake.sources.delimited import DelimitedTable, read_import_lines
from peerlake.sources.files import Location
from peerlake.sources.scratch import materialize, scratch_scope
from peerlake.sources.store import Files, Store
from peerlake.sources.tables import Source, Tables, open_or_init_store, open_tables

FILE_LOG = "ingested_files"
REPEATED_RECORDS = "repeated_records"


def bootstrap_from_files(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    export_folder: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Initialize the ten tables from delimited files alone, then export them.

    The source contains an `import_lines` inbox, an export, or files named `<table>*.csv` that use
    `delimiter`. Existing tables in the target are replaced.
    """
    store = Store(spark, target)
    with scratch_scope(spark):
        delivery = Delivery(_read_input_lines(spark, source, delimiter))
        result = _ingest(delivery, store)
        store.commit(replace=result.tables() | delivery.verdicts(FILE_LOG))
    export_tables(Tables(spark, store.files), RECORD_TABLES, export_folder)
    return result.counts(spark)


def merge_imports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    strict: bool = False,
    open_ledger: bool = False,
    inbox: str = "import_lines",
) -> DataFrame:
    """Append the valid records from the files in `inbox` to the stored tables.

    New rows are validated against stored rows, so an existing key counts as a duplicate. They have
    the same side effects as live changes: a review Start credits its reviewer one point in the
    pair's stored ledger rows, and an award requires a task with a maximum. With `open_ledger`, each
    new peer also gets a zero-point row to and from every other peer, adding twice the roster size
    in rows. With `strict`, any bad, duplicate or rejected record raises RejectedRows and nothing is
    appended. Files already ingested into the target are skipped.
    """
    tables = open_tables(spark, source)
    with scratch_scope(spark):
        return _merge(
            tables[inbox], open_or_init_store(tables, target), strict, open_ledger
        )


def merge_followup_files(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Run `merge_imports` on the school's follow-up files in `followup_lines`."""
    return merge_imports(spark, source, target, strict, inbox=FOLLOWUP_LINES.name)


def merge_file(
    spark: SparkSession,
    path: str,
    table: str,
    target: str,
    delimiter: str = ",",
    strict: bool = True,
    open_ledger: bool = False,
) -> DataFrame:
    """Append a file, folder or glob to one table of a store, all-or-nothing by default.

    The new rows have the same side effects as in `merge_imports`.
    """
    with scratch_scope(spark):
        lines = read_import_lines(spark, path, table, delimiter)
        return _merge(lines, Store(spark, target), strict, open_ledger)


@dataclass(frozen=True)
class _IngestResult:
    """Ingestion output for the imported files, written but not yet committed."""

    load: Load
    repeated: Files

    def tables(self) -> dict[str, Files]:
        return self.load.tables() | {REPEATED_RECORDS: self.repeated}

    def counts(self, spark: SparkSession) -> DataFrame:
        duplicates = self.repeated.read(spark).groupBy("table_name")
        return (
            self.load.counts(spark)
            .join(
                duplicates.agg(F.count("*").alias("repeated_keys")),
                "table_name",
                "left",
            )
            .fillna(0)
            .withColumn(
                "rows_parsed", F.expr("repeated_keys + rows_rejected + rows_loaded")
            )
            .select(
                "table_name",
                "rows_parsed",
                "repeated_keys",
                "rows_rejected",
                "rows_loaded",
            )
        )


def _merge(
    lines: DataFrame, store: Store, strict: bool, open_ledger: bool
) -> DataFrame:
    delivery = Delivery.of_new_files(lines, store, FILE_LOG)
    stored = Tables(store.spark, store.files)
    result = _ingest(delivery, store, stored, strict)
    changes = delivery.changes(store, FILE_LOG)
    changes["append"] |= result.tables()
    loaded = result.load.loaded
    if loaded["reviews"].paths or (open_ledger and loaded["peers"].paths):
        imported = Tables(store.spark, loaded)
        ledger_upsert = ledger_after_import(
            stored, imported, open_ledger, deleted_before(store)
        )
        changes["upsert"]["points_ledger"] = ledger_upsert
    store.commit(**changes)
    return result.counts(store.spark)


def _ingest(
    delivery: Delivery, store: Store, stored: Tables | None = None, strict: bool = False
) -> _IngestResult:
    records = materialize(
        _mark_new_keys(delivery.imported_records(), stored), "fit_for"
    )
    duplicates_df = records.where("NOT is_new").selectExpr(
        "fit_for AS table_name", *LINE_KEY, "fields"
    )
    if strict:
        refuse_any(delivery.bad_records(), "a record is malformed")
        refuse_any(duplicates_df, "a key is taken")
    new_df = records.where("is_new")
    raw_tables = {
        table: get_typed_records(new_df, spec) for table, spec in RECORD_TABLES.items()
    }
    load = load_tables(Tables(store.spark, raw_tables), store, strict, stored=stored)
    return _IngestResult(load, store.write(REPEATED_RECORDS, duplicates_df))


def _mark_new_keys(records: DataFrame, stored: Tables | None) -> DataFrame:
    """Add `is_new`, which marks the first record of each key that is not already stored.

    Ids are normalized, so "007" is a duplicate of "7". Only keys are shuffled, to find the few
    that are already stored or occur more than once.
    """
    raw_key = F.col("fields")[0]
    join_keys = ["fit_for", "key"]
    has_id = F.col("fit_for").isin(*TABLES_WITH_IDS)
    normalized_key = F.when(has_id, raw_key.cast("bigint").cast("string")).otherwise(
        raw_key
    )
    keyed_df = records.withColumn("key", normalized_key)
    keys_df = keyed_df.select(*join_keys, *LINE_KEY)
    if stored is not None:
        existing_keys = union_by_name(
            stored[table].selectExpr(
                f"'{table}' AS fit_for", f"string({spec.key}) AS key"
            )
            for table, spec in RECORD_TABLES.items()
        )
        # Stored keys have a null file name and line number, so they sort before incoming records.
        keys_df = union_by_name(
            [keys_df, prefilter_by_keys(existing_keys, keys_df, join_keys)]
        )
    duplicate_keys = materialize(
        keys_df.groupBy(*join_keys)
        .agg(
            F.min(F.struct(*LINE_KEY)).alias("first"),
            F.expr("count(*) > 1 AND count(line_no) > 0 AS contested"),
        )
        .where("contested")
        .drop("contested")
    )
    is_first = F.col("first").isNull() | (F.col("first") == F.struct(*LINE_KEY))
    is_new = (all_not_null(*LINE_KEY) & is_first).alias("is_new")
    return sparse_lookup(keyed_df, duplicate_keys, join_keys).select(
        *records.columns, is_new
    )


def _read_input_lines(spark: SparkSession, source: Source, delimiter: str) -> DataFrame:
    tables = open_tables(spark, source)
    if "import_lines" in tables.contents or tables is source:
        return tables.import_lines
    input_tables = list_exports(spark, source).values() or [
        DelimitedTable(table, f"{source}/{table}*.csv", delimiter)
        for table in RECORD_TABLES
        if Location(spark, source).names(f"{table}*.csv")
    ]
    if not input_tables:
        raise FileNotFoundError(f"no import_lines, export or <table>*.csv in {source}")
    readers = [
        partial(read_import_lines, spark, t.path, t.table, t.delimiter)
        for t in input_tables
    ]
    return union_by_name(run_concurrently(spark, readers))
