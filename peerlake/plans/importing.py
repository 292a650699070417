"""Import delimited files from disk or from the `import_lines` inbox."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.delimited import fits_table, split_record, typed_fields
from peerlake.operators.frames import union_by_name
from peerlake.operators.joins import lookup, with_match_flag, anti_join_large
from peerlake.schema import DOOR_EVENTS, IMPORT_LINES, RECORD_TABLES, TableSpec
from peerlake.sources.delimited import read_import_lines
from peerlake.sources.scratch import materialize, scratch_scope
from peerlake.sources.store import Changes, Store, Upsert
from peerlake.sources.tables import Source, open_or_init_store, open_tables

# Identifies and orders records across all input files.
LINE_KEY = ["file_name", "line_no"]

FILE_LOG = "staged_files"
BAD_RECORDS = "bad_records"
REFUSED_LINES = "refused_lines"
MERGED_DOOR_LINES = "merged_door_lines"
REJECTED_DOOR_LINES = "rejected_door_lines"


def import_csv(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Import each file in the `import_lines` inbox atomically and return one row per file."""
    return stage_files(open_tables(spark, source).import_lines, Store(spark, target))


def import_file(
    spark: SparkSession,
    path: str,
    table: str,
    target: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Import a file, folder or glob for one table and return one row per file."""
    with scratch_scope(spark):
        return stage_files(
            read_import_lines(spark, path, table, delimiter), Store(spark, target)
        )


def stage_files(lines: DataFrame, store: Store) -> DataFrame:
    """Append the typed records of valid files to `staged_<table>`, and quarantine bad records.

    Previously imported files are skipped; previously rejected files are retried. Returns the
    import status of every file submitted to the store so far.
    """
    with scratch_scope(store.spark):
        delivery = Delivery.of_new_files(lines, store, FILE_LOG)
        records = delivery.imported_records()
        staged_tables = {
            f"staged_{table}": get_typed_records(records, spec)
            for table, spec in RECORD_TABLES.items()
        }
        changes = delivery.changes(store, FILE_LOG)
        changes["append"] |= staged_tables
        store.commit(**changes)
    return store.read(FILE_LOG)


def import_door_files(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge new events from incoming door files into the door log and return one row per record.

    Each record is classified as "malformed", "duplicate_key" (its id is already stored or appears
    in an earlier record) or "new". Previously processed records keep their outcome.
    """
    source_tables = open_tables(spark, source)
    store = open_or_init_store(source_tables, target)
    log_tables = (MERGED_DOOR_LINES, REJECTED_DOOR_LINES)
    lines = source_tables.import_lines
    if MERGED_DOOR_LINES in store:
        lines = lines.join(
            union_by_name(store.read(table) for table in log_tables),
            LINE_KEY,
            "left_anti",
        )
    with scratch_scope(spark):
        records = materialize(parse_table_lines(lines, DOOR_EVENTS))
        deduped_df = get_first_occurrences(records.where("well_formed"), ["id"])
        new_df = anti_join_large(deduped_df, store.read("door_events"), ["id"]).select(
            *LINE_KEY
        )
        classified_df = with_match_flag(records, new_df, "is_new").selectExpr(
            *LINE_KEY,
            "if(is_new, 'new', if(well_formed, 'duplicate_key', 'malformed')) AS outcome",
            *DOOR_EVENTS.columns,
            "if(is_new, NULL, line_text) AS line_text",
        )
        merged, rejected = store.write_split(
            "door_events", classified_df, F.col("outcome") == "new"
        )
    store.commit(
        append={"door_events": merged, **dict(zip(log_tables, (merged, rejected)))}
    )
    return union_by_name(store.read(table) for table in log_tables).drop("line_text")


class Delivery:
    """A batch of input lines, parsed once. A file is imported only if it has no bad records.

    Attributes:
        files: One row per `file_name`, with `records`, `bad_records`, `first_bad_line` and
            `imported`.
    """

    def __init__(self, lines: DataFrame):
        fields = F.col("fields")
        target = F.col("target_table")
        is_record = F.col("line_no") > 1
        self._delivered = lines
        self._parsed = materialize(
            lines.withColumn("fields", split_record(F.col("line_text"), F.col("delim")))
            .withColumn("bad", is_record & ~fits_table(fields, target))
            .withColumn("line_text", F.expr("if(bad, line_text, NULL)"))
            .withColumn("fit_for", F.when(is_record & ~F.col("bad"), target)),
            partition_by="fit_for",
        )
        self.files = materialize(
            self._parsed.groupBy("file_name").agg(
                F.count_if(is_record).alias("records"),
                F.count_if("bad").alias("bad_records"),
                F.expr("min(line_no) FILTER (WHERE bad) AS first_bad_line"),
                (~F.bool_or("bad")).alias("imported"),
            )
        )

    @classmethod
    def of_new_files(cls, lines: DataFrame, store: Store, log_table: str) -> "Delivery":
        """Create a delivery that excludes the files marked as imported in `log_table`."""
        if log_table in store:
            imported_files = store.read(log_table).where("imported").select("file_name")
            lines = lookup(lines, imported_files, "file_name", "left_anti")
        return cls(lines)

    def verdicts(self, log_table: str) -> dict[str, DataFrame]:
        """Return file statuses for `log_table`, plus bad records and rejected files to quarantine.

        `refused_lines` has the same schema as `import_lines`, so it can be fixed and resubmitted.
        """
        rejected_df = lookup(
            self._delivered, self._refused_files(), "file_name", "left_semi"
        )
        return {
            log_table: self.files,
            BAD_RECORDS: self.bad_records(),
            REFUSED_LINES: rejected_df,
        }

    def changes(self, store: Store, log_table: str) -> Changes:
        """Build the log and quarantine changes, replacing earlier entries for reprocessed files."""
        quarantine_tables = self.verdicts(log_table)
        upsert = {log_table: Upsert(quarantine_tables.pop(log_table), ["file_name"])}
        processed_files = self.files.select("file_name")
        previous_bad_records = store.get(
            BAD_RECORDS, IMPORT_LINES.ddl, matching=processed_files
        )
        if BAD_RECORDS not in store or previous_bad_records.isEmpty():
            return {"upsert": upsert, "append": quarantine_tables}
        replacements = {
            table: union_by_name(
                [
                    lookup(
                        store.read(table), processed_files, "file_name", "left_anti"
                    ),
                    rows,
                ]
            )
            for table, rows in quarantine_tables.items()
        }
        return {"upsert": upsert, "append": {}, "replace": replacements}

    def bad_records(self) -> DataFrame:
        return self._parsed.where("fit_for IS NULL AND bad").select(
            *IMPORT_LINES.columns
        )

    def imported_records(self) -> DataFrame:
        """Return the `fields` and target table (`fit_for`) of each record in the imported files."""
        records = self._parsed.where("fit_for IS NOT NULL").select(
            *LINE_KEY, "fit_for", "fields"
        )
        return lookup(records, self._refused_files(), "file_name", "left_anti")

    def _refused_files(self) -> DataFrame:
        return self.files.where("NOT imported").select("file_name")


def get_typed_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast one table's rows of `Delivery.imported_records` to its schema, keeping `LINE_KEY`."""
    table_records = records.where(F.col("fit_for") == spec.name)
    typed_df = table_records.withColumns(typed_fields(F.col("fields"), spec))
    return typed_df.select(*spec.columns, *LINE_KEY)


def parse_table_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse one table's lines into typed columns, which are all null unless `well_formed`."""
    fields = F.col("fields")
    values = typed_fields(fields, spec)
    well_formed = fits_table(fields, F.lit(spec.name))
    for column in spec.required:
        well_formed &= values[column].isNotNull()
    return (
        lines.where((F.col("target_table") == spec.name) & (F.col("line_no") > 1))
        .withColumn("fields", split_record(F.col("line_text"), F.col("delim")))
        .withColumn("well_formed", well_formed)
        .withColumns(
            {
                name: F.when(F.col("well_formed"), value)
                for name, value in values.items()
            }
        )
        .select(*LINE_KEY, "line_text", "well_formed", *spec.columns)
    )


def get_first_occurrences(records: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the `file_name` and `line_no` of each key's first record, ordered by those columns."""
    first_records = records.groupBy(*key_cols).agg(
        F.min(F.struct(*LINE_KEY)).alias("first")
    )
    return first_records.select(*key_cols, "first.*")
