"""Summary of violations across all integrity rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.operators.frames import count_rows_per_frame, union_by_name
from peerlake.schema import RECORD_TABLES
from peerlake.sources.tables import Source, open_tables
from peerlake.validation import conduct, structure

# Each rule and the table it checks, or None if its output already has a `table_name` column.
RULES = (
    (structure.duplicate_keys, None),
    (structure.duplicate_rows, None),
    (structure.missing_values, None),
    (structure.orphan_rows, None),
    (structure.invalid_task_names, "tasks"),
    (structure.invalid_states, None),
    (conduct.ineligible_auto_tests, "auto_tests"),
    (conduct.ineligible_awards, "xp_awards"),
    (conduct.excessive_awards, "xp_awards"),
    (conduct.invalid_door_events, "door_events"),
)


def integrity_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the violation count per table and failed rule, along with the table's row count."""
    tables = open_tables(spark, source)
    violations_df = union_by_name(
        rule(spark, tables).select(
            F.lit(table).alias("table_name") if table else "table_name",
            F.lit(rule.__name__).alias("rule"),
        )
        for rule, table in RULES
    )
    record_tables = {table: tables[table] for table in RECORD_TABLES}
    row_counts_df = count_rows_per_frame(record_tables, "table_name", "table_rows")
    violation_counts_df = violations_df.groupBy("table_name", "rule").agg(
        F.count("*").alias("findings")
    )
    return violation_counts_df.join(row_counts_df, "table_name")
