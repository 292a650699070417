"""Export record tables as delimited files.

Each table is written to `<target>/<table>/`, where any tool can read it. A new export replaces the
previous one only once it is complete; nothing else in the target is modified.
"""

import math
from collections.abc import Iterable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.delimited import first_field, typed_value
from peerlake.operators.frames import create_local_df, union_by_name
from peerlake.schema import RECORD_TABLES
from peerlake.session import run_concurrently, session_settings, get_shuffle_partitions
from peerlake.sources.delimited import DelimitedTable
from peerlake.sources.files import Location, replacing_folder
from peerlake.sources.scratch import new_scratch_path
from peerlake.sources.tables import Source, Tables, open_tables

# Sidecar file that stores a table's delimiter. Readers skip it because of the leading underscore.
_DELIMITER_FILE = "_delimiter"

# A distinct-count task holds all its values in memory, at about 20 times their shuffled size.
# Limit both the input text per partition and the size to which small partitions are coalesced.
TEXT_BYTES_PER_PARTITION = 32 * 2**20
MERGED_PARTITION_BYTES = 4 * 2**20


def export_csv(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table: str = "door_events",
    delimiter: str = ",",
) -> DataFrame:
    """Export one table, and return each written record's key and `record_text`."""
    spec = RECORD_TABLES[table]
    tables = open_tables(spark, source)
    written = export_tables(tables, [table], target, delimiter)[table]
    string_cols = [
        name for name, sql_type in spec.columns.items() if sql_type == "string"
    ]
    has_newlines = any(
        tables[table].where(F.col(name).contains("\n")).head() for name in string_cols
    )
    key = typed_value(F.col("field"), spec, spec.key)
    return (
        written.read_texts(spark, has_newlines)
        .withColumn("field", first_field(F.col("line_text"), delimiter))
        .select(key.alias(spec.key), F.col("line_text").alias("record_text"))
    )


def export_dataset(
    spark: SparkSession, source: Source, target: str | None = None, delimiter: str = ","
) -> DataFrame:
    """Export all ten tables, then read them back and profile each column to show any data loss."""
    written = export_tables(
        open_tables(spark, source), RECORD_TABLES, target, delimiter
    )
    profile = union_by_name(
        _profile_columns(table, files.read(spark)) for table, files in written.items()
    )
    with session_settings(spark, _get_partition_settings(spark, written.values())):
        return create_local_df(
            spark, [row.asDict() for row in profile.collect()], profile.schema
        )


def export_tables(
    tables: Tables, table_names: Iterable[str], target: str | None, delimiter: str = ","
) -> dict[str, DelimitedTable]:
    """Export tables without validation, replacing previous exports once all writes complete."""
    spark = tables.spark
    target = str(Location(spark, target or new_scratch_path(spark, "export")))

    def write_table(table: str, staging_dir: str) -> None:
        DelimitedTable(table, staging_dir, delimiter).write(tables[table])
        Location(spark, f"{staging_dir}/{_DELIMITER_FILE}").create_text(delimiter)

    with ExitStack() as stack:
        staging_dirs = {
            name: stack.enter_context(replacing_folder(spark, target, name))
            for name in table_names
        }
        run_concurrently(
            spark, [partial(write_table, *args) for args in staging_dirs.items()]
        )
    return {
        table: DelimitedTable(table, f"{target}/{table}", delimiter)
        for table in staging_dirs
    }


def list_exports(spark: SparkSession, folder: str) -> dict[str, DelimitedTable]:
    """Return the exported tables in `folder`, keyed by table name."""
    sidecars = {
        name: Location(spark, f"{folder}/{name}/{_DELIMITER_FILE}")
        for name in RECORD_TABLES
    }
    return {
        table: DelimitedTable(table, f"{folder}/{table}", sidecar.read_text())
        for table, sidecar in sidecars.items()
        if sidecar.exists()
    }


def _get_partition_settings(
    spark: SparkSession, written: Iterable[DelimitedTable]
) -> dict[str, str]:
    """Return Spark settings that profile larger exports with more partitions, not larger ones."""
    min_partitions = (
        max(Location(spark, files.path).size() for files in written)
        / TEXT_BYTES_PER_PARTITION
    )
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    advisory_bytes = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(
        spark.conf.get(advisory_key)
    )
    return {
        "spark.sql.shuffle.partitions": str(
            max(get_shuffle_partitions(spark), math.ceil(min_partitions))
        ),
        advisory_key: str(min(advisory_bytes, MERGED_PARTITION_BYTES)),
    }


def _profile_columns(table: str, rows: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts for every column in a single table scan."""
    counts = _value_counts(rows).withColumn(
        "missing", F.expr("number IS NULL AND text IS NULL")
    )
    metrics = ", ".join(
        f"'{name}', zeroifnull(sum(if(place = {index}, count, 0))),"
        f" zeroifnull(sum(if(place = {index} AND missing, count, 0))),"
        f" count_if(place = {index} AND NOT missing)"
        for index, name in enumerate(rows.columns)
    )
    output_cols = "column_name, row_count, null_values, distinct_values"
    profile = counts.selectExpr(
        f"stack({len(rows.columns)}, {metrics}) AS ({output_cols})"
    )
    return profile.select(F.lit(table).alias("table_name"), "*")


def _value_counts(rows: DataFrame) -> DataFrame:
    """Unpivot the columns and count each value (`number` or `text`) per column index (`place`).

    A `count(DISTINCT)` per column would store each value with a field and counter for every column.
    """
    templates_by_type = {
        "string": "bigint(NULL), {}",
        "date": "bigint(unix_date({})), string(NULL)",
        "int": "bigint({}), string(NULL)",
        "bigint": "{}, string(NULL)",
    }
    stack_args = ", ".join(
        f"{index}, {templates_by_type[sql_type].format(name)}"
        for index, (name, sql_type) in enumerate(rows.dtypes)
    )
    unpivoted_df = rows.selectExpr(
        f"stack({len(rows.columns)}, {stack_args}) AS (place, number, text)"
    )
    return unpivoted_df.groupBy("place", "number", "text").count()
