"""Read and write tables as delimited text files."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.clock import format_time, parse_time
from peerlake.functions.delimited import (
    DELIMITERS,
    fits_table,
    quote_roles,
    split_record,
)
from peerlake.operators.frames import union_by_name
from peerlake.operators.joins import lookup
from peerlake.operators.ordered import OrderedGroups, running_max, total
from peerlake.schema import RECORD_TABLES
from peerlake.sources.scratch import materialize

# Cap the file size: a file with multiline records is not splittable and is read by a single task.
RECORDS_PER_FILE = 2_000_000

_RECORD_KEY = ["file_name", "first_line"]


@dataclass(frozen=True)
class DelimitedTable:
    """A record table stored as a folder of UTF-8 files, each with a header.

    Nulls are written as empty fields. Strings are quoted if and only if they are empty or contain
    the delimiter, a quote or a line break. Dates are YYYY-MM-DD and times are HH:MM:SS with
    optional fractional seconds.
    """

    table: str
    path: str
    delimiter: str

    def __post_init__(self):
        if self.delimiter not in DELIMITERS:
            raise ValueError(
                f"the delimiter must be one of {DELIMITERS}, not {self.delimiter!r}"
            )

    def write(self, rows: DataFrame) -> None:
        if "time_us" in rows.columns:
            rows = rows.withColumn("time_us", format_time(F.col("time_us")))
        # The writer quotes a first field that starts with the comment character, so set that to a
        # character that requires quoting anyway.
        options = {
            **self._dialect(),
            "comment": "\r",
            "maxRecordsPerFile": RECORDS_PER_FILE,
        }
        rows.write.options(**options).csv(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files using the table's declared schema."""
        schema = RECORD_TABLES[self.table].ddl.replace(
            "time_us bigint", "time_us string"
        )
        # Spark reads "" as null unless nullValue is a sentinel that never occurs in the data.
        reader = spark.read.options(
            **self._dialect(), nullValue=uuid.uuid4().hex, emptyValue=""
        )
        df = reader.csv(self.path, schema, multiLine=True, mode="FAILFAST")
        if "time_us" in df.columns:
            return df.withColumn("time_us", parse_time(F.col("time_us")))
        return df

    def read_texts(self, spark: SparkSession, line_breaks: bool) -> DataFrame:
        """Read raw records as `line_text`, without headers. Set `line_breaks` if any span lines."""
        if line_breaks:
            lines = read_import_lines(
                spark, self.path, self.table, self.delimiter, trusted=True
            )
        else:
            lines = spark.read.text(self.path, lineSep="\n").toDF("line_text")
        header = self.delimiter.join(RECORD_TABLES[self.table].columns)
        return lines.select("line_text").where(F.col("line_text") != header)

    def _dialect(self) -> dict:
        return {
            "sep": self.delimiter,
            "lineSep": "\n",
            "header": True,
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


def read_import_lines(
    spark: SparkSession,
    path: str | list[str],
    table: str,
    delimiter: str,
    trusted: bool = False,
) -> DataFrame:
    """Read records from files, folders or globs into the schema of the `import_lines` inbox.

    Large files are read in parallel, and the header is record number 1. Lines are merged into one
    record only if a quote at the start of a field is properly closed on a later line and, unless
    the files are `trusted`, the result matches the table's schema. Any other line is a separate
    record, so an unmatched quote corrupts only its own line.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        )
    )
    quote_flags = quote_roles(F.col("line_text"), delimiter)
    text = F.regexp_replace("line_text", r"\r\z", "")
    records = _add_line_numbers(lines, ["block", "position"])
    if not lines.where(quote_flags["opens"]).isEmpty():
        matches_schema = (
            F.lit(True) if trusted else fits_table(F.col("fields"), F.lit(table))
        )
        tagged = _with_first_line(materialize(records), quote_flags)
        multiline = _join_multiline_records(tagged).withColumn(
            "fields", split_record(text, F.lit(delimiter))
        )
        multiline = materialize(multiline.where(matches_schema).drop("fields"))
        unmerged = lookup(
            tagged, multiline.select(*_RECORD_KEY), _RECORD_KEY, "left_anti"
        )
        combined = union_by_name(
            [unmerged, multiline.withColumn("line_no", F.col("first_line"))]
        )
        records = _add_line_numbers(materialize(combined), ["line_no"])
    return records.select(
        "file_name",
        "line_no",
        F.lit(table).alias("target_table"),
        F.lit(delimiter).alias("delim"),
        text.alias("line_text"),
    )


def _add_line_numbers(lines: DataFrame, order_by: list[str]) -> DataFrame:
    indexed = OrderedGroups(lines, ["file_name"], order_by).before(
        lines, earlier=total(F.lit(1))
    )
    return indexed.selectExpr("file_name", "earlier + 1 AS line_no", "line_text")


def _with_first_line(lines: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """Tag every line of a multiline quoted span with `first_line`, the span's opening line number.

    After an opening line, the first line that is not a continuation must close the span. A line
    that could either open or close a span closes one if possible, so in a chain of such lines only
    every other adjacent pair forms a span.
    """
    by_file = OrderedGroups(lines, ["file_name"], ["line_no"])
    boundaries = by_file.with_slice(
        lines.where(~flags["continues"]).withColumns(flags).drop("line_text")
    )
    boundaries = by_file.before(
        boundaries,
        previous=running_max(F.struct("line_no", "opens")),
        turn=total(F.lit(1)),
    )
    closes_previous = F.expr("(previous.opens AND closes) IS TRUE")
    spans = materialize(
        by_file.before(
            boundaries, chain_start=running_max(F.when(~closes_previous, F.col("turn")))
        )
        .where(closes_previous & F.expr("(turn - chain_start) % 2 = 1"))
        .selectExpr(
            "file_name",
            "previous.line_no",
            "struct(previous.line_no, line_no AS end) AS span",
        )
    )
    lines_with_spans = lines.join(spans, ["file_name", "line_no"], "left")
    span = F.greatest("span", "earlier_span")
    return materialize(
        by_file.before(
            lines_with_spans, earlier_span=running_max(F.col("span"))
        ).select(
            *lines.columns,
            F.when(F.col("line_no") <= span.end, span.line_no).alias("first_line"),
        )
    )


def _join_multiline_records(tagged_lines: DataFrame) -> DataFrame:
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    records = tagged_lines.where("first_line IS NOT NULL").groupBy(*_RECORD_KEY)
    return records.agg(F.array_join(sorted_lines.line_text, "\n").alias("line_text"))
