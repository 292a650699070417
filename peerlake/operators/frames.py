"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that reads need no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def all_not_null(*columns: str) -> Column:
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in `columns`. Unlike `dropna`, this allows predicate pushdown."""
    return df.where(all_not_null(*columns))


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return df.agg(F.count("*")).scalar()


def count_rows_per_frame(
    dfs: Mapping[str, DataFrame], name_col: str, count_col: str
) -> DataFrame:
    """Return the name and row count of each DataFrame, including empty ones."""
    spark = next(iter(dfs.values())).sparkSession
    names_df = create_local_df(
        spark, [{name_col: name} for name in dfs], f"{name_col} string"
    )
    tagged_dfs = [df.select(F.lit(name).alias(name_col)) for name, df in dfs.items()]
    return (
        union_by_name([names_df, *tagged_dfs])
        .groupBy(name_col)
        .agg((F.count("*") - 1).alias(count_col))
    )


def filter_max_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows with the maximum value of `column`, including ties."""
    return df.where(F.col(column) == df.agg(F.max(column)).scalar())


def filter_to_range_of(
    df: DataFrame, reference_df: DataFrame, column: str
) -> DataFrame:
    """Filter to the min/max range of `column` in `reference_df`, so scans can skip old files."""
    min_value, max_value = reference_df.agg(F.min(column), F.max(column)).first()
    return df.where(F.col(column).between(min_value, max_value))
