"""Tests that reports run together reuse intermediate results. All test data is synthetic."""

from pathlib import Path

from pyspark.sql import DataFrameWriter
from peerlake.plans.publishing import publish_reports
from peerlake.reports.sharing import SharingTables
from peerlake.session import session_settings
from peerlake.sources.scratch import scratch_scope
from peerlake.sources.tables import Tables
from tests.support import to_tuples


def test_publishing_scans_table_once_per_shared_step(spark, awkward, monkeypatch):
    scanned_tables = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        scanned_tables.extend(Path(file).stem for file in writer._df.inputFiles())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    publish_reports(spark, awkward.path)
    for table, limit in {
        "door_events": 3,
        "xp_awards": 4,
        "points_ledger": 3,
        "checks": 9,
    }.items():
        assert 0 < scanned_tables.count(table) <= limit, table


def test_cached_step_preserves_partition_count(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5"}), scratch_scope(
        spark
    ):
        tables = SharingTables(Tables(spark, {}))
        cached_df = tables.once("numbers", lambda: spark.range(400, numPartitions=40))
        assert tables.once("numbers", lambda: spark.range(0)) is cached_df
        counts_df = (
            cached_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        assert [size for _, size in to_tuples(counts_df)] == [10] * 40
        assert cached_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "5"
