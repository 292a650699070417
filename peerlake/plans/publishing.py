"""Publishing the standard reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerlake.operators.frames import count_rows_per_frame
from peerlake.reports import (
    attendance,
    checks,
    curriculum,
    points,
    progress,
    reviews,
    social,
)
from peerlake.reports.settings import DEFAULT_SETTINGS, ReportSettings
from peerlake.reports.sharing import SharingTables
from peerlake.schema import RECORD_TABLES
from peerlake.session import run_concurrently
from peerlake.sources.files import Location, replacing_folder
from peerlake.sources.scratch import (
    COMPRESSION,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from peerlake.sources.store import Files
from peerlake.sources.tables import Source, Tables, open_tables

# In each report's folder, this file identifies the tables and settings that it was made from.
_RUN_FILE = "_run"

_FIXED_REPORTS = (
    curriculum.prerequisite_depth,
    social.recommended_reviewer,
    points.pairwise_net_points,
    points.points_change,
    points.points_change_from_pairs,
    checks.check_success_rate,
    checks.top_task_per_day,
    checks.birthday_checks,
    reviews.last_review_duration,
    progress.xp_by_task,
    progress.completed_block,
    progress.total_xp,
    progress.most_tasks_completed,
    progress.most_xp,
)
_REPORTS_WITH_SETTINGS = (
    progress.passed_two_not_third,
    progress.block_participation,
    checks.lucky_days,
    social.most_friends,
    attendance.stayed_all_day,
    attendance.longest_on_campus,
    attendance.early_arrivals,
    attendance.frequent_leavers,
    attendance.last_arrival,
    attendance.long_absences,
)


def publish_reports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the 24 standard reports on one state of the tables, publish each, and count its rows.

    A report is Parquet in `<target>/<report>/`, and replaces its older output once it is complete.
    A run that was stopped is resumed with the missing reports, provided that the input and the
    settings are still the same. Steps that several reports have in common are computed once.
    """
    tables, target = open_tables(spark, source), target or new_scratch_path(
        spark, "reports"
    )
    reports = {report.__name__: report for report in _FIXED_REPORTS} | {
        report.__name__: partial(report, settings=settings)
        for report in _REPORTS_WITH_SETTINGS
    }
    run = tables.fingerprint(settings)

    def is_current(name: str) -> bool:
        mark = Location(spark, f"{target}/{name}/{_RUN_FILE}")
        return mark.exists() and mark.read_text() == run

    def publish(name: str, state: Tables) -> None:
        with replacing_folder(spark, target, name) as draft:
            reports[name](spark, state).write.parquet(draft, compression=COMPRESSION)
            Location(spark, f"{draft}/{_RUN_FILE}").create_text(run or "")

    missing = [name for name in reports if not is_current(name)]
    with scratch_scope(spark):
        state = SharingTables(_with_upserts_applied(tables))
        run_concurrently(
            spark, [partial(publish, name, state) for name in missing or reports]
        )
    only_rows = spark.read.schema(StructType())
    published = {name: only_rows.parquet(f"{target}/{name}") for name in reports}
    return count_rows_per_frame(published, "report_name", "row_count")


def _with_upserts_applied(tables: Tables) -> Tables:
    """Merge pending upserts once, as every read of their table would otherwise shuffle it."""
    merged = {
        table: materialize(tables[table])
        for table, content in tables.contents.items()
        if table in RECORD_TABLES and isinstance(content, Files) and content.updates
    }
    return Tables(tables.spark, tables.contents | merged)
