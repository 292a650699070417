"""Streaming ingestion of roster files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.operators.frames import create_local_df, union_by_name
from peerlake.plans.importing import LINE_KEY, parse_table_lines
from peerlake.schema import PEERS
from peerlake.sources.delimited import read_import_lines
from peerlake.sources.scratch import materialize
from peerlake.sources.store import Changes, Store, Upsert
from peerlake.sources.tables import Source, open_or_init_store, open_tables
from peerlake.streaming.runner import BACKFILL, Feed, StreamJob


def stream_import_peers(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    feed: Feed = BACKFILL,
    delimiter: str | None = None,
) -> DataFrame:
    """Merge incoming roster records into `peers` without overwriting pre-existing peers.

    The feed contains `import_lines` or, if a `delimiter` is given, raw roster files. Each new peer
    uses their first valid record by file name and line number, regardless of arrival order.
    Invalid records are written to `skipped_roster_lines`.
    """
    tables = open_tables(spark, source)
    store = open_or_init_store(tables, target)
    job = StreamJob("import_peers", store, feed)

    def merge_files(files_df: DataFrame) -> Changes:
        paths = [file.path for file in files_df.collect()]
        return _build_roster_upserts(
            store, read_import_lines(spark, paths, PEERS.name, delimiter)
        )

    if delimiter and feed.feed_folder:
        job.run(job.read_paths(), merge_files)
    else:
        roster_lines_df = job.read(tables, "import_lines").where(
            F.col("target_table") == PEERS.name
        )
        job.run(roster_lines_df, partial(_build_roster_upserts, store))
    empty_df = create_local_df(spark, [], f"{PEERS.ddl}, source_file string")
    return union_by_name([empty_df, store.read("peers")]).select(*empty_df.columns)


def _build_roster_upserts(store: Store, lines: DataFrame) -> Changes:
    parsed_df = materialize(parse_table_lines(lines, PEERS))
    incoming_df = parsed_df.where("well_formed").selectExpr(
        *PEERS.columns, "file_name AS source_file", "line_no AS source_line"
    )
    existing_df = store.read(
        "peers", matching=incoming_df.select("nickname").distinct()
    )
    # Pre-existing peers take precedence because their null source sorts before every file name.
    first_record = F.min(F.struct("source_file", "source_line", "birthday")).alias(
        "first"
    )
    merged_df = (
        union_by_name([existing_df, incoming_df])
        .groupBy("nickname")
        .agg(first_record)
        .select("nickname", "first.*")
    )
    skipped_df = parsed_df.where("NOT well_formed").select(*LINE_KEY, "line_text")
    return {
        "upsert": {
            "skipped_roster_lines": Upsert(skipped_df.distinct(), LINE_KEY),
            "peers": Upsert(merged_df.select(*incoming_df.columns), ["nickname"]),
        }
    }
