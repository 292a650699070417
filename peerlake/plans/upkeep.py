"""Inspect stores and export folders."""

from pyspark.sql import DataFrame, SparkSession

from peerlake.operators.frames import create_local_df
from peerlake.sources.files import Location
from peerlake.sources.store import Files, Store


def stored_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the current version of any table in a store, such as a journal or quarantine table."""
    return Store(spark, folder).read(table)


def store_contents(spark: SparkSession, folder: str) -> DataFrame:
    """List a store's data folders, or superseded outputs, with the tables each is `used_by`.

    Jobs never delete data from earlier runs. An unreferenced folder was superseded or left by an
    interrupted run, and is safe to delete once no job or store derived from this one reads it.
    Individual files rewritten by a delete are also listed as unreferenced.
    """
    store = Store(spark, folder)
    refs = [
        (path, table) for table, files in store.files.items() for path in files.folders
    ]
    patterns = dict.fromkeys(Location(spark, store.folder).names("[!_]*"), "v*-*")
    paths = [
        f"{store.folder}/{parent}/{name}"
        for parent, pattern in (patterns | {"_superseded": "*", "_drafts": "*"}).items()
        for name in Location(spark, f"{store.folder}/{parent}").names(pattern)
    ]
    rows = [
        {
            "path": path,
            "used_by": sorted({table for ref, table in refs if ref.startswith(path)}),
        }
        for path in paths
    ]
    rows += [{"path": path, "used_by": []} for path in _find_superseded_files(store)]
    return create_local_df(spark, rows, "path string, used_by array<string>")


def _find_superseded_files(store: Store) -> list[str]:
    """Return the files in this store that were dropped by every table referencing their folder."""
    dropped, active = set(), set()
    for files in store.files.values():
        for folder in (
            path for path in files.paths if path.startswith(f"{store.folder}/")
        ):
            for path in Files(files.schema, [folder]).read(store.spark).inputFiles():
                (dropped if path.endswith(tuple(files.dropped)) else active).add(path)
    return sorted(dropped - active)
