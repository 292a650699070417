"""Helpers to count shuffled rows and to generate a history much larger than a test batch."""

from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame, DataFrameWriter

from peerlake.operators.ordered import MIN_SLICE_ROWS_SETTING
from peerlake.session import session_settings

HISTORY_ROWS, FIRST_DAY = 6_000, date(2024, 1, 1)


def generate_long_history() -> dict[str, list[tuple]]:
    """Generate valid synthetic records for 200 peers, each active on 30 days."""
    peer_days = [
        (n, f"p{n % 200}", FIRST_DAY + timedelta(n // 200)) for n in range(HISTORY_ROWS)
    ]
    return {
        "peers": [(f"p{n}", None) for n in range(200)],
        "tasks": [("C1_Kit", None, 100)],
        "checks": [(n, peer, "C1_Kit", day) for n, peer, day in peer_days],
        "reviews": [(n, n, "p0", "Success", 5) for n, _, _ in peer_days],
        "door_events": [(n, peer, day, 5, 1) for n, peer, day in peer_days],
    }


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        children = node.children()
        return records_written + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def shuffles_of_writes(spark, monkeypatch, slice_rows: int = 100_000):
    """Record the shuffled row count of each Parquet write, with auto-broadcast joins disabled."""
    counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **kwargs):
        counts.append(count_shuffled_rows(writer._df.select("*")))
        original_write(writer, *args, **kwargs)

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MIN_SLICE_ROWS_SETTING: str(slice_rows),
    }
    with monkeypatch.context() as patch, session_settings(spark, settings):
        patch.setattr(DataFrameWriter, "parquet", count_and_write)
        yield counts
