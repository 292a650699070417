"""Forecast hourly campus attendance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.facts import filter_entry_events
from peerlake.functions.clock import extract_hour, is_within_day
from peerlake.functions.numbers import quotient
from peerlake.operators.frames import filter_not_null
from peerlake.sources.scratch import materialize
from peerlake.sources.tables import Source, open_tables

# Weekly exponential decay factors. Attendance follows student intakes, so the level must adapt
# quickly, while the weekly seasonality barely changes.
LEVEL_DECAY = 0.5
PATTERN_DECAY = 0.95


def forecast_campus_visitors(
    spark: SparkSession,
    source: Source,
    as_of: date = date(2024, 10, 31),
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual distinct visitors for each hour of the `days` after `as_of`.

    The forecast is a smoothed weekly total multiplied by the seasonal share of that weekday and
    hour. Both are estimated only from entries up to `as_of`.
    """
    time_us = F.col("time_us")
    hourly_visitors = materialize(
        filter_not_null(
            filter_entry_events(open_tables(spark, source).door_events), "event_date"
        )
        .where(is_within_day(time_us))
        .groupBy("event_date", extract_hour(time_us).alias("hour_of_day"))
        .agg(F.count_distinct("peer").alias("actual"))
    )
    weeks_ago = quotient(F.datediff(F.lit(as_of), "event_date"), 7)
    history = hourly_visitors.where(F.col("event_date") <= as_of)
    level_sum, pattern_sum = (
        F.sum(F.col("actual") * F.pow(decay, weeks_ago))
        for decay in (LEVEL_DECAY, PATTERN_DECAY)
    )
    level_weight_sum = (1 - F.pow(LEVEL_DECAY, F.max(weeks_ago) + 1)) / (
        1 - LEVEL_DECAY
    )
    scale = history.agg(
        F.try_divide(level_sum / level_weight_sum, pattern_sum)
    ).scalar()
    seasonality = history.groupBy(
        F.weekday("event_date").alias("weekday"), "hour_of_day"
    ).agg(pattern_sum.alias("weight"))

    hour_offset = F.col("id")
    forecast_hours = spark.range(days * 24, numPartitions=1).select(
        F.date_add(F.lit(as_of), quotient(hour_offset, 24).cast("int") + 1).alias(
            "event_date"
        ),
        (hour_offset % 24).cast("int").alias("hour_of_day"),
    )
    return (
        forecast_hours.withColumn("weekday", F.weekday("event_date"))
        .join(seasonality, ["weekday", "hour_of_day"], "left")
        .join(hourly_visitors, forecast_hours.columns, "left")
        .select(
            *forecast_hours.columns,
            F.zeroifnull("actual").alias("actual"),
            F.zeroifnull(F.col("weight") * scale).alias("forecast"),
        )
    )
