"""Date range expansion and gap filling for aggregated data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, greatest, least, sequence

from growthledger.functions.days import DayRange, as_column, day_literal


def get_day_range(df: DataFrame, day_col: Column | str) -> DayRange:
    """Return the range of whole days from the minimum to the maximum `day_col`; empty if there are no dates."""
    min_day, max_day = df.agg(F.min(day_col), F.max(day_col)).first()
    return DayRange(
        min_day or date(2000, 1, 2), max_day or date(2000, 1, 1), strict_days=True
    )


def explode_days(
    df: DataFrame, first_day: Column | str, last_day: Column | str, days: DayRange
) -> DataFrame:
    """Explode each row into one row per `report_day` from `first_day` through `last_day`, clipped to `days`.

    Grouping by `report_day` afterwards gives trailing and running totals without a global window.
    Intended for input that is already aggregated to roughly the size of the calendar.
    """
    first_day = as_column(first_day)
    last_day = as_column(last_day)
    start = day_literal(days.start)
    end = day_literal(days.end)
    overlapping = df.filter(
        (first_day <= last_day)
        & (first_day <= end)
        & (start <= last_day)
        & (start <= end)
    )
    return overlapping.withColumn(
        "report_day",
        explode(sequence(greatest(first_day, start), least(last_day, end))),
    )


def fill_calendar(
    daily_df: DataFrame, days: DayRange, day_col: str = "report_day", step_days: int = 1
) -> DataFrame:
    """Join `daily_df` onto a date spine over `days` at `step_days` intervals, filling numeric nulls with 0."""
    date_spine = daily_df.sparkSession.range(
        0, days.length, step_days, numPartitions=1
    ).select(date_add(day_literal(days.start), col("id").cast("int")).alias(day_col))
    return date_spine.join(daily_df, day_col, "left").fillna(0)
