from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import lit

from growthledger.functions import days
from growthledger.functions.days import DayRange
from growthledger.functions.measures import rounded_ratio
from growthledger.operators.small import create_small_df
from tests.support import at, day, settings

MARCH_1 = DayRange.parse("2024-03-01", "2024-03-01")
MARCH_1_BOUNDARY_TIMESTAMPS = {
    "before": "2024-02-29 14:59:59.999999",
    "first": "2024-02-29 15:00:00",
    "last second": "2024-03-01 14:59:59",
    "last fraction": "2024-03-01 14:59:59.5",
    "midnight": "2024-03-01 15:00:00",
    "after": "2024-03-01 15:00:00.000001",
}
INVALID_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-1-1",
    "20240101",
    "2024-01-01 ",
    "2024-01-01\n",
    "２０２４-01-01",
    "2024-W01-1",
]


@pytest.fixture
def times(spark):
    return create_small_df(
        spark,
        [(name, at(text)) for name, text in MARCH_1_BOUNDARY_TIMESTAMPS.items()],
        "name STRING, t TIMESTAMP_NTZ",
    )


def names(df):
    return [row.name for row in df.orderBy("t").collect()]


def test_day_range_ends_at_last_whole_second(times):
    assert names(times.filter(MARCH_1.covers("t"))) == ["first", "last second"]


def test_close_at_midnight_includes_next_midnight(times):
    filtered_df = times.filter(MARCH_1.covers("t", close_at_midnight=True))
    assert names(filtered_df) == ["first", "last second", "last fraction", "midnight"]


@pytest.mark.parametrize("close_at_midnight", [False, True])
def test_strict_day_range_matches_local_day_boundaries(times, close_at_midnight):
    strict_range = DayRange(MARCH_1.start, MARCH_1.end, strict_days=True)
    filtered_df = times.filter(
        strict_range.covers("t", close_at_midnight=close_at_midnight)
    )
    assert names(filtered_df) == names(
        times.filter(days.local_day("t") == day("2024-03-01"))
    )
    assert names(filtered_df) == ["first", "last second", "last fraction"]


def test_utc_offset_applies_to_local_day_and_day_range(spark, times):
    with settings(spark, {days.UTC_OFFSET_SETTING: "-15"}):
        assert names(times.filter(MARCH_1.covers("t"))) == ["midnight", "after"]
        assert names(times.filter(days.local_day("t") == day("2024-03-01"))) == [
            "midnight",
            "after",
        ]


def test_time_differences_ignore_daylight_saving(spark):
    df = create_small_df(
        spark,
        [(at("2024-03-10 02:30"), at("2024-03-10 03:30:00.9"))],
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        differences = df.select(
            days.seconds_between("a", "b"), days.micros_between("b", "a")
        ).first()
    assert differences == (3_600, -3_600_900_000)


@pytest.mark.parametrize("text", INVALID_DATES)
def test_parse_day_rejects_invalid_dates(text):
    with pytest.raises(ValueError):
        days.parse_day(text)


def test_try_parse_day_returns_null_for_invalid_dates(spark):
    df = create_small_df(
        spark, [(text,) for text in [*INVALID_DATES, "2024-02-29"]], "text STRING"
    )
    assert df.select(days.try_parse_day("text").alias("day")).dropna().collect() == [
        (date(2024, 2, 29),)
    ]


def test_rounded_ratio_uses_half_even_rounding_on_scaled_double(spark):
    fractions_df = spark.range(1, 401).selectExpr(
        "id AS whole", "explode(sequence(0, id)) AS part"
    )
    result = fractions_df.withColumn("rate", rounded_ratio("part", "whole")).toArrow()
    numerator, denominator, rate = (
        result[name].to_numpy() for name in ("part", "whole", "rate")
    )
    assert np.array_equal(rate, np.round(numerator / denominator, 3))
    edge_cases = [(1, 16), (3, 16), (203, 400), (0, 0)]
    rates_df = spark.range(1).select(
        [
            rounded_ratio(lit(numerator), lit(denominator))
            for numerator, denominator in edge_cases
        ]
    )
    assert rates_df.first() == (0.062, 0.188, 0.507, 0.0)
