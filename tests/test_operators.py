"""Compare the generic operators with brute-force results, with and without hot keys."""

import math

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from growthledger.functions.days import DayRange
from growthledger.operators import timeline
from growthledger.operators.asof import asof_join
from growthledger.operators.calendar import fill_calendar, explode_days
from growthledger.operators.classify import classify, drop_outliers, python_classifier
from growthledger.operators.pruning import prefilter_by_ids
from growthledger.operators.quantiles import exact_percentiles
from growthledger.operators.skew import (
    HotKeys,
    find_hot_keys,
    fits_broadcast,
    join_lookup,
)
from growthledger.operators.small import collect_at_most, create_small_df
from tests.support import day, get_physical_plan, collect_sorted_rows, settings

few_examples = examples(max_examples=8, deadline=None, derandomize=True, database=None)
small_or_null = st.none() | st.integers(-3, 3)

# Simulate large tables by disabling automatic broadcast joins and shuffle partition coalescing.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 and the null key each account for a third of the rows."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END")
    return spark.range(0, 90_000, numPartitions=8).select("id", key.alias("key"))


def test_detects_hot_keys(spark, skewed):
    assert set(find_hot_keys(skewed, "key").values) == {0, None}
    assert not find_hot_keys(skewed, "id")
    assert not find_hot_keys(skewed.limit(0), "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_reduces_skew_and_matches_standard_join(spark, skewed, how):
    lookup_df = spark.range(0, 90_000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    with settings(spark, LARGE_INPUT_CONF):
        joined_df = join_lookup(skewed, lookup_df, "key", how)
        baseline_df = skewed.join(lookup_df, "key", how)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(baseline_df)
        assert (
            get_max_partition_fraction(joined_df)
            < 0.15
            < 0.33
            < get_max_partition_fraction(baseline_df)
        )


def test_fits_broadcast_handles_very_large_size_estimates(spark):
    large_df = spark.range(10**12)
    assert fits_broadcast(spark.range(10)) and not fits_broadcast(
        large_df.join(large_df, "id")
    )


def test_prefilter_keeps_only_matching_ids(spark, skewed):
    boundary_rows = [(-(2**63),), (-1,), (63,), (64,), (2**63 - 1,)]
    sparse_ids_df = create_small_df(spark, [*boundary_rows, (None,)], "key LONG")
    with settings(spark, LARGE_INPUT_CONF):
        assert collect_sorted_rows(
            prefilter_by_ids(skewed, "key", spark.range(5, 12, 6)).select("key")
        ) == [(5,), (11,)]
        assert (
            collect_sorted_rows(prefilter_by_ids(sparse_ids_df, "key", sparse_ids_df))
            == boundary_rows
        )
        assert prefilter_by_ids(skewed, "key", spark.range(0)).isEmpty()


@few_examples
@given(
    rows=st.lists(
        st.tuples(st.sampled_from([None, 1, 1, 2, 3]), small_or_null, small_or_null),
        min_size=30,
    )
)
@pytest.mark.parametrize("hot_values", [(), (None, 1)])
def test_running_aggregates_match_brute_force(spark, hot_values, rows):
    rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    result = timeline.with_running_aggregates(
        create_small_df(spark, rows, "id INT, key INT, time INT, value INT"),
        "key",
        ["time", "id"],
        HotKeys("key", hot_values, rows_per_task=3 * timeline.SLICES_PER_TASK),
        count=timeline.count_before(),
        sum=timeline.sum_before("value"),
        min=timeline.min_before("value"),
        last=timeline.last_before("value"),
        next=timeline.first_after("value"),
    )
    expected = []
    for row in rows:
        partition = sorted(
            (r for r in rows if r[1] == row[1]),
            key=lambda r: (-math.inf if r[2] is None else r[2], r[0]),
        )
        position = partition.index(row)
        preceding = [r[3] for r in partition[:position] if r[3] is not None]
        following = [r[3] for r in partition[position + 1 :] if r[3] is not None]
        expected.append(
            (
                *row,
                position,
                sum(preceding),
                min(preceding, default=None),
                [None, *preceding][-1],
                [*following, None][0],
            )
        )
    assert collect_sorted_rows(result) == expected


def test_running_aggregates_distribute_hot_keys_with_identical_timestamps(
    spark, skewed
):
    with settings(spark, {**LARGE_INPUT_CONF, "spark.sql.shuffle.partitions": "32"}):
        same_time_df = skewed.withColumn("time", lit(0))
        numbered_df = timeline.with_running_aggregates(
            same_time_df, "key", ["time", "id"], place=timeline.count_before()
        )
        assert get_max_partition_fraction(numbered_df.filter("place >= 0")) < 0.1
        assert numbered_df.filter("key = 0 AND place * 3 != id").isEmpty()


def test_running_aggregates_use_single_window_without_hot_keys(skewed):
    plan = get_physical_plan(
        timeline.with_running_aggregates(
            skewed, "id", ["key"], place=timeline.count_before()
        )
    )
    assert plan.count("Window ") == 1 and "Join" not in plan


@few_examples
@given(
    *[
        st.lists(st.tuples(st.integers(0, 2), st.integers(0, 9)), min_size=size)
        for size in (10, 5)
    ]
)
def test_asof_join_matches_brute_force(spark, probes, events):
    probes, events = (
        [(index - 3, *row) for index, row in enumerate(rows)]
        for rows in (probes, events)
    )
    dfs = [
        create_small_df(spark, rows, "id BIGINT, key INT, time INT")
        for rows in (probes, events)
    ]
    joined_df = asof_join(*dfs, "key", ("time", "id"), ("time", "id"))

    def find_nearest_event_id(key, time, direction):
        distances = [
            ((t - time) * direction, event_id) for event_id, k, t in events if k == key
        ]
        return min((pair for pair in distances if pair[0] >= 0), default=(None, None))[
            1
        ]

    result = joined_df.select(
        "id", col("earlier.id").alias("earlier"), col("later.id").alias("later")
    )
    assert collect_sorted_rows(result) == [
        (
            probe_id,
            find_nearest_event_id(key, time, -1),
            find_nearest_event_id(key, time, 1),
        )
        for probe_id, key, time in probes
    ]


@few_examples
@given(
    st.lists(
        st.integers(-5, 5)
        | st.integers(2**62, 2**62 + 9)
        | st.integers(-(2**63), 2**63 - 1),
        min_size=7,
    )
)
def test_percentiles_are_exact(spark, values):
    percentiles = (1, 20, 50, 90, 100)
    df = create_small_df(
        spark,
        [("all", value) for value in [*values, None]],
        "name STRING, value BIGINT",
    )
    _, count, _, *actual = exact_percentiles(df, "name", "value", percentiles).first()
    assert count == len(values)
    assert actual == [
        min(v for v in values if 100 * sum(w <= v for w in values) >= p * count)
        for p in percentiles
    ]


def test_column_sql_and_python_classifiers_agree(spark):
    large_id = 2**62 + 1
    df = create_small_df(
        spark, [(large_id, 1), (large_id - 1, 2), (None, 3), (7, 4)], "id BIGINT, n INT"
    )
    sql = f"CASE WHEN id = {large_id} THEN 'exact' WHEN id = 7 THEN 'outlier' WHEN id IS NULL THEN 'unknown' END"

    def get_label(row):
        return {large_id: "exact", 7: "outlier", None: "unknown"}.get(row["id"])

    for classifier in (sql, expr(sql), get_label, python_classifier(get_label, ["id"])):
        assert collect_sorted_rows(
            drop_outliers(classify(df, classifier)).select("n", "label")
        ) == [(1, "exact"), (3, "unknown")]


def test_explode_days_clips_intervals_to_day_range(spark):
    intervals = [
        ("2024-02-01", "2024-03-01"),
        ("2024-03-03", "2024-04-01"),
        ("2024-03-03", "2024-03-01"),
    ]
    df = create_small_df(
        spark,
        [(day(start), day(end)) for start, end in intervals],
        "first DATE, last DATE",
    )
    day_range = DayRange.parse("2024-03-01", "2024-03-04")
    daily_counts = fill_calendar(
        explode_days(df, "first", "last", day_range).groupBy("report_day").count(),
        day_range,
    )
    assert [count for _, count in collect_sorted_rows(daily_counts)] == [1, 0, 1, 1]


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")
