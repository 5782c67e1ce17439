"""Tests for the five spreadsheet metrics, using small handwritten tables in which every row is an edge case."""

import unicodedata
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from growthledger.buyers import funnels
from growthledger.coupons import labels, reports
from growthledger.coupons.queries import coupon_spend_custom_classifier
from growthledger.coupons.selection import CouponSelector
from growthledger.functions.days import DayRange
from growthledger.operators.small import create_small_df
from growthledger.points import metrics as points
from growthledger.sources.tables import Rules
from tests.support import (
    assert_same_table,
    at,
    day,
    collect_sorted_rows,
    run_sql,
    create_tables,
)

DAYS = DayRange.parse("2024-03-01", "2024-03-03")
STRICT_DAYS = replace(DAYS, strict_days=True)
D1, D2, D3, D4 = (day(f"2024-03-0{number}") for number in range(1, 5))

CLASSIFIER = "CASE coupon_identifier WHEN 10 THEN 'outlier' WHEN 1 THEN 'welcome' ELSE 'referral' END"


def issued(issuance_id, coupon_id, user_id, status, benefit, issued_at, used_at=None):
    return (
        issuance_id,
        coupon_id,
        user_id,
        status,
        benefit,
        10_000,
        at(f"2024-{issued_at}"),
        used_at and at(f"2024-{used_at}"),
    )


def order(order_id, user_id, ordered_at, kind=0, status=2):
    return order_id, user_id, kind, status, at(f"2024-{ordered_at}"), 100


@pytest.fixture(scope="module")
def tables(spark):
    return create_tables(
        spark,
        coupon=[(1, "hello", 0), (2, "friend", 0), (10, "trial", 1)],
        issued_coupon=[
            issued(
                1, 1, 1, "USED", 1000, "02-29 15:00", "02-29 15:00"
            ),  # exactly at the start of the range
            issued(
                2, 1, 1, "USED", 2000, "03-01 01:00", "03-01 15:00"
            ),  # same user, different benefit
            issued(3, 1, 2, "AVAILABLE", 1000, "03-01 02:00"),
            issued(
                4, 2, 3, "USED", 2000, "03-01 03:00", "03-01 04:00"
            ),  # two issuance records
            issued(
                5, 2, 4, "USED", 2000, "03-01 03:00", "03-01 04:00"
            ),  # no issuance record
            issued(6, 10, 5, "USED", 9000, "03-01 03:00", "03-01 04:00"),  # an outlier
            issued(
                7, 1, 6, "USED", 1000, "02-29 14:59:59", "03-03 14:59:59.5"
            ),  # used in the last second of the range
            issued(
                8, 1, 7, "EXPIRED", 1000, "03-03 15:00"
            ),  # issued at midnight just after the range ends
            issued(9, 2, 8, None, 2000, "03-02 03:00"),
            issued(10, 2, 9, "REVOKED", 2000, "03-02 03:00"),
        ],
        coupon_issued_history=[
            (issuance_id, "AUTO") for issuance_id in (1, 2, 3, 4, 6, 7, 8, 9, 10)
        ]
        + [(4, "DOWNLOAD")],
        app_user=[
            (1, 1, at("2024-02-29 15:00")),
            (2, 1, at("2024-03-01 03:00")),
            (3, 1, at("2024-03-01 14:59:59")),
            (4, 1, at("2024-03-01 03:00")),  # has no qualifying order
            (5, 2, at("2024-03-01 03:00")),  # not a member, but a buyer
            (
                6,
                1,
                at("2024-03-01 15:00"),
            ),  # only user in a cohort with no early conversions
            (7, 1, at("2024-03-03 03:00")),  # ordered before signing up
        ],
        user_order=[
            order(1, 1, "03-01 03:00"),
            order(2, 1, "03-05 14:59:59"),
            order(3, 2, "03-05 15:00"),
            order(4, 3, "03-11 03:00"),
            order(5, 4, "03-01 04:00", kind=1),
            order(6, 4, "03-01 05:00", status=1),
            order(7, 5, "03-01 04:00"),
            order(8, 5, "03-15 04:00"),
            order(9, 6, "03-09 03:00"),
            order(10, 7, "03-02 03:00"),
        ],
        point_grant=[
            (
                1,
                11,
                at("2024-02-21 15:00"),
                1,
                500,
            ),  # exactly at the start of the lookback window
            (2, 11, at("2024-02-21 14:59:59"), 1, 500),
            (3, 1, at("2024-03-01 00:00"), 1, 900),
        ],
        point_used_history=[
            (1, 100, at("2024-03-01 03:00")),
            (1, 50, at("2024-03-01 14:59:59")),
            (1, 70, at("2024-03-02 15:00")),
            (2, 500, at("2024-03-01 03:00")),
            (3, 900, at("2024-03-01 03:00")),
        ],
    )


def build_spend_detail(tables, days=DAYS, **options):
    return reports.spend_detail(
        tables.redemptions,
        tables["coupon"],
        tables["coupon_issued_history"],
        days,
        **options,
    )


def build_issuance_detail(tables, days=DAYS):
    return reports.issuance_detail(
        tables.issuances, tables["coupon"], tables["coupon_issued_history"], days
    )


def test_spend_matrix_infers_labels_and_fills_missing_values_with_zero(tables):
    matrix_df = reports.spend_matrix(build_spend_detail(tables), CLASSIFIER)
    assert matrix_df.columns == ["used_day", "referral", "welcome"]
    assert collect_sorted_rows(matrix_df) == [(D1, 4000, 1000), (D2, 0, 2000)]


def test_strict_days_includes_last_second_and_excludes_next_day(tables):
    assert collect_sorted_rows(
        reports.spend_matrix(build_spend_detail(tables, STRICT_DAYS), CLASSIFIER)
    )[-1] == (D3, 0, 1000)
    assert build_issuance_detail(tables, STRICT_DAYS).agg(
        F.max("issued_day")
    ).first() == (D2,)


def test_labels_support_special_characters(tables):
    matrix_df = reports.spend_matrix(build_spend_detail(tables), lit("5.000 `원`"))
    assert matrix_df.columns == ["used_day", "5.000 `원`"]
    assert sorted(matrix_df.collect()) == [(D1, 14000), (D2, 2000)]


def test_classifier_can_use_measures_and_dimension_can_use_all_joined_tables(tables):
    detail_df = build_spend_detail(
        tables, dimension="concat(name, '/', issue_kind, '/', user_identifier)"
    )
    by_label_df = reports.spend_by_label(
        detail_df, lambda row: row["dimension"] if row["used_amount"] == 9000 else None
    )
    assert collect_sorted_rows(by_label_df) == [(D1, "trial/AUTO/5", 1, 9000)]


def test_usage_sums_user_counts_across_detail_rows(tables):
    usage_df = reports.usage_by_label(build_issuance_detail(tables), CLASSIFIER)
    assert collect_sorted_rows(
        usage_df.select("issued_day", "label", *reports.USAGE_METRICS)
    ) == [
        (D1, "referral", 2, 0, 2, 1.0, 1.0),
        (D1, "welcome", 3, 1, 2, 0.667, 0.667),
        (D2, "referral", 2, 0, 0, 0.0, 0.0),
        (D4, "welcome", 1, 0, 0, 0.0, 0.0),
    ]


def test_usage_matrix_pivots_metrics_by_label_and_leaves_missing_values_null(tables):
    matrix_df = reports.usage_matrix(build_issuance_detail(tables), CLASSIFIER)
    metric_names = [
        "issued_count",
        "available_count",
        "used_count",
        "user_rate",
        "use_rate",
    ]
    assert matrix_df.columns[1:] == [
        f"{label}_{metric}"
        for label in ("referral", "welcome")
        for metric in metric_names
    ]
    assert collect_sorted_rows(matrix_df)[1] == (
        D2,
        2,
        0,
        0,
        0.0,
        0.0,
        None,
        None,
        None,
        None,
        None,
    )


def test_null_status_counts_as_issued_but_not_in_any_status_bucket(tables):
    second_day_df = build_issuance_detail(tables).filter(col("issued_day") == D2)
    assert collect_sorted_rows(second_day_df.select("issued_count", "other_count")) == [
        (2, 1)
    ]


@pytest.mark.parametrize(
    ("selector", "expected"),
    [
        (CouponSelector(coupon_ids=[1]), [1]),
        (CouponSelector(coupon_ids=[2, 2, 99]), [2]),
        (CouponSelector(coupon_ids=[1], group_ids=[1]), [10]),
        (CouponSelector(coupon_ids=[1], group_ids=[]), []),
    ],
)
def test_groups_take_precedence_over_coupon_ids(tables, selector, expected):
    assert [
        row.identifier for row in selector.select(tables["coupon"]).collect()
    ] == expected


def test_selector_requires_coupon_ids_or_group_ids():
    with pytest.raises(ValueError):
        CouponSelector()


@pytest.mark.parametrize(
    ("name", "used_count", "benefit", "label"),
    [
        (None, 1, 10_000, None),
        ("ＴＥＳＴ welcome", 1, 10_000, "outlier"),
        ("a_test2", 2, 0, "outlier"),
        ("Étest", 2, 0, "outlier"),
        ("Recipe contest", 2, 0, "other"),
        ("Welcome gift", 1, 10_000, "one_off"),
        ("Welcome gift", 2, 10_000, "welcome"),
        ("Welcome gift", 1, None, "welcome"),
        ("GIFT", 1, 9_999, "gift"),
        (unicodedata.normalize("NFD", "선물"), 1, 0, "gift"),
        ("", 1, 0, "other"),
    ],
)
def test_name_classifier_assigns_expected_label(name, used_count, benefit, label):
    assert (
        labels.make_name_classifier()(
            {"coupon_name": name, "used_count": used_count, "benefit": benefit}
        )
        == label
    )


@pytest.mark.parametrize("size", ["medium_dir", "awkward_dir"])
def test_spend_by_name_matches_reference_sql_on_normalized_names(spark, request, size):
    data_dir = request.getfixturevalue(size)
    names = collect_sorted_rows(
        run_sql(data_dir, "SELECT identifier, name FROM coupon WHERE name IS NOT NULL")
    )
    normalized_names = [
        (coupon_id, unicodedata.normalize("NFKC", name).encode().lower().decode())
        for coupon_id, name in names
    ]
    statement = """-- uses: labelled_spend_detail
        SELECT used_day, kind AS label, sum(used_count)::BIGINT AS used_count,
               coalesce(sum(used_amount), 0)::BIGINT AS used_amount
        FROM (SELECT *, CASE WHEN regexp_matches(name, '(^|[^a-z])test($|[^a-z])') THEN 'outlier'
                             WHEN used_count = 1 AND benefit >= 10000 THEN 'one_off'
                             WHEN contains(name, 'welcome') THEN 'welcome'
                             WHEN regexp_matches(name, 'gift|선물') THEN 'gift' ELSE 'other' END AS kind
              FROM labelled_spend_detail JOIN names USING (coupon_identifier))
        WHERE kind <> 'outlier' GROUP BY ALL"""
    expected = run_sql(
        data_dir,
        statement,
        names=create_small_df(
            spark, normalized_names, "coupon_identifier BIGINT, name STRING"
        ),
    )
    assert_same_table(coupon_spend_custom_classifier(spark, data_dir), expected)


def test_first_order_funnel_drops_cohorts_without_early_conversions_by_default(tables):
    expected = [(D1, 4, 1, 2, 3), (D3, 1, 1, 1, 1)]
    assert (
        collect_sorted_rows(
            funnels.first_order_funnel(tables.signups, tables.orders, DAYS)
        )
        == expected
    )
    all_cohorts_df = funnels.first_order_funnel(
        tables.signups, tables.orders, DAYS, keep_empty_cohorts=True
    )
    assert collect_sorted_rows(all_cohorts_df) == sorted([*expected, (D2, 1, 0, 1, 1)])


def test_repeat_order_funnel_counts_orders_after_the_date_range(tables):
    assert collect_sorted_rows(funnels.repeat_order_funnel(tables.orders, 1, DAYS)) == [
        (D1, 2, 1, 1, 1, 2)
    ]
    all_cohorts_df = funnels.repeat_order_funnel(
        tables.orders, 1, DAYS, horizons=[3, 13], keep_empty_cohorts=True
    )
    assert collect_sorted_rows(all_cohorts_df) == [(D1, 2, 0, 1), (D2, 1, 0, 0)]
    assert (
        collect_sorted_rows(funnels.repeat_order_funnel(tables.orders, 2, DAYS)) == []
    )


def test_order_numbering_uses_full_history_and_counts_ties_separately(spark):
    history = create_tables(
        spark,
        user_order=[order(1, 1, "01-01"), order(2, 1, "03-01"), order(3, 1, "03-01")],
    )
    assert (
        collect_sorted_rows(funnels.repeat_order_funnel(history.orders, 1, DAYS)) == []
    )
    assert collect_sorted_rows(
        funnels.repeat_order_funnel(history.orders, 2, DAYS)
    ) == [(D1, 1, 1, 1, 1, 1)]


def test_member_and_order_filters_are_configurable(tables):
    rules = Rules(member="level > 0", qualifying_order="status > 0")
    funnel_df = funnels.first_order_funnel(
        rules.signups(tables["app_user"]), rules.orders(tables["user_order"]), DAYS
    )
    assert collect_sorted_rows(funnel_df)[0] == (D1, 5, 3, 4, 5)


def test_point_spend_lookback_defaults_to_eight_days_before_range_start(tables):
    spends_df = tables["point_used_history"]
    grants_df = tables.campaign_grants
    assert collect_sorted_rows(points.daily_spend(spends_df, grants_df, DAYS)) == [
        (D1, 150),
        (D3, 70),
    ]
    assert collect_sorted_rows(
        points.daily_spend(spends_df, grants_df, DAYS, lookback_days=9)
    ) == [(D1, 650), (D3, 70)]
    assert (
        collect_sorted_rows(points.daily_spend(spends_df, grants_df, DayRange(D2, D3)))
        == []
    )
