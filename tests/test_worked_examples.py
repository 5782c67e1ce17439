"""Tests for analytical queries against hand-calculated results on a small synthetic dataset."""

from datetime import timedelta

import pytest

from growthledger.buyers import queries as buyers
from growthledger.coupons import queries as coupons
from growthledger.functions.days import DayRange
from growthledger.models import queries as models
from growthledger.points import queries as points
from tests.awkward import write_tables
from tests.support import assert_same_rows, at, day, collect_sorted_rows

# Three weeks, from Monday the 1st to Sunday the 21st.
JAN = [None, *(day(f"2024-01-{day_number:02d}") for day_number in range(1, 22))]


def noon_on_day(day_number):
    return at("2023-12-31 03:00") + timedelta(days=day_number)


def coupon(identifier, user_id, status, benefit, got, used=None):
    return (
        identifier,
        1,
        user_id,
        status,
        benefit,
        0,
        noon_on_day(got),
        used and noon_on_day(used),
    )


SOURCE_ROWS = {
    "app_user": [
        (1, 1, noon_on_day(1)),
        (2, 1, noon_on_day(3)),
        (3, 1, noon_on_day(9)),
        (4, 1, noon_on_day(20)),
    ],
    "user_order": [
        (order_id, user_id, 0, 2, noon_on_day(order_day), 1_000)
        for order_id, (user_id, order_day) in enumerate(
            [(1, 1), (1, 2), (1, 16), (2, 10), (2, 17), (1, 35)]
        )
    ],
    "issued_coupon": [
        coupon(1, 1, "USED", 300, got=1, used=2),
        coupon(2, 1, "EXPIRED", 50, got=1),
        coupon(3, 2, "REVOKED", 20, got=2),
        coupon(4, None, "AVAILABLE", 7, got=2),
        coupon(5, 3, "EXPIRED", 999, got=1),
    ],
    "issued_coupon_validity": [
        (1, noon_on_day(1), None),
        (2, noon_on_day(3), noon_on_day(4)),
        (3, noon_on_day(1), noon_on_day(1)),
    ],
    "point_grant": [(1, 11, noon_on_day(1), 1, 100), (2, 1, noon_on_day(2), 2, 40)],
    "point_used_history": [
        (1, 60, noon_on_day(2)),
        (1, 60, noon_on_day(3)),
        (1, -30, noon_on_day(4)),
    ],
    "campaign_assignment": [
        (1, 5, 1, "TREATED", noon_on_day(2)),
        (2, 5, 1, "HOLDOUT", noon_on_day(2)),
        (3, 5, 2, "TREATED", noon_on_day(7)),
        (4, 5, 3, "HOLDOUT", noon_on_day(1)),
        (5, 5, 4, "HOLDOUT", noon_on_day(1)),
        (6, 6, 1, "TREATED", noon_on_day(1)),
        (7, 6, 2, "HOLDOUT", noon_on_day(8)),
    ],
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("examples"), SOURCE_ROWS)
    return lambda query, **params: collect_sorted_rows(query(spark, data_dir, **params))


def test_weekly_retention(result):
    assert result(buyers.weekly_retention, as_of=JAN[21]) == [
        (JAN[1], 0, 2, 1, 0.5),
        (JAN[1], 1, 2, 1, 0.5),
        (JAN[1], 2, 2, 2, 1.0),
        (JAN[8], 0, 1, 0, 0.0),
        (JAN[8], 1, 1, 0, 0.0),
        (JAN[15], 0, 1, 0, 0.0),
    ]


def test_growth_accounting(result):
    assert result(buyers.growth_accounting, days=DayRange(JAN[1], JAN[21])) == [
        (JAN[1], 1, 1, 0, 0, 0, None),
        (JAN[8], 1, 1, 0, 0, 1, 1.0),
        (JAN[15], 2, 0, 1, 1, 0, None),
    ]


def test_cohort_payback(result):
    assert result(buyers.cohort_payback, as_of=day("2024-03-01")) == [
        (JAN[1], 0, 4, 5_000, 300, 90, 4_610 / 4),
        (JAN[1], 1, 4, 1_000, 0, 0, 5_610 / 4),
        (JAN[1], 2, 4, 0, 0, 0, 5_610 / 4),
    ]


def test_first_order_survival(result):
    expected_curve = [
        (0, 4, 1, 0, 0.75),
        (1, 3, 0, 1, 0.75),
        (7, 2, 1, 0, 0.375),
        (12, 1, 0, 1, 0.375),
    ]
    assert_same_rows(
        result(buyers.first_order_survival, as_of=JAN[21]),
        [(JAN[1], *row) for row in expected_curve],
    )


def test_buyer_state_projection(result):
    # Weekly states per member: (active, cooling, active), (prospect, active, active), (prospect, prospect), (prospect).
    states = ("active", "cooling", "lapsed", "prospect")
    weekly_counts = [(2, 0, 0, 2), (2, 1, 0, 1), (2.5, 1, 0, 0.5)]
    expected = [
        (weeks_ahead, *state_count)
        for weeks_ahead, counts in enumerate(weekly_counts)
        for state_count in zip(states, counts, strict=True)
    ]
    assert result(models.buyer_state_projection, as_of=JAN[21])[:12] == expected


def test_point_liability(result):
    assert result(points.point_liability_daily, days=DayRange(JAN[2], JAN[5])) == [
        (JAN[2], 40, 60, 80, 2),
        (JAN[3], 0, 60, 20, 1),
        (JAN[4], 0, -30, 50, 2),
        (JAN[5], 0, 0, 50, 2),
    ]


def test_coupon_liability(result):
    assert result(coupons.coupon_liability_daily, as_of=JAN[4]) == [
        (JAN[1], 350, 0, 0, 0, 350, 2, 1),
        (JAN[2], 27, 300, 20, 0, 57, 2, 1),
        (JAN[3], 0, 0, 0, 50, 7, 1, 0),
        (JAN[4], 0, 0, 0, 0, 7, 1, 0),
    ]


def test_holdout_lift(result):
    expected = [(5, 2, 2, 3, 0, 1.5, 0.5, 3.0), (6, 1, 0, 2, 0, None, None, None)]
    assert_same_rows(result(coupons.coupon_holdout_lift, as_of=JAN[21]), expected)


def test_spend_anomalies(spark, tmp_path):
    # Four weeks of daily spend alternating between 90 and 110 give a median of 100 and a spread of 10.
    amounts = [90, 110] * 14 + [60, 141]
    issued_rows = [
        coupon(day_number, 1, "USED", amount, 1, day_number)
        for day_number, amount in enumerate(amounts, 1)
    ]
    data_dir = write_tables(
        tmp_path, {"coupon": [(1, "any", 5)], "issued_coupon": issued_rows}
    )
    assert collect_sorted_rows(
        coupons.coupon_spend_anomalies(
            spark, data_dir, DayRange.parse("2024-01-29", "2024-01-31")
        )
    ) == [
        (5, day("2024-01-30"), 141, 100.0, 10.0, "high"),
        (5, day("2024-01-31"), 0, 100.0, 10.0, "low"),
    ]
