"""Property tests comparing metrics with plain Python references on random events with ties and boundary timestamps."""

from collections import defaultdict
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from growthledger.buyers.funnels import repeat_order_funnel
from growthledger.coupons.audience import redemption_bursts
from growthledger.coupons.orders import attribute_to_orders
from growthledger.points.metrics import overdrafts
from tests.support import at, collect_sorted_rows, create_tables

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)

MIDNIGHT = at("2024-02-29 15:00")


def event_histories(step: timedelta, owners: int = 5):
    """Return a strategy for lists of (id, owner, timestamp) rows on a `step` grid, offset by up to one microsecond."""
    timestamps = st.sampled_from(
        [
            MIDNIGHT + n * step + timedelta(microseconds=offset)
            for n in range(10)
            for offset in (0, -1, 1)
        ]
    )
    rows = st.lists(
        st.tuples(st.integers(1, owners), timestamps), min_size=25, max_size=60
    )
    return rows.map(
        lambda events: [(event_id, *row) for event_id, row in enumerate(events)]
    )


def group_times_by_owner(events):
    times = defaultdict(list)
    for _, owner, time in sorted(events, key=lambda row: row[2]):
        times[owner].append(time)
    return dict(sorted(times.items()))


def orders(events):
    return [(order_id, user_id, 0, 2, time, 100) for order_id, user_id, time in events]


def redemptions(events):
    return [
        (redemption_id, 1, user_id, "USED", 5, 0, None, time)
        for redemption_id, user_id, time in events
    ]


@few_examples
@given(event_histories(timedelta(days=5), owners=15), st.integers(1, 3))
def test_repeat_order_funnel(spark, events, n):
    gaps_by_cohort = defaultdict(list)
    for times in group_times_by_owner(events).values():
        days = [(time + timedelta(hours=9)).date() for time in times]
        if len(days) >= n:
            gaps_by_cohort[days[n - 1]].append(
                (days[n] - days[n - 1]).days if len(days) > n else float("inf")
            )
    expected = [
        (
            day,
            len(gaps),
            *[sum(gap <= horizon for gap in gaps) for horizon in (4, 7, 10, 14)],
        )
        for day, gaps in sorted(gaps_by_cohort.items())
        if min(gaps) <= 4
    ]
    assert (
        collect_sorted_rows(
            repeat_order_funnel(
                create_tables(spark, user_order=orders(events)).orders, n
            )
        )
        == expected
    )


@few_examples
@given(event_histories(timedelta(hours=8)))
def test_redemption_bursts(spark, events):
    expected = []
    for user_id, times in group_times_by_owner(events).items():
        counts = [
            sum(start <= time < start + timedelta(hours=24) for time in times)
            for start in times
        ]
        if (peak := max(counts)) >= 4:
            expected.append(
                (user_id, times[counts.index(peak)], peak, 5 * peak, len(times))
            )
    assert (
        collect_sorted_rows(
            redemption_bursts(
                create_tables(spark, issued_coupon=redemptions(events)).redemptions
            )
        )
        == expected
    )


@few_examples
@given(
    event_histories(timedelta(seconds=600), owners=9),
    event_histories(timedelta(seconds=600), owners=9),
)
def test_order_attribution(spark, redemption_events, order_events):
    def find_nearest_order_id(user_id, time):
        candidates = [
            (abs(time - ordered_at), ordered_at, order_id)
            for order_id, buyer_id, ordered_at in order_events
            if buyer_id == user_id
        ]
        return min(
            (order for order in candidates if order[0] <= timedelta(seconds=600)),
            default=[None],
        )[-1]

    tables = create_tables(
        spark,
        issued_coupon=redemptions(redemption_events),
        user_order=orders(order_events),
    )
    attributed_df = attribute_to_orders(tables.redemptions, tables.orders).select(
        "identifier", "order_id"
    )
    assert collect_sorted_rows(attributed_df) == [
        (redemption_id, find_nearest_order_id(user_id, time))
        for redemption_id, user_id, time in redemption_events
    ]


@few_examples
@given(
    event_histories(timedelta(0)),
    st.lists(st.sampled_from([None, -2, 1, 2]), min_size=60, max_size=60),
)
def test_overdrafts(spark, events, points):
    spends = [(grant_id, points[event_id], time) for event_id, grant_id, time in events]
    expected = []
    for grant_id, times in group_times_by_owner(events).items():
        grant_spends, grant_amount = [
            spend for spend in spends if spend[0] == grant_id
        ], grant_id - 2
        running_totals = [
            sum(used or 0 for _, used, time in grant_spends if time <= as_of)
            for as_of in times
        ]
        if overdraft_times := [
            as_of
            for as_of, total in zip(times, running_totals, strict=True)
            if total > grant_amount
        ]:
            expected.append(
                (
                    grant_id,
                    grant_amount,
                    overdraft_times[0],
                    max(running_totals),
                    running_totals[-1],
                    len(grant_spends) - len(set(grant_spends)),
                )
            )
    grants = [(grant_id, 1, None, None, grant_id - 2) for grant_id in range(1, 6)]
    tables = create_tables(spark, point_grant=grants, point_used_history=spends)
    assert (
        collect_sorted_rows(
            overdrafts(tables["point_grant"], tables["point_used_history"])
        )
        == expected
    )
