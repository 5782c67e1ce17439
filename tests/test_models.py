"""Validate models against held-out outcomes and brute-force results, and check for data leakage."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from growthledger.coupons.performance import daily_group_spend
from growthledger.models import (
    forecasts,
    markov,
    propensity,
    queries,
    recommendations,
    uplift,
)
from growthledger.models.segments import SEGMENT_FEATURES, segment_buyers
from growthledger.operators.small import create_small_df
from growthledger.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    assert_same_table,
    at,
    day,
    collect_sorted_rows,
    run_sql,
    create_tables,
)

PROPENSITIES = {
    "first_order_propensity": (
        0.55,
        """-- uses: signup_lag
        SELECT user_identifier, coalesce(lag_days <= 10, false) AS converted FROM signup_lag
        WHERE coalesce(lag_days > 0, true) AND cohort_day BETWEEN '2024-05-11' AND '2024-07-04'""",
    ),
    "reorder_propensity": (
        0.64,
        """-- uses: sequenced_purchase
        SELECT order_id, coalesce(days_to_next <= 14, false) AS reordered FROM sequenced_purchase
        WHERE order_day BETWEEN '2024-05-15' AND '2024-06-30'""",
    ),
    "coupon_redemption_propensity": (
        0.70,
        """-- uses: issuance, redemption
        SELECT identifier, coalesce(used_day - issued_day <= 14, false) AS redeemed
        FROM issuance LEFT JOIN redemption USING (identifier) WHERE issued_day BETWEEN '2024-05-15' AND '2024-06-30'""",
    ),
}


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def altered(tables, **transforms):
    """Return the tables with the given transforms, keyed by table name, applied."""
    return Tables(
        lambda name: tables[name].transform(transforms.get(name, lambda df: df))
    )


@pytest.mark.parametrize(
    "examples_of",
    [
        propensity.first_order_examples,
        lambda t: propensity.reorder_examples(t.orders),
        propensity.redemption_examples,
    ],
    ids=["first order", "reorder", "redemption"],
)
def test_features_do_not_leak_future_data_or_coupon_usage(
    spark, awkward_dir, examples_of
):
    def collect_features(tables):
        examples = examples_of(tables)
        return collect_sorted_rows(
            examples.rows.where("day <= '2024-03-09'").drop(examples.outcome)
        )

    full_tables = Tables.parquet(spark, awkward_dir)
    cutoff_ts = "'2024-03-09 15:00:00'"
    usage_overrides = {"status": lit("AVAILABLE"), "used_date": lit(None)}
    point_in_time_tables = altered(
        full_tables,
        app_user=lambda df: df.where(f"created_date < {cutoff_ts}"),
        user_order=lambda df: df.where(f"created_date < {cutoff_ts}"),
        point_grant=lambda df: df.where(f"date < {cutoff_ts}"),
        issued_coupon=lambda df: df.where(f"got_date < {cutoff_ts}").withColumns(
            usage_overrides
        ),
    )
    assert collect_features(full_tables) == collect_features(point_in_time_tables) != []


def test_buyer_value_forecast_beats_naive_baseline(spark, medium_dir):
    forecast = queries.buyer_value_forecast(spark, medium_dir)
    sql = """-- uses: purchase
        SELECT user_identifier,
               coalesce(sum(amount) FILTER (order_day BETWEEN '2024-03-25' AND '2024-05-19'), 0)::BIGINT past_revenue,
               coalesce(sum(amount) FILTER (order_day BETWEEN '2024-05-20' AND '2024-07-14'), 0)::BIGINT actual_revenue
        FROM purchase WHERE user_identifier IN (SELECT identifier FROM app_user WHERE level = 1)
        GROUP BY 1 HAVING min(order_day) <= '2024-05-19'"""
    assert_same_table(forecast.drop("predicted_revenue"), run_sql(medium_dir, sql))
    _, baseline, actual, predicted = np.array(
        collect_sorted_rows(forecast), dtype=float
    ).T
    assert (
        predicted.min() >= 0
        and np.abs(predicted - actual).mean() < np.abs(baseline - actual).mean()
    )
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)


@pytest.mark.parametrize("size", ["medium_dir", "large_dir"])
def test_spend_forecast_beats_seasonal_naive_baseline(spark, request, size):
    data_dir = request.getfixturevalue(size)
    sql = """-- uses: redemption, definition
        WITH spend AS (
            SELECT coupon_group_identifier AS grp, used_day, sum(benefit) AS amount
            FROM redemption JOIN definition USING (coupon_identifier) GROUP BY ALL)
        SELECT count(*) = 14 * (SELECT count(DISTINCT grp) FROM spend WHERE used_day <= '2024-06-30') AS complete,
               bool_and(actual_amount = coalesce(now.amount, 0) AND coalesce(forecast_amount, -1) >= 0) AS sound,
               sum(abs(forecast_amount - actual_amount)) < sum(abs(coalesce(was.amount, 0) - actual_amount)) AS better
        FROM result
        LEFT JOIN spend now ON now.grp = coupon_group_identifier AND now.used_day = forecast_day
        LEFT JOIN spend was ON was.grp = coupon_group_identifier
            AND was.used_day = DATE '2024-06-23' + isodow(forecast_day)::INT"""
    assert collect_sorted_rows(
        run_sql(data_dir, sql, result=queries.coupon_spend_forecast(spark, data_dir))
    ) == [(True,) * 3]


def test_forecasts_and_recommendations_ignore_data_after_cutoff(
    spark, awkward_dir, tmp_path
):
    cutoff = day("2024-05-19")
    cutoff_ts = "'2024-05-19 15:00:00'"

    def train_and_predict(tables, model_path):
        forecasts.train_buyer_value(
            tables.members, tables.orders, cutoff, 56, model_path
        )
        value_df = forecasts.forecast_buyer_value(
            tables.members, tables.orders, cutoff, 56, model_path
        )
        spend_df = forecasts.forecast_group_spend(
            daily_group_spend(tables.redemptions, tables["coupon"]), cutoff
        )
        recommendations_df = recommendations.recommend_groups(
            tables.redemptions, tables["coupon"], cutoff
        )
        return (
            collect_sorted_rows(value_df.drop("actual_revenue"))
            + collect_sorted_rows(spend_df.drop("actual_amount"))
            + collect_sorted_rows(recommendations_df)
        )

    full_tables = Tables.parquet(spark, awkward_dir)
    point_in_time_tables = altered(
        full_tables,
        user_order=lambda df: df.where(f"created_date < {cutoff_ts}"),
        issued_coupon=lambda df: df.where(f"used_date < {cutoff_ts}"),
    )
    assert_same_rows(
        train_and_predict(full_tables, f"{tmp_path}/whole"),
        train_and_predict(point_in_time_tables, f"{tmp_path}/cut"),
    )


def test_segments_are_compact_and_assign_buyers_to_nearest_centroid(spark, medium_dir):
    result = queries.buyer_clusters(spark, medium_dir)
    sql = """-- uses: buyer_profile
        SELECT * REPLACE (greatest(monetary, 0) AS monetary),
               (SELECT count(*) FROM issued_coupon WHERE user_identifier = b.user_identifier AND status = 'USED')
                   AS coupons_used
        FROM buyer_profile b"""
    assert_same_table(result.drop("segment"), run_sql(medium_dir, sql))
    buyers = result.toPandas()
    log_features = np.log1p(buyers[list(SEGMENT_FEATURES)].to_numpy(float))
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    labels = buyers.segment.to_numpy()
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.4 * (
        scaled_features**2
    ).sum()


def test_identical_buyers_share_one_segment(spark, tmp_path):
    tables = create_tables(
        spark, user_order=[(user, user, 0, 2, at("2024-03-01"), 100) for user in (1, 2)]
    )
    segments_df = segment_buyers(
        tables.orders, tables["issued_coupon"], day("2024-03-02"), f"{tmp_path}/model"
    )
    assert collect_sorted_rows(segments_df) == [
        (1, 1, 1, 100, 0, 0),
        (2, 1, 1, 100, 0, 0),
    ]


def test_recommendations_exclude_used_groups_and_beat_popularity_baseline(
    spark, large_dir
):
    sql = """-- uses: redemption, definition
        WITH used AS (
            SELECT user_identifier, coupon_group_identifier, min(used_day) <= '2024-05-31' AS known
            FROM redemption JOIN definition USING (coupon_identifier)
            WHERE user_identifier NOTNULL AND coupon_group_identifier NOTNULL GROUP BY ALL
        ), candidates AS (
            SELECT user_identifier, coupon_group_identifier, known IS NOT NULL AS hit,
                   row_number() OVER (PARTITION BY user_identifier ORDER BY users DESC, coupon_group_identifier) AS rank
            FROM (SELECT DISTINCT user_identifier FROM used WHERE known)
            CROSS JOIN (SELECT coupon_group_identifier, count(*) AS users FROM used WHERE known GROUP BY 1)
            LEFT JOIN used USING (user_identifier, coupon_group_identifier) WHERE known IS NOT TRUE
        ), placed AS (
            FROM result QUALIFY place = row_number() OVER (
                PARTITION BY user_identifier ORDER BY score DESC, coupon_group_identifier))
        SELECT count(*) FILTER (rank <= 3) AS due, count(score) AS sound, (SELECT count(*) FROM result) AS returned,
               count(place) FILTER (hit) AS hits, count(*) FILTER (hit AND rank <= 3) AS popular_hits
        FROM candidates LEFT JOIN placed USING (user_identifier, coupon_group_identifier)"""
    result = queries.coupon_group_recommendations(spark, large_dir)
    [(expected_count, valid_count, actual_count, hits, baseline_hits)] = (
        collect_sorted_rows(run_sql(large_dir, sql, result=result))
    )
    assert expected_count == valid_count == actual_count and hits > baseline_hits


def test_recommends_all_candidates_when_fewer_than_limit(spark):
    interactions = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1)]
    tables = create_tables(
        spark,
        coupon=[(group, "any", group) for group in (1, 2, 3)],
        issued_coupon=[
            (0, group, user, "USED", 1, 0, None, at("2024-01-01"))
            for user, group in interactions
        ],
    )
    recommendations_df = recommendations.recommend_groups(
        tables.redemptions, tables["coupon"], day("2024-01-01")
    )
    assert collect_sorted_rows(recommendations_df.drop("score")) == [
        (2, 1, 3),
        (3, 1, 2),
        (3, 2, 3),
    ]


def test_adjusted_rates_match_direct_least_squares_solution(spark, data_dir):
    sql = """SELECT user_identifier, coupon_identifier, coalesce(status = 'USED', false)::INT
                   FROM issued_coupon WHERE user_identifier NOTNULL AND coupon_identifier NOTNULL"""
    users, coupons, used = (
        column.to_numpy() for column in run_sql(data_dir, sql).columns
    )
    coupon_ids, coupon_idx = np.unique(coupons, return_inverse=True)
    user_idx = len(coupon_ids) + np.unique(users, return_inverse=True)[1]
    normal_matrix = 10 * np.eye(user_idx.max() + 1)
    rhs = np.zeros(user_idx.max() + 1)
    for row_idx in (coupon_idx, user_idx):
        np.add.at(rhs, row_idx, used - used.mean())
        for col_idx in (coupon_idx, user_idx):
            np.add.at(normal_matrix, (row_idx, col_idx), 1)
    expected_rates = (
        used.mean() + np.linalg.solve(normal_matrix, rhs)[: len(coupon_ids)]
    )

    actual_ids, counts, rates, adjusted_rates = zip(
        *collect_sorted_rows(queries.coupon_adjusted_use_rate(spark, data_dir)),
        strict=True,
    )
    assert list(actual_ids) == list(coupon_ids) and list(counts) == list(
        np.bincount(coupon_idx)
    )
    assert rates == pytest.approx(np.bincount(coupon_idx, used) / counts)
    assert adjusted_rates == pytest.approx(expected_rates, abs=0.0005)


def collect_group_uplift(spark, num_members, orders, issued_coupons, as_of):
    tables = create_tables(
        spark,
        app_user=[(user, 1, at("2024-01-01")) for user in range(num_members)],
        user_order=orders,
        coupon=[(group, "any", group) for group in (1, 2)],
        issued_coupon=issued_coupons,
        coupon_issued_history=[(row[0], "AUTO") for row in issued_coupons] * 2,
    )
    sources = (
        tables.signups,
        tables.orders,
        tables.issuances,
        tables["coupon"],
        tables["coupon_issued_history"],
    )
    return (
        uplift.group_uplift(*sources, as_of)
        .orderBy("coupon_group_identifier")
        .collect()
    )


@pytest.mark.parametrize("issued_at", [at("2024-03-04"), at("2024-03-07 08:30")])
def test_uplift_recovers_known_effect_despite_selection_bias(spark, issued_at):
    # Synthetic data: group 1 adds an order for half its recipients; group 2 targets frequent buyers and has no effect.
    rng = random.Random(1)
    orders, issued_coupons = [], []
    for user in range(4_000):
        is_frequent = user % 4 == 0
        weeks = [
            week
            for week in range(-4, 2)
            for _ in range(2)
            if rng.random() < (0.8 if is_frequent else 0.03)
        ]
        for group, issue_probability in ((1, 0.25), (2, 0.7 if is_frequent else 0.05)):
            if rng.random() < issue_probability:
                converted = group == 1 and rng.random() < 0.5
                weeks += [1] * converted
                issued_coupons.append(
                    (
                        len(issued_coupons),
                        group,
                        user,
                        "USED" if converted else "EXPIRED",
                        300,
                        0,
                        issued_at,
                        None,
                    )
                )
        orders += [
            (0, user, 0, 2, issued_at + timedelta(weeks=week), 10) for week in weeks
        ]
    effective_group, targeted_group = collect_group_uplift(
        spark, 4_000, orders, issued_coupons, issued_at.date() + timedelta(days=13)
    )
    true_effect = sum(row[3] == "USED" for row in issued_coupons)
    assert effective_group.recipients == sum(row[1] == 1 for row in issued_coupons)
    assert (
        abs(effective_group.extra_orders - true_effect)
        < 3 * effective_group.standard_error
        < 0.25 * true_effect
    )
    assert effective_group.cost_per_extra_order == pytest.approx(300, rel=0.2)
    assert (
        abs(targeted_group.extra_orders)
        < 3 * targeted_group.standard_error
        < 0.1 * targeted_group.observed_orders
    )
    assert (
        collect_group_uplift(
            spark, 4_000, orders, issued_coupons, issued_at.date() + timedelta(days=12)
        )
        == []
    )


@pytest.mark.parametrize("hours_earlier", [72, 1])
def test_uplift_does_not_attribute_orders_placed_before_issuance(spark, hours_earlier):
    # Synthetic data: members order at random. Recipients also order once shortly before their coupon is issued.
    rng = random.Random(2)
    thursday = at("2024-03-07 08:30")
    orders = [
        (0, rng.randrange(6_000), 0, 2, thursday + timedelta(rng.uniform(-40, 20)), 10)
        for _ in range(12_000)
    ]
    orders += [
        (0, user, 0, 2, thursday - timedelta(hours=hours_earlier), 10)
        for user in range(1_000)
    ]
    issued_coupons = [
        (user, 1, user, "EXPIRED", 300, 0, thursday, None) for user in range(1_000)
    ]
    (effect,) = collect_group_uplift(
        spark, 6_000, orders, issued_coupons, day("2024-03-27")
    )
    assert (
        effect.recipients == 1_000
        and abs(effect.extra_orders) < 3 * effect.standard_error < 150
    )


def test_post_purchase_coupon_uplift_uses_other_buyers_as_controls(spark):
    # Synthetic data: recent buyers reorder the next week, with or without the coupon; other members never order.
    thursday = at("2024-03-07 08:30")
    orders = [
        (0, user, 0, 2, thursday - timedelta(hours=1 if user < 100 else 72), 10)
        for user in range(200)
    ]
    orders += [
        (0, user, 0, 2, thursday + timedelta(weeks=1), 10) for user in range(200)
    ]
    issued_coupons = [
        (user, 1, user, "EXPIRED", 300, 0, thursday, None) for user in range(100)
    ]
    (effect,) = collect_group_uplift(
        spark, 1_000, orders, issued_coupons, day("2024-03-27")
    )
    assert (effect.recipients, effect.observed_orders, effect.extra_orders) == (
        100,
        100,
        0,
    )


def test_retraining_into_existing_store_matches_fresh_model(spark, small_dir, tmp_path):
    store_dir = str(tmp_path)
    queries.first_order_propensity(spark, small_dir, store_dir, as_of=day("2024-05-01"))
    retrained_rows = collect_sorted_rows(
        queries.first_order_propensity(spark, small_dir, store_dir)
    )
    assert_same_rows(
        retrained_rows,
        collect_sorted_rows(queries.first_order_propensity(spark, small_dir)),
    )


def test_recommendations_scale_to_thousands_of_groups(spark):
    # For each pair of groups, three users redeem both and a fourth user redeems only the first.
    interactions = [
        (4 * pair + user, 2 * pair + offset)
        for pair in range(2_500)
        for user in range(4)
        for offset in (0, 1)
    ]
    interactions = [
        (user, group) for user, group in interactions if user % 4 or group % 2 == 0
    ]
    tables = create_tables(
        spark,
        coupon=[(group, "any", group) for group in range(5_000)],
        issued_coupon=[
            (0, group, user, "USED", 1, 0, None, at("2024-01-01"))
            for user, group in interactions
        ],
    )
    rows = collect_sorted_rows(
        recommendations.recommend_groups(
            tables.redemptions, tables["coupon"], day("2024-01-01")
        )
    )
    assert len(rows) == 3 * 10_000 and {
        (user, group) for user, _, group, _ in rows
    }.isdisjoint(interactions)
    assert all(
        group == user // 2 + 1
        for user, rank, group, _ in rows
        if rank == 1 and user % 4 == 0
    )


def test_removal_effects_scale_to_thousands_of_groups(spark):
    # The groups form a cycle. Each has one start, one transition to the next group and one conversion.
    transitions = [
        ((None, group, None), (group, (group + 1) % 5_000, None), (group, None, True))
        for group in range(5_000)
    ]
    schema = (
        "previous LONG, coupon_group_identifier LONG, converted BOOLEAN, steps LONG"
    )
    effects = markov.removal_effects(
        create_small_df(
            spark, [(*step, 1) for steps in transitions for step in steps], schema
        )
    )
    assert_same_rows(
        collect_sorted_rows(effects),
        [(group, 2, 2 / 5_000, 1 / 5_000) for group in range(5_000)],
    )
