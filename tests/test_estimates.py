"""Compare sketch- and sample-based estimates with exact results. Each SQL query returns the rows outside tolerance."""

import pytest
from growthledger.buyers import queries as buyers
from growthledger.coupons import queries as coupons
from growthledger.coupons.audience import heavy_holders
from tests.support import run_sql


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_query_empty(data_dir, sql, **results):
    assert run_sql(data_dir, sql, **results).to_pylist() == []


def test_active_buyers_are_within_five_percent(spark, data_dir):
    sql = """-- uses: purchase, history_day
        WITH exact AS (
            SELECT report_day, period_days, count(order_id) AS orders, count(DISTINCT user_identifier) AS buyers
            FROM (SELECT *, unnest([30, 90]) AS period_days FROM history_day)
            LEFT JOIN purchase ON order_day > report_day - period_days AND order_day <= report_day GROUP BY ALL)
        FROM exact FULL JOIN result USING (report_day, period_days)
        WHERE order_count IS DISTINCT FROM orders OR abs(approx_buyers - buyers) > greatest(0.05 * buyers, 2)"""
    assert_query_empty(
        data_dir, sql, result=buyers.approx_active_buyers(spark, data_dir)
    )


def test_reach_from_stored_sketches_is_within_five_percent(spark, data_dir):
    sql = """-- uses: issuance, definition
        WITH periods AS (
            SELECT *, unnest(['week', 'month', 'total']) AS grain,
                   unnest([date_trunc('week', issued_day), date_trunc('month', issued_day), NULL]) AS period_start
            FROM issuance JOIN definition USING (coupon_identifier)
            WHERE user_identifier NOTNULL AND coupon_group_identifier NOTNULL
        ), exact AS (
            SELECT coupon_group_identifier, grain, period_start, count(*) AS n, count(DISTINCT user_identifier) AS users
            FROM periods GROUP BY ALL)
        SELECT coupon_group_identifier, grain, period_start FROM (FROM exact UNION ALL BY NAME FROM result) GROUP BY ALL
        HAVING sum(n) IS DISTINCT FROM sum(issued_count)
            OR abs(sum(approx_users) - sum(users)) > greatest(0.05 * sum(users), 2)"""
    assert_query_empty(
        data_dir, sql, result=coupons.approx_coupon_reach(spark, data_dir)
    )


def test_heavy_holders_include_all_frequent_users_and_exclude_infrequent_users(
    spark, data_dir
):
    sql = """-- uses: issuance
        WITH exact AS (
            SELECT date_trunc('month', issued_day)::DATE AS issue_month, user_identifier, count(*) AS n,
                   sum(count(*)) OVER (PARTITION BY issue_month) AS total
            FROM issuance WHERE user_identifier NOTNULL GROUP BY 1, 2)
        FROM exact FULL JOIN result USING (issue_month, user_identifier)
        WHERE if(approx_count IS NULL, n > 0.001 * total,
                 month_total IS DISTINCT FROM total OR n < 0.0005 * total OR abs(approx_count - n) > 0.0005 * total)"""
    assert_query_empty(
        data_dir, sql, result=coupons.approx_heavy_coupon_holders(spark, data_dir)
    )


def test_heavy_holders_are_detected_after_sketch_overflow_and_merge(spark):
    # Of a million coupons, user -1 has a third, user -2 just over 0.1%, user -3 just under 0.05%, the rest one each.
    user_expr = """CASE WHEN id % 3 = 0 THEN -1 WHEN id % 999 = 1 THEN -2 WHEN id % 2007 = 2 THEN -3 ELSE id END"""
    issuances = spark.range(0, 10**6, numPartitions=16).selectExpr(
        f"{user_expr} user_identifier", "DATE '2024' issued_day"
    )
    counts_by_user = {
        row.user_identifier: row.approx_count
        for row in heavy_holders(issuances).collect()
    }
    assert counts_by_user == pytest.approx({-1: 333_334, -2: 1_001}, abs=500)


def test_delay_percentiles_are_within_half_a_percent_in_rank(spark, data_dir):
    sql = """-- uses: redemption, definition
        WITH delays AS (
            SELECT coupon_group_identifier, (epoch_us(used_date) - epoch_us(got_date)) // 1000000 AS delay
            FROM redemption JOIN definition USING (coupon_identifier)
            WHERE got_date <= used_date AND coupon_group_identifier NOTNULL)
        SELECT coupon_group_identifier, q, redemptions
        FROM delays FULL JOIN (SELECT *, unnest([0.5, 0.9, 0.99]) AS q,
                                      unnest([p50_seconds, p90_seconds, p99_seconds]) AS estimate FROM result)
            USING (coupon_group_identifier)
        GROUP BY ALL
        HAVING redemptions IS DISTINCT FROM count(delay) OR NOT bool_or(delay = estimate)
            OR count(*) FILTER (delay < estimate) > (q + 0.005) * count(*) + 1
            OR count(*) FILTER (delay <= estimate) < (q - 0.005) * count(*) - 1"""
    assert_query_empty(
        data_dir, sql, result=coupons.approx_redemption_delay(spark, data_dir)
    )
