"""Tests for randomly assigning users to trial arms."""

import math
from collections import Counter

from growthledger.coupons.queries import campaign_holdout_draw
from growthledger.coupons.trials import assign_arms
from growthledger.storage.table import StoredTable
from tests.support import assert_same_table, collect_sorted_rows, run_sql


def held_out(assignments_df):
    return {
        user_id
        for user_id, _, arm in collect_sorted_rows(assignments_df)
        if arm == "HOLDOUT"
    }


def is_about_one_fifth(sample, population):
    return (
        abs(len(sample & population) - len(population) / 5)
        <= 2 * math.sqrt(len(population)) + 4
    )


def test_holds_out_one_fifth_of_unassigned_members_per_stratum(spark, medium_dir):
    expected_sql = """-- uses: purchase
        SELECT identifier AS user_identifier,
               least((SELECT count(*) FROM purchase WHERE purchase.user_identifier = identifier), 3)::INT AS stratum
        FROM app_user ANTI JOIN campaign_assignment a
            ON a.user_identifier = identifier AND coupon_group_identifier = 20
        WHERE level = 1"""
    assignments_df = campaign_holdout_draw(spark, medium_dir)
    assert_same_table(assignments_df.drop("arm"), run_sql(medium_dir, expected_sql))
    stratum_by_user = dict(collect_sorted_rows(assignments_df.drop("arm")))
    holdout_ids = held_out(assignments_df)
    assert Counter(map(stratum_by_user.get, holdout_ids)) == {
        stratum: n // 5 for stratum, n in Counter(stratum_by_user.values()).items()
    }
    user_ids = list(stratum_by_user)
    assert is_about_one_fifth(holdout_ids, set(user_ids[::2])) and is_about_one_fifth(
        holdout_ids, set(user_ids[: len(user_ids) // 2])
    )


def test_assignment_is_deterministic_per_group_and_seed_and_preserves_existing_arms(
    spark, tmp_path
):
    def assign(table_name, num_users=2_000, group_id=1, seed=0, num_partitions=1):
        candidates_df = (
            spark.range(num_users)
            .selectExpr("id AS user_identifier", "0 AS stratum")
            .repartition(num_partitions)
        )
        return assign_arms(
            candidates_df,
            StoredTable(spark, f"{tmp_path}/{table_name}"),
            group_id,
            0.2,
            seed,
        )

    initial_holdout = held_out(assign("a"))
    assert (
        held_out(assign("b", num_partitions=5))
        == initial_holdout
        == held_out(assign("a", seed=9))
    )
    assert is_about_one_fifth(
        held_out(assign("a", group_id=2)), initial_holdout
    ) and is_about_one_fifth(held_out(assign("c", seed=1)), initial_holdout)
    expanded_df = assign("a", num_users=2_507)
    assert (
        expanded_df.count() == 2_507
        and len(held_out(expanded_df)) == 501
        and initial_holdout < held_out(expanded_df)
    )
