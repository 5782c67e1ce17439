"""Streaming tests that add input manually and check results after each batch and after a crash at each step."""

import shutil
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from growthledger.coupons.labels import make_name_classifier
from growthledger.operators.small import create_small_df
from growthledger.sources.replay import InputChanged
from growthledger.sources.schemas import SCHEMAS
from growthledger.sources.tables import Rules
from growthledger.statements import statement_for
from growthledger.storage import facts
from growthledger.storage.table import StoredTable
from growthledger.streaming import buyers, coupons, points, queries
from tests.support import (
    assert_same_table,
    at,
    day,
    collect_sorted_rows,
    run_sql,
    create_tables,
)

RULES = Rules()


class StreamingSource:
    """A Parquet-backed streaming source that tests can append rows to."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.schema = SCHEMAS[name]
        self.path = folder / name
        self.path.mkdir()
        self.stream = spark.readStream.schema(self.schema).parquet(str(self.path))

    def add(self, *rows):
        create_small_df(self.spark, rows, self.schema).coalesce(1).write.mode(
            "append"
        ).parquet(str(self.path))


@pytest.fixture
def feed(spark, tmp_path):
    return lambda name: StreamingSource(spark, tmp_path, name)


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/live"


def current(pipeline):
    pipeline.catch_up()
    return collect_sorted_rows(pipeline.read())


def order(time, user_id=1):
    return 0, user_id, 0, 2, at(f"2024-{time}"), 10


def redeemed(identifier, time="2024-03-01 00:14:59"):
    return identifier, 1, 1, "USED", 500, 0, at("2024-02-01"), at(time)


def test_first_order_funnel_handles_order_arriving_before_signup(feed, folder):
    users = feed("app_user")
    orders = feed("user_order")
    pipeline = buyers.live_first_order_funnel(
        RULES.signups(users.stream), RULES.orders(orders.stream), folder
    )
    orders.add(order("03-09"))
    assert current(pipeline) == []
    users.add((1, 1, at("2024-03-01")))
    assert current(pipeline) == [(day("2024-03-01"), 1, 0, 0, 1)]
    orders.add(order("03-02"))
    assert current(pipeline) == [(day("2024-03-01"), 1, 1, 1, 1)]


def test_late_order_reassigns_buyer_and_removes_empty_cohort(feed, folder, monkeypatch):
    monkeypatch.setattr(facts, "WRITES_PER_COMPACTION", 1)
    orders = feed("user_order")
    pipeline = buyers.live_repeat_order_funnel(RULES.orders(orders.stream), 2, folder)
    orders.add(order("03-10"), order("03-20"), order("05-01"))
    assert current(pipeline) == [(day("2024-03-20"), 1, 0, 0, 0, 0)]
    orders.add(order("03-07"))
    assert current(pipeline) == [(day("2024-03-10"), 1, 0, 0, 1, 1)]
    orders.add(order("01-01"))
    assert current(pipeline) == [(day("2024-03-07"), 1, 1, 1, 1, 1)]


def test_late_order_merges_two_sessions(feed, folder):
    orders = feed("user_order")
    pipeline = buyers.build_live_order_sessions(RULES.orders(orders.stream), folder)
    orders.add(order("01-20"), order("02-17"), order("03-02 00:00:00.000001"))
    assert len(current(pipeline)) == 3
    orders.add(order("02-03"))
    last_order_at = at("2024-03-02 00:00:00.000001")
    assert current(pipeline) == [
        (1, at("2024-01-20"), at("2024-02-17"), 3, 30),
        (1, last_order_at, last_order_at, 1, 10),
    ]


def test_new_orders_do_not_rewrite_old_session_files(feed, folder):
    orders = feed("user_order")
    pipeline = buyers.build_live_order_sessions(RULES.orders(orders.stream), folder)
    orders.add(order("01-05"), order("03-01"))
    pipeline.catch_up()
    old_files = set(pipeline.read().inputFiles())
    orders.add(order("03-15"))
    assert [session[3] for session in current(pipeline)] == [1, 2]
    assert old_files and old_files < set(pipeline.read().inputFiles())


def test_usage_retracts_deleted_rows_and_ignores_stale_changes(spark, feed, folder):
    changes = feed("issued_coupon_change")
    pipeline = coupons.build_live_usage(
        create_tables(spark, issued_coupon=[redeemed(1)])["issued_coupon"],
        changes.stream,
        folder,
    )
    assert collect_sorted_rows(pipeline.read()) == [
        (day("2024-02-01"), 1, 0, 1, 0, 0, 1.0)
    ]
    changes.add((9, "DELETE", at("2024-07-15"), 1, *[None] * 7))
    assert current(pipeline) == []
    changes.add((8, "UPDATE", at("2024-07-16"), *redeemed(1)))
    assert current(pipeline) == []


def test_change_log_deduplicates_within_and_across_batches(feed, folder):
    changes = feed("issued_coupon_change")
    pipeline = coupons.build_live_change_log(changes.stream, folder)
    first, second = (
        (sequence_number, "UPDATE", at("2024-07-15 15:00"), *redeemed(1))
        for sequence_number in (1, 2)
    )
    for batch in ([first, first], [second], [first]):
        changes.add(*batch)
        pipeline.catch_up()
    assert [row[:2] for row in collect_sorted_rows(pipeline.read())] == [
        (1, day("2024-07-16")),
        (2, day("2024-07-16")),
    ]


def test_running_stream_updates_old_windows_with_late_data(spark, feed, folder):
    issued = feed("issued_coupon")
    pipeline = coupons.build_live_burn_rate(
        issued.stream, create_tables(spark, coupon=[(1, "any", 5)])["coupon"], folder
    )
    query = pipeline.start(every="100 milliseconds")
    try:
        for batch in (
            [redeemed(1), redeemed(2, "2024-07-01")],
            [redeemed(3, "2024-03-01 00:15")],
        ):
            issued.add(*batch)
            query.processAllAvailable()
    finally:
        query.stop()
    assert [row[2] for row in collect_sorted_rows(pipeline.read())] == [
        1,
        2,
        2,
        2,
        1,
        1,
        1,
        1,
        1,
    ]


def test_resume_fails_when_checkpoint_is_missing(feed, folder):
    orders = feed("user_order")
    orders.add(order("03-01"))
    buyers.build_live_order_sessions(RULES.orders(orders.stream), folder).catch_up()
    shutil.copytree(
        folder, f"{folder}-copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(FileNotFoundError, match="not its checkpoint"):
        buyers.build_live_order_sessions(
            RULES.orders(orders.stream), f"{folder}-copy"
        ).catch_up()


def crash_before_commit(run_stream, monkeypatch, after_writes):
    """Run the stream and simulate a crash after `after_writes` table writes, before Spark commits the batch."""
    original_replace = StoredTable.replace
    write_counter = count(1)

    def replace_then_crash(*args):
        original_replace(*args)
        if next(write_counter) == after_writes:
            raise OSError("the process died")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the process died"
    ):
        patch.setattr(StoredTable, "replace", replace_then_crash)
        run_stream()


@pytest.mark.parametrize("after_writes", [1, 2])
def test_rollup_recovers_from_crash_between_writes_without_loss_or_duplicates(
    feed, folder, monkeypatch, after_writes
):
    spends = feed("point_used_history")
    grants = feed("point_grant")

    def build_pipeline():
        return points.live_spend(
            spends.stream, RULES.campaign_grants(grants.stream), folder
        )

    spends.add((1, 100, at("2024-03-09")), (1, 7, at("2024-03-10")))
    assert current(build_pipeline()) == []
    spends.add((1, 100, at("2024-03-09")))
    grants.add((1, 11, at("2024-03-01"), 1, 500))
    crash_before_commit(build_pipeline().catch_up, monkeypatch, after_writes)
    assert current(build_pipeline()) == [(day("2024-03-09"), 2, 200)]


@pytest.mark.parametrize("report", ["spend", "burn rate"])
def test_running_totals_recover_from_crash_after_write(
    spark, feed, folder, monkeypatch, report
):
    issued = feed("issued_coupon")
    tables = create_tables(
        spark, coupon=[(1, "any", 5)], coupon_issued_history=[(1, "AUTO"), (2, "AUTO")]
    )
    if report == "spend":
        pipeline = coupons.build_live_spend(
            issued.stream, tables["coupon"], tables["coupon_issued_history"], folder
        )
    else:
        pipeline = coupons.build_live_burn_rate(issued.stream, tables["coupon"], folder)
    issued.add(redeemed(1))
    crash_before_commit(pipeline.catch_up, monkeypatch, after_writes=1)
    assert {row[2:] for row in current(pipeline)} == {(1, 500)}
    issued.add(redeemed(2))
    assert {row[2:] for row in current(pipeline)} == {(2, 1_000)}


def test_streaming_classifier_receives_same_rows_as_batch_classifier(
    spark, feed, folder
):
    issued = feed("issued_coupon")
    tables = create_tables(
        spark,
        coupon=[(1, "Welcome!", 5)],
        coupon_issued_history=[(1, "AUTO"), (2, "AUTO")],
    )
    classifier = make_name_classifier(one_off_benefit=500)
    pipeline = coupons.build_live_spend(
        issued.stream,
        tables["coupon"],
        tables["coupon_issued_history"],
        folder,
        classifier,
    )
    issued.add(redeemed(1))
    assert current(pipeline) == [(day("2024-03-01"), "one_off", 1, 500)]
    issued.add(redeemed(2))
    assert current(pipeline) == [(day("2024-03-01"), "welcome", 2, 1_000)]


def test_interrupted_replay_resumes_only_with_unchanged_input(
    spark, small_dir, medium_dir, folder, monkeypatch
):
    query = queries.stream_buyer_spells
    crash_before_commit(
        lambda: query(spark, small_dir, folder), monkeypatch, after_writes=2
    )
    assert_same_table(
        query(spark, small_dir, folder), run_sql(small_dir, statement_for(query))
    )
    with pytest.raises(InputChanged):
        query(spark, medium_dir, folder)
