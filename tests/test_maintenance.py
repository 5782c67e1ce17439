"""Test the stored output of maintenance jobs and the safety of reruns and incremental runs."""

import pytest

from growthledger.maintenance import quality, queries
from growthledger.maintenance.backfill import SpendBackfill
from growthledger.maintenance.buyer_state import BuyerState
from growthledger.maintenance.changes import (
    CouponMirror,
    UsageLedger,
    status_history,
    usage_counts,
)
from growthledger.maintenance.snapshot import TIME_COLUMNS, Snapshot
from growthledger.operators.small import create_small_df
from growthledger.sources.replay import InputChanged
from growthledger.sources.schemas import SCHEMAS, SchemaError
from growthledger.sources.tables import Tables
from growthledger.storage.table import Batch, StoredTable
from growthledger.streaming.coupons import build_live_usage
from tests.support import (
    at,
    day,
    collect_sorted_rows,
    settings,
    shuffled_rows,
    create_tables,
)


def coupon(identifier, status="AVAILABLE", got="2024-01-10", used=None):
    return identifier, 1, 1, status, 500, 0, at(got), used and at(used)


def changed_at(change_id):
    return at(f"2024-07-{change_id:02d}")


def update(change_id, *args, **kwargs):
    return change_id, "UPDATE", changed_at(change_id), *coupon(*args, **kwargs)


def delete(change_id, identifier):
    return change_id, "DELETE", changed_at(change_id), identifier, *[None] * 7


@pytest.fixture
def issued(spark):
    return lambda *rows: create_small_df(spark, rows, SCHEMAS["issued_coupon"])


@pytest.fixture
def changes(spark):
    return lambda *rows: create_small_df(spark, rows, SCHEMAS["issued_coupon_change"])


def test_snapshot_load_is_idempotent_and_preserves_rows(spark, small_dir, tmp_path):
    source = Tables.parquet(spark, small_dir)
    snapshot = Snapshot(spark, str(tmp_path))
    snapshot.load(source)
    snapshot.load(source)
    for name in TIME_COLUMNS:
        assert collect_sorted_rows(
            snapshot.in_place_of(create_tables(spark))[name]
        ) == collect_sorted_rows(source[name])
    assert list(tmp_path.glob("user_order/data/*/load_month=2024-03-01/*.parquet"))


def test_snapshot_writes_nothing_if_any_source_schema_is_invalid(spark, tmp_path):
    valid_tables = create_tables(spark)
    with pytest.raises(SchemaError, match="used_point is missing"):
        Snapshot(spark, str(tmp_path)).load(
            Tables(lambda name: valid_tables[name].drop("used_point"))
        )
    assert not list(tmp_path.iterdir())


def test_clean_and_quarantine_tables_preserve_all_coupons(spark, small_dir, tmp_path):
    tables = Tables.parquet(spark, small_dir)
    clean_table, quarantine_table = (
        StoredTable(spark, f"{tmp_path}/{name}") for name in ("clean", "quarantine")
    )
    quality.quarantine_issued_coupons(tables, clean_table, quarantine_table)
    combined_df = clean_table.read().union(
        quarantine_table.read().drop("reason", "failed_checks")
    )
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        tables["issued_coupon"]
    )


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1, 0)])
def test_mirror_merge_is_independent_of_batch_order(
    spark, tmp_path, issued, changes, order
):
    batches = [
        changes(
            update(1, 1, "USED"), delete(2, 2), update(3, 3, "EXPIRED"), delete(4, 99)
        ),
        changes(
            delete(5, 1), update(6, 2, "PENDING"), update(7, 3, None, got="2024-05-01")
        ),
    ]
    mirror = CouponMirror(spark, str(tmp_path))
    for batch_index in order:
        mirror.start_from(issued(coupon(1), coupon(2), coupon(3), coupon(4)))
        mirror.merge(batches[batch_index])
    assert collect_sorted_rows(mirror.read()) == [
        coupon(2, "PENDING"),
        coupon(3, None, got="2024-05-01"),
        coupon(4),
    ]


def test_status_history_closes_interval_on_delete_but_not_on_unchanged_status(
    issued, changes
):
    change_log = changes(
        update(1, 1),
        delete(2, 1),
        delete(3, 1),
        update(4, 1),
        update(5, 1, None),
        update(6, 1, None),
    )
    assert collect_sorted_rows(
        status_history(issued(coupon(1), coupon(2)), change_log.union(change_log))
    ) == [
        (1, 1, "AVAILABLE", None, changed_at(2)),
        (1, 2, "AVAILABLE", changed_at(4), changed_at(5)),
        (1, 3, None, changed_at(5), None),
        (2, 1, "AVAILABLE", None, None),
    ]


def test_restatement_matches_recomputed_counts_and_is_idempotent(
    spark, tmp_path, issued, changes
):
    before_df = issued(
        coupon(1), coupon(2, got="2024-02-10"), coupon(3, got="2024-03-10")
    )
    after_df = issued(coupon(1, "USED"), coupon(3, got="2024-03-10"))
    ledger = UsageLedger(spark, str(tmp_path))
    for _ in range(2):
        ledger.restate(before_df, changes(update(1, 1, "USED"), delete(2, 2)), "july")
        assert collect_sorted_rows(ledger.counts()) == collect_sorted_rows(
            usage_counts(after_df)
        )
        assert collect_sorted_rows(ledger.restated("july")) == [
            (day("2024-01-10"), 1, 1, 1, 0, 1, 0, 500),
            (day("2024-02-10"), 1, 1, 0, 0, 0, 0, 0),
        ]


@pytest.mark.parametrize("names", [("late", "early"), ("early", "late")])
def test_buyer_state_applies_batches_exactly_once_in_any_order(spark, tmp_path, names):
    timestamps_by_batch = {
        "late": ["2024-03-01", "2024-05-01", "2024-04-01"],
        "early": ["2024-01-01", "2024-03-01"],
    }
    for name in (*names, names[0]):
        orders = create_tables(
            spark,
            user_order=[(0, 7, 0, 2, at(ts), 10) for ts in timestamps_by_batch[name]],
        ).orders
        BuyerState(spark, str(tmp_path)).apply(orders, name)
    expected = (
        7,
        *map(at, ["2024-01-01", "2024-03-01", "2024-03-01", "2024-05-01"]),
        5,
        50,
    )
    assert collect_sorted_rows(BuyerState(spark, str(tmp_path)).read()) == [expected]


def test_backfill_skips_completed_months_and_can_reprocess_a_month(spark, tmp_path):
    def create_backfill(records_per_coupon):
        used_timestamps = ["2024-01-31 14:59:59.9", "2024-01-31 15:00", "2024-03-15"]
        tables = create_tables(
            spark,
            coupon=[(1, "any", None)],
            issued_coupon=[
                coupon(identifier, "USED", used=ts)
                for identifier, ts in enumerate(used_timestamps)
            ],
            coupon_issued_history=[(identifier, "AUTO") for identifier in range(3)]
            * records_per_coupon,
        )
        return SpendBackfill(tables, str(tmp_path))

    def read_daily_counts():
        return [
            (str(used_day), count)
            for used_day, _, count, _ in collect_sorted_rows(create_backfill(1).read())
        ]

    create_backfill(1).run(max_months=1)
    assert create_backfill(1).pending_months() == [day("2024-02-01"), day("2024-03-01")]
    create_backfill(2).run()
    assert read_daily_counts() == [
        ("2024-01-31", 1),
        ("2024-02-01", 2),
        ("2024-03-15", 2),
    ]
    create_backfill(3).redo(day("2024-02-01"))
    assert read_daily_counts() == [
        ("2024-01-31", 1),
        ("2024-02-01", 3),
        ("2024-03-15", 2),
    ]


def test_buyer_state_processes_only_appended_rows_regardless_of_partitioning(
    spark, small_dir, tmp_path
):
    orders = Tables.parquet(spark, small_dir)["user_order"]
    state_dir = f"{tmp_path}/state"

    def run_incremental(name, df):
        df.write.parquet(f"{tmp_path}/{name}/user_order.parquet")
        return collect_sorted_rows(
            queries.buyer_state_incremental(spark, f"{tmp_path}/{name}", state_dir)
        )

    # Simulate a run on the first half of the orders that is interrupted after one batch.
    initial_orders = orders.orderBy("order_id").limit(orders.count() // 2)
    partial_state = BuyerState(spark, state_dir)
    batch_name, first_batch = next(
        iter(partial_state.batches_of(Tables(lambda _: initial_orders).orders).items())
    )
    partial_state.apply(first_batch, batch_name)

    assert run_incremental("grown", orders.repartition(7)) == collect_sorted_rows(
        queries.buyer_state_incremental(spark, small_dir)
    )
    with pytest.raises(InputChanged):
        run_incremental("altered", orders.withColumn("amount", orders.amount + 1))


def merge_into_a_mirror(issued, log, folder):
    mirror = CouponMirror(issued.sparkSession, folder)
    mirror.start_from(issued)
    return lambda: mirror.merge(log)


def absorb_into_live_usage(issued, log, folder):
    live_usage = build_live_usage(issued, log, folder)
    return lambda: live_usage.absorb(live_usage.stream, Batch("stream"))


@pytest.mark.parametrize("prepare", [merge_into_a_mirror, absorb_into_live_usage])
def test_small_change_batch_avoids_full_state_rewrite_and_shuffle(
    spark, large_dir, tmp_path, changes, prepare
):
    def get_stored_bytes():
        return sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))

    tables = Tables.parquet(spark, large_dir)
    issued_df = tables["issued_coupon"]
    changes_df = changes(*tables["issued_coupon_change"].sample(0.01, 1).take(100))
    apply_changes = prepare(issued_df, changes_df, str(tmp_path))
    initial_bytes = get_stored_bytes()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), shuffled_rows(
        spark
    ) as shuffle_counts:
        apply_changes()
    assert initial_bytes < get_stored_bytes() < 1.05 * initial_bytes
    assert 0 < sum(shuffle_counts) < 0.01 * issued_df.count()
