"""Synthetic source tables covering the edge cases their schemas allow.

The data has nulls in every nullable column, orphaned foreign keys, and timestamps near business-day
boundaries and outside the usual date range. Each large table is skewed, with a third of its rows on one key.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from growthledger.sources.schemas import SCHEMAS

ROW_COUNT = 12_000
LARGE_INT = 2**62

_BOUNDARY_DATES = (
    "2023-11-30",
    "2023-12-23",
    "2023-12-31",
    "2024-02-29",
    "2024-03-09",
    "2024-06-30",
    "2024-07-14",
)
_NAMES = (
    "Welcome",
    "welcome ",
    "ＴＥＳＴ run",
    "contest",
    "생일 선물",
    "Gift test2",
    "",
    "a.b`c",
    "x" * 3_000,
)
_STATUSES = ("USED",) * 8 + (
    "AVAILABLE",
    "EXPIRED",
    "EXPIRED",
    "REVOKED",
    "PENDING",
    "used",
    "USED ",
    "",
)
_KINDS = ("AUTO", "AUTO", "DOWNLOAD", "CODE", "MANUAL", "manual", " AUTO", "", "goal")
_ARMS = ("TREATED", "TREATED", "TREATED", "HOLDOUT", "holdout", "")
_FUNNEL_METRICS = ["cohort_size", "within_4d", "within_7d", "within_10d", "within_14d"]
_METRICS = ("issued_count", "available_count", "used_count", "user_rate", "use_rate")

_SHEET_COLUMNS = {
    "coupon_spend": ["manual", "premium", "standard"],
    "brand_spend": ["premium"],
    "coupon_usage": [
        f"{label}_{metric}"
        for label in ("manual", "premium", "standard")
        for metric in _METRICS
    ],
    "brand_usage": [
        f"{label}_{metric}" for label in ("premium", "standard") for metric in _METRICS
    ],
    "first_order": _FUNNEL_METRICS[:4],
    "second_order": _FUNNEL_METRICS,
    "third_order": _FUNNEL_METRICS,
    "point_spend": ["used_amount"],
    "spend_by_kind": ["AUTO", "MANUAL", "GIFT"],
    "Odd/name.`s`": ["within_4d", "WITHIN_4D", "a.b", ' "a", 가\r\nb', ""],
    "": ["used_amount"],
}

_JOBS = [
    (
        "coupon_spend",
        1,
        "used_amount",
        "coupon_spend",
        "2024-01-01",
        "2024-06-30",
        None,
    ),
    ("coupon_usage", 2, "using_rate", "brand_usage", "2024-01-01", "2024-06-30", None),
    ("brand_spend", 3, "used_amount", "coupon_spend", "2024-03-01", "2024-03-09", None),
    ("first", 4, "first_funnel", "Odd/name.`s`", "0001-01-01", "9999-12-31", None),
    ("third", 4, "order_funnel", "third_order", "2023-10-01", "2024-07-14", 2),
    ("points b", 5, "point_spend", "", "2024-03-01", "2024-06-30", None),
    ("points a", 5, "point_spend", "", "2024-01-01", "2024-06-30", None),
    ("backwards", 6, "point_spend", "point_spend", "2024-06-30", "2024-01-01", None),
    ("zeroth", 6, "order_funnel", "second_order", "2024-01-01", "2024-06-30", 0),
    ("no type", 7, None, None, None, None, None),
    ("wrong case", 7, "Point_Spend", "point_spend", "2024-01-01", "2024-06-30", None),
    ("loose date", 7, "point_spend", "point_spend", "2024-1-1", "2024-06-30", None),
    (
        "padded date",
        7,
        "point_spend",
        "point_spend",
        "2024-01-01",
        "2024-06-30\n",
        None,
    ),
    ("null ids", 7, "using_rate", None, "2024-01-01", "2024-06-30", None),
    ("no n", 7, "order_funnel", "nowhere", "2024-01-01", "2024-06-30", None),
    ("no sheet", 7, "first_funnel", None, "2024-01-01", "2024-06-30", None),
]


class _RandomValueGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.04 else value

    def one_of(self, values):
        return self.maybe(self.choice(values))

    def mostly_first(self, values):
        return values[0] if self.random() < 0.36 else self.one_of(values)

    def instant(self) -> datetime:
        sample = self.random()
        if sample < 0.1:
            offset = timedelta(
                microseconds=self.choice(
                    [-1_000_001, -1_000_000, -500_000, -1, 0, 0, 1]
                )
            )
            return (
                datetime.fromisoformat(f"{self.choice(_BOUNDARY_DATES)} 15:00") + offset
            )
        if sample < 0.3:
            return datetime(2024, 3, 9) + timedelta(minutes=10 * self.randrange(400))
        if sample < 0.4:
            return datetime(2024, 1, 1) + timedelta(days=14 * self.randrange(12))
        return datetime(2023, 10, 20) + timedelta(
            microseconds=self.randrange(300 * 86_400 * 10**6)
        )

    def time(self) -> datetime | None:
        return self.maybe(self.instant())


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    rng = _RandomValueGenerator(7)
    user_ids = [LARGE_INT + 1, -1, 0, *range(1, 900)]
    coupon_ids = list(range(1, 46))
    issued_ids = [LARGE_INT + i for i in range(ROW_COUNT)]
    grant_ids = list(range(-5, ROW_COUNT // 4))

    def make_coupon_fields() -> tuple:
        issued_at = rng.time()
        used_at = (
            issued_at + timedelta(hours=rng.randrange(-24, 800))
            if issued_at and rng.random() < 0.4
            else rng.time()
        )
        benefit = rng.one_of(
            [-500, 0, 1_000, 2_999, 3_000, 10_000, 20_000, 20_001, 10**12]
        )
        user_id = rng.mostly_first(user_ids)
        min_amount = rng.one_of([0, 15_000])
        return (
            rng.mostly_first(coupon_ids),
            user_id,
            rng.one_of(_STATUSES),
            benefit,
            min_amount,
            issued_at,
            used_at,
        )

    def make_order(order_id: int) -> tuple:
        if order_id % 8 == 0:
            return order_id, user_ids[0], 0, 2, datetime(2024, 3, 10, 2, 30), 700
        kind = rng.one_of([0] * 9 + [1])
        status = rng.one_of([2, 3, 4] * 3 + [1])
        return (
            order_id,
            rng.mostly_first(user_ids),
            kind,
            status,
            rng.time(),
            rng.maybe(rng.randrange(-20, 300) * 100),
        )

    def make_change(change_id: int) -> tuple:
        operation = rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE", "delete"])
        identifier = rng.mostly_first(issued_ids[:1_500]) or -rng.randrange(60)
        changed_at = datetime(2024, 7, 14, 12) + timedelta(hours=rng.randrange(100))
        return (
            change_id,
            operation,
            changed_at,
            identifier,
            *([None] * 7 if operation == "DELETE" else make_coupon_fields()),
        )

    def make_spend() -> tuple:
        if rng.random() < 0.1:
            return grant_ids[0], 100, datetime(2024, 3, 10)
        return (
            rng.mostly_first(grant_ids),
            rng.one_of([-900, -100, 0, 100, 500, 900]),
            rng.time(),
        )

    def make_grant(grant_id: int) -> tuple:
        if grant_id == grant_ids[0]:
            return grant_id, 11, datetime(2024, 3, 5), user_ids[0], 1_000
        return (
            grant_id,
            rng.one_of([11, 11, 1]),
            rng.time(),
            rng.mostly_first(user_ids),
            rng.one_of([-1, 0, 500, 1_000]),
        )

    def make_validity(identifier: int) -> tuple:
        expiry = rng.time()
        return identifier, expiry, rng.choice([None, None, None, expiry, rng.time()])

    changes = [make_change(change_id) for change_id in range(-10, ROW_COUNT * 3 // 4)]
    changes += rng.choices(changes, k=500) + [changes[20]] * 2_000
    rng.shuffle(changes)
    return {
        "app_user": [
            (user_id, rng.one_of([1] * 9 + [2]), rng.time())
            for user_id in user_ids[1:-30]
        ]
        + [(user_ids[0], 1, datetime(2024, 1, 5))],
        "user_order": [make_order(order_id) for order_id in range(-100, ROW_COUNT)],
        "coupon": [(1, "Welcome", 1)]
        + [(c, rng.one_of(_NAMES), rng.one_of(range(8))) for c in coupon_ids[1:-5]],
        "issued_coupon": [
            (
                issued_ids[0],
                1,
                5,
                "USED",
                3_000,
                0,
                datetime(2024, 3, 1),
                datetime(2024, 3, 2),
            )
        ]
        + [(identifier, *make_coupon_fields()) for identifier in issued_ids[1:-200]],
        "coupon_issued_history": [
            (rng.mostly_first(issued_ids), rng.one_of(_KINDS))
            for _ in range(ROW_COUNT * 3 // 2)
        ],
        "issued_coupon_change": changes,
        "point_grant": [make_grant(grant_id) for grant_id in grant_ids[:-100]],
        "point_used_history": [make_spend() for _ in range(ROW_COUNT)],
        "report_cell": [
            (
                sheet,
                date(2023, 12, 20) + timedelta(days=offset),
                header,
                rng.maybe(rng.random()),
            )
            for sheet, headers in _SHEET_COLUMNS.items()
            for offset in range(0, 220, 3)
            for header in [*headers, "goal"]
            if rng.random() < 0.9
        ],
        "tracking_job": _JOBS,
        "tracked_coupon": [
            ("null ids", None, None),
            ("coupon_spend", 7, None),
            ("no such job", 1, 1),
        ]
        + [
            (job, None, group)
            for job in ("coupon_spend", "coupon_usage")
            for group in (0, 1, 1, 2, 3, 4, 99, None)
        ]
        + [
            (job, coupon, None)
            for job in ("brand_spend", "brand_usage")
            for coupon in (*coupon_ids[::2], 1, 999, None)
        ],
        "issued_coupon_validity": [
            make_validity(identifier) for identifier in issued_ids[300:]
        ],
        "campaign_assignment": [
            (
                assignment_id,
                rng.one_of([1, 2, 20, 99]),
                rng.mostly_first(user_ids),
                rng.one_of(_ARMS),
                rng.time(),
            )
            for assignment_id in range(-5, ROW_COUNT // 4)
        ]
        + [(LARGE_INT, 7, user_ids[0], "TREATED", datetime(2024, 6, 30, 15))],
    }


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all source tables as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
