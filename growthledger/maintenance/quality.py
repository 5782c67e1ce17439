"""Data quality checks for source table issues that silently distort the reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, isnull, lit, when

from growthledger.coupons.joins import with_record_count
from growthledger.coupons.measures import REPORTED_STATUSES, is_used
from growthledger.functions.measures import total
from growthledger.operators.reshape import union_by_name
from growthledger.operators.skew import join_lookup
from growthledger.sources.tables import Tables
from growthledger.storage.folders import staged
from growthledger.storage.table import StoredTable

VALID_STATUSES = (*REPORTED_STATUSES, "REVOKED", "PENDING")


def _count_violations(
    df: DataFrame, rows_checked: Column, violations: Mapping[str, Column]
) -> DataFrame:
    counts = df.agg(
        rows_checked.alias("rows_checked"),
        *[count.alias(name) for name, count in violations.items()],
    )
    return counts.unpivot("rows_checked", list(violations), "check_name", "violations")


def _run_row_checks(df: DataFrame, **checks: str) -> DataFrame:
    """Count the rows that match each check's SQL failure condition."""
    return _count_violations(
        df,
        F.count("*"),
        {name: count_if(expr(condition)) for name, condition in checks.items()},
    )


def _check_duplicates(
    check_name: str, df: DataFrame, condition: str = "TRUE"
) -> DataFrame:
    """Count the exact duplicate rows that match the SQL `condition`, excluding each first occurrence."""
    row_counts = df.groupBy(df.columns).agg(F.count("*").alias("copies"))
    return _count_violations(
        row_counts,
        total("copies"),
        {check_name: total(col("copies") - 1, expr(condition))},
    )


def _join_parent(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, *columns: Column
) -> DataFrame:
    """Left join the parent's `columns` on `foreign_key`, adding a `known` flag that is null for unmatched rows."""
    lookup = parent_df.select(
        col("identifier").alias(foreign_key), lit(True).alias("known"), *columns
    )
    return join_lookup(df, lookup, foreign_key, "left")


def audit(tables: Tables) -> DataFrame:
    """Run the source checks and return the number of rows checked and violations found for each."""
    users = tables["app_user"]
    orders = tables["user_order"].select("user_identifier", "created_date")
    history = tables["coupon_issued_history"]
    spends = tables["point_used_history"]
    return union_by_name(
        _run_row_checks(users, user_no_date="created_date IS NULL"),
        _run_row_checks(
            _join_parent(
                orders, "user_identifier", users, col("created_date").alias("signup_at")
            ),
            order_no_user="user_identifier IS NULL",
            order_no_date="created_date IS NULL",
            order_unknown_user="user_identifier IS NOT NULL AND known IS NULL",
            order_before_signup="created_date < signup_at",
        ),
        _check_duplicates(
            "order_sent_twice",
            orders,
            "user_identifier IS NOT NULL AND created_date IS NOT NULL",
        ),
        _run_row_checks(
            _join_parent(history, "issued_coupon_identifier", tables["issued_coupon"]),
            history_orphan="known IS NULL",
        ),
        _check_duplicates("history_repeated", history),
        _run_row_checks(
            _join_parent(
                spends,
                "accumulated_point_id",
                tables["point_grant"],
                col("date").alias("granted_at"),
            ),
            spend_orphan="known IS NULL",
            spend_before_grant="created_date < granted_at",
        ),
        _check_duplicates("spend_repeated", spends),
    ).select("check_name", "rows_checked", "violations")


def validate_issued_coupons(tables: Tables) -> DataFrame:
    """Return every issued coupon with its `failed_checks` count and its first failed check as `reason`."""
    issued = tables["issued_coupon"]
    joined = _join_parent(
        issued, "coupon_identifier", tables["coupon"]
    ).withColumnRenamed("known", "known_coupon")
    joined = _join_parent(
        joined, "user_identifier", tables["app_user"]
    ).withColumnRenamed("known", "known_user")
    status = col("status")
    used_date = col("used_date")
    failure_conditions = {
        "unknown_coupon": isnull("known_coupon"),
        "unknown_user": isnull("known_user"),
        "no_issue_date": isnull("got_date"),
        "bad_status": status.isNull() | ~status.isin(*VALID_STATUSES),
        "bad_benefit": isnull("benefit") | (col("benefit") <= 0),
        "bad_use_date": is_used()
        & (used_date.isNull() | (used_date < col("got_date"))),
        "no_history": col("records") == 0,
        "many_histories": col("records") > 1,
    }
    return with_record_count(joined, tables["coupon_issued_history"]).select(
        *issued.columns,
        coalesce(
            *[when(condition, name) for name, condition in failure_conditions.items()]
        ).alias("reason"),
        sum(
            when(condition, 1).otherwise(0) for condition in failure_conditions.values()
        ).alias("failed_checks"),
    )


def quarantine_issued_coupons(
    tables: Tables, clean: StoredTable, quarantine: StoredTable
) -> None:
    """Write valid issued coupons to `clean` and all others, with their failure reason, to `quarantine`."""
    with staged(validate_issued_coupons(tables)) as validated:
        clean.overwrite(
            validated.filter("failed_checks = 0").drop("reason", "failed_checks")
        )
        quarantine.overwrite(validated.filter("failed_checks > 0"))
