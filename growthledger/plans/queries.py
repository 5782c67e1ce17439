"""Built-in report jobs over the Parquet tables in `data_dir`.

Each job stores its workbook under `store` (a new scratch folder by default), initializing it from the
`report_cell` table if it doesn't exist. Results are read back from storage.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthledger.coupons import reports
from growthledger.coupons.joins import with_issue_kind
from growthledger.coupons.labels import TERMS_CLASSIFIER_SQL, TERM_LABELS
from growthledger.coupons.selection import CouponSelector, listed_coupons, listed_groups
from growthledger.functions.days import DayRange, local_day
from growthledger.functions.measures import horizon_name
from growthledger.operators.calendar import get_day_range
from growthledger.operators.classify import Classifier
from growthledger.periods import POINT_USAGE_PERIOD, REPORTING_PERIOD
from growthledger.plans import jobs
from growthledger.plans.tracking import (
    JobSettings,
    TrackingRun,
    build_job,
    new_run_name,
)
from growthledger.sources.tables import Tables
from growthledger.storage.export import export_sheets, read_sheets
from growthledger.storage.folders import new_scratch_folder
from growthledger.storage.table import StoredTable
from growthledger.storage.workbook import UnknownSheet, Workbook, unpivot_to_cells

log = logging.getLogger(__name__)


def _open(
    spark: SparkSession, data_dir: str, store: str | None
) -> tuple[Tables, Workbook]:
    tables = Tables.parquet(spark, data_dir)
    store = store or new_scratch_folder(spark, "reports")
    return tables, Workbook.starting_from(tables["report_cell"], f"{store}/workbook")


def _write(workbook: Workbook, sheet: str, cells: DataFrame) -> None:
    try:
        workbook.upsert(sheet, cells)
    except UnknownSheet as error:
        log.warning("every header was skipped: %s", error)


def _refresh(
    workbook: Workbook, sheet: str, headers: Sequence[str], cells: DataFrame
) -> DataFrame:
    """Upsert into a sheet's existing columns, then return it with `headers` and `goal` ahead of any other headers."""
    _write(workbook, sheet, cells)
    return workbook.sheet(sheet, [*headers, "goal"])


def _funnel_headers(horizons: Sequence[int]) -> list[str]:
    return ["cohort_size", *map(horizon_name, horizons)]


def _usage_headers(labels: Sequence[str]) -> list[str]:
    return [f"{label}_{metric}" for label in labels for metric in reports.USAGE_METRICS]


def coupon_spend_refresh(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    days: DayRange = REPORTING_PERIOD,
    selector: CouponSelector | None = None,
    classifier: Classifier = TERMS_CLASSIFIER_SQL,
    dimension: reports.Dimension | None = None,
) -> DataFrame:
    """Upsert the tracked groups' redeemed value per day and category into the spend sheet."""
    tables, workbook = _open(spark, data_dir, store)
    selector = selector or CouponSelector(
        group_ids=listed_groups(tables["tracked_coupon"], "coupon_spend")
    )
    job = jobs.CouponSpendJob(days, selector, classifier, dimension)
    return _refresh(workbook, "coupon_spend", TERM_LABELS, job.cells(tables))


def coupon_usage_rate_refresh(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    days: DayRange = REPORTING_PERIOD,
    selector: CouponSelector | None = None,
    classifier: Classifier = TERMS_CLASSIFIER_SQL,
    dimension: reports.Dimension | None = None,
) -> DataFrame:
    """Upsert the tracked groups' counts and usage rates per issue day and category into the usage sheet."""
    tables, workbook = _open(spark, data_dir, store)
    selector = selector or CouponSelector(
        group_ids=listed_groups(tables["tracked_coupon"], "coupon_usage")
    )
    job = jobs.CouponUsageJob(days, selector, classifier, dimension)
    return _refresh(
        workbook, "coupon_usage", _usage_headers(TERM_LABELS), job.cells(tables)
    )


def first_order_funnel_refresh(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    days: DayRange = REPORTING_PERIOD,
) -> DataFrame:
    """Upsert the funnel from sign-up to first order into its sheet."""
    tables, workbook = _open(spark, data_dir, store)
    job = jobs.FirstOrderFunnelJob(days)
    return _refresh(
        workbook, "first_order", _funnel_headers(job.horizons), job.cells(tables)
    )


def repeat_order_funnel_refresh(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    days: DayRange = REPORTING_PERIOD,
    n: int = 1,
    sheet: str = "second_order",
) -> DataFrame:
    """Upsert the funnel from the n-th order to the next into `sheet`."""
    tables, workbook = _open(spark, data_dir, store)
    job = jobs.RepeatOrderFunnelJob(days, n)
    return _refresh(workbook, sheet, _funnel_headers(job.horizons), job.cells(tables))


def point_spend_refresh(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    days: DayRange = REPORTING_PERIOD,
) -> DataFrame:
    """Upsert the campaign points spent per day into the point sheet."""
    tables, workbook = _open(spark, data_dir, store)
    return _refresh(
        workbook, "point_spend", ["used_amount"], jobs.PointSpendJob(days).cells(tables)
    )


def point_usage_rate_refresh(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    days: DayRange = REPORTING_PERIOD,
) -> DataFrame:
    """Upsert both the daily spend and the usage rate per grant day into the point sheet."""
    tables, workbook = _open(spark, data_dir, store)
    workbook.upsert(
        "point_spend", jobs.PointSpendJob(days).cells(tables), new_headers=["use_rate"]
    )
    return _refresh(
        workbook,
        "point_spend",
        ["used_amount", "use_rate"],
        jobs.PointUsageJob(days).cells(tables),
    )


def point_campaign_run(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    days: DayRange = REPORTING_PERIOD,
    usage_days: DayRange | None = POINT_USAGE_PERIOD,
) -> DataFrame:
    """Run the point job in a TrackingRun: spend for `days`, and unrounded usage rates for grants in `usage_days`."""
    store = store or new_scratch_folder(spark, "reports")
    tables, workbook = _open(spark, data_dir, store)
    job = JobSettings(
        "point campaign", "point_spend", "point_spend", str(days.start), str(days.end)
    )
    if usage_days:
        job = replace(
            job,
            usage_start_date=str(usage_days.start),
            usage_end_date=str(usage_days.end),
        )
        workbook.add_headers(job.sheet_name, ["use_rate"])
    TrackingRun(
        tables,
        workbook,
        StoredTable(spark, f"{store}/runs/{new_run_name()}"),
        job_list=[job],
    ).run()
    return workbook.sheet(job.sheet_name, ["used_amount", "use_rate", "goal"])


def report_upsert_discovered_labels(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert spend for each issue kind found in the data into a sheet that has columns for only some kinds."""
    tables, workbook = _open(spark, data_dir, store)
    records = with_issue_kind(
        tables.redemptions, tables["coupon_issued_history"].dropna(subset="issue_kind")
    )
    cells = (
        records.groupBy("used_day", "issue_kind")
        .agg(F.sum("benefit"))
        .toDF("report_day", "header", "cell_value")
    )
    _write(workbook, "spend_by_kind", cells)
    return workbook.grid("spend_by_kind")


def brand_spend_upsert(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    days: DayRange | None = None,
) -> DataFrame:
    """Upsert the brand coupon spend matrix into a sheet that only tracks premium coupons."""
    tables, workbook = _open(spark, data_dir, store)
    coupons = CouponSelector(
        listed_coupons(tables["tracked_coupon"], "brand_spend")
    ).select(tables["coupon"])
    detail = reports.spend_detail(
        tables.redemptions, coupons, tables["coupon_issued_history"], days
    )
    matrix = reports.spend_matrix(detail, labels=TERM_LABELS)
    return _refresh(
        workbook, "brand_spend", ["premium"], unpivot_to_cells(matrix, "used_day")
    )


def brand_usage_upsert(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    days: DayRange | None = None,
) -> DataFrame:
    """Upsert the brand coupon usage matrix into a sheet that has no columns for manual coupons."""
    tables, workbook = _open(spark, data_dir, store)
    coupons = CouponSelector(
        listed_coupons(tables["tracked_coupon"], "brand_usage")
    ).select(tables["coupon"])
    detail = reports.issuance_detail(
        tables.issuances, coupons, tables["coupon_issued_history"], days
    )
    matrix = reports.usage_matrix(detail, labels=TERM_LABELS)
    return _refresh(
        workbook,
        "brand_usage",
        _usage_headers(["premium", "standard"]),
        unpivot_to_cells(matrix, "issued_day"),
    )


def third_order_upsert(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    days: DayRange | None = None,
) -> DataFrame:
    """Upsert the funnel from second to third order into its sheet."""
    tables, workbook = _open(spark, data_dir, store)
    job = jobs.RepeatOrderFunnelJob(days, n=2)
    return _refresh(
        workbook, "third_order", _funnel_headers(job.horizons), job.cells(tables)
    )


def point_history_refresh(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    days: DayRange | None = None,
) -> DataFrame:
    """Backfill the point sheet, over the full history by default, using an ad hoc job built from JobSettings."""
    tables, workbook = _open(spark, data_dir, store)
    if days is None:
        timestamps = (
            tables["point_used_history"]
            .select("created_date")
            .union(tables.campaign_grants.select("date"))
        )
        # A configured range excludes the last fraction of a second, so extend it by one day.
        days = get_day_range(timestamps, local_day("created_date")).widened(after=1)
    settings = JobSettings(
        "point history", "point_spend", "point_spend", str(days.start), str(days.end)
    )
    return _refresh(
        workbook,
        settings.sheet_name,
        ["used_amount"],
        build_job(settings, tables).cells(tables),
    )


def _create_tracking_run(spark: SparkSession, data_dir: str, store: str) -> TrackingRun:
    return TrackingRun(
        *_open(spark, data_dir, store), StoredTable(spark, f"{store}/run_log")
    )


def tracking_run(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Run every configured job, continuing after failures, and return each job's outcome."""
    run = _create_tracking_run(
        spark, data_dir, store or new_scratch_folder(spark, "reports")
    )
    run.run()
    return run.outcomes()


def tracking_run_resume(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Run half of the jobs, resume the rest from persisted state alone, and return all non-null cells."""
    store = store or new_scratch_folder(spark, "reports")
    initial_run = _create_tracking_run(spark, data_dir, store)
    initial_run.run(max_jobs=len(initial_run.pending_jobs()) // 2)
    resumed_run = _create_tracking_run(spark, data_dir, store)
    resumed_run.run()
    return resumed_run.workbook.all_cells().dropna(subset="cell_value")


def report_sheet_export(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each sheet as CSV to `<output_dir>/current` (under `store` by default) and read the cells back."""
    store = store or new_scratch_folder(spark, "reports")
    _, workbook = _open(spark, data_dir, store)
    output_dir = output_dir or f"{store}/export"
    export_sheets(workbook.all_cells(), output_dir)
    return read_sheets(spark, output_dir)
