"""Daily orchestration: run the jobs in the `tracking_job` table sequentially and upsert into their sheets."""

import logging
import time
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, suppress
from dataclasses import astuple, dataclass, fields, replace
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from growthledger.coupons.selection import (
    CouponSelector,
    listed_coupons,
    listed_groups,
    with_selector,
)
from growthledger.functions.days import DayRange
from growthledger.operators.small import create_small_df
from growthledger.plans import jobs
from growthledger.plans.sharing import SharedRows, plan_shared_inputs
from growthledger.sources.tables import Tables
from growthledger.storage.folders import temporary_steps
from growthledger.storage.table import Batch, StoredTable
from growthledger.storage.workbook import WriterId, UnknownSheet, Workbook

log = logging.getLogger(__name__)

# Maps each supported `job_type` value to its job class.
JOB_TYPES = {
    "used_amount": jobs.CouponSpendJob,
    "using_rate": jobs.CouponUsageJob,
    "first_funnel": jobs.FirstOrderFunnelJob,
    "order_funnel": jobs.RepeatOrderFunnelJob,
    "point_spend": jobs.PointSpendJob,
}

_LOG_SCHEMA = (
    "job_name STRING, outcome STRING, started_at TIMESTAMP_NTZ, elapsed_seconds DOUBLE, "
    "error STRING, error_detail STRING, result_days BIGINT, first_day DATE, skipped_headers BIGINT, source STRING"
)


@dataclass(frozen=True)
class JobSettings:
    """Raw, unvalidated job configuration.

    `selector` chooses which coupon list to use, and `source` names tables to read instead of the run's
    defaults. The usage dates add a second step to a point job: the usage rate of grants in that range.
    """

    job_name: str
    job_type: str | None
    sheet_name: str | None
    start_date: str | None
    end_date: str | None
    n_funnel: int | None = None
    selector: str = "none"
    source: str | None = None
    usage_start_date: str | None = None
    usage_end_date: str | None = None


_SETTINGS = {field.name for field in fields(JobSettings)}


@dataclass(frozen=True)
class _LogEntry:
    job_name: str | None
    outcome: str
    started_at: datetime
    elapsed_seconds: float = 0.0
    error: str | None = None
    error_detail: str | None = None
    result_days: int = 0
    first_day: date | None = None
    skipped_headers: int = 0
    source: str | None = None


class InvalidJob(ValueError):
    """Raised when a job's settings are invalid. `code` is the error code written to the run log."""

    def __init__(self, code: str, detail: str):
        super().__init__(detail)
        self.code = code


class UnknownSource(LookupError):
    """Raised when a job references a source that isn't registered with the run."""


def configured_jobs(tables: Tables) -> Iterator[JobSettings]:
    """Load the settings of all jobs in run order. The table may omit columns for optional settings."""
    config_df = with_selector(
        tables.whole("tracking_job").drop("selector"), tables["tracked_coupon"]
    )
    ordered_df = config_df.orderBy("run_order", "job_name").select(
        *_SETTINGS.intersection(config_df.columns)
    )
    return (JobSettings(**row.asDict()) for row in ordered_df.toLocalIterator())


def build_job(
    settings: JobSettings, tables: Tables, job_types: Mapping[str, type] = JOB_TYPES
) -> jobs.ReportJob:
    """Build a job from its settings, raising InvalidJob on the first validation error."""
    job_type = job_types.get(settings.job_type)
    if job_type is None:
        raise InvalidJob(
            "unknown_type",
            f"{settings.job_type!r} is not one of {', '.join(job_types)}",
        )
    days = _parse_day_range(settings.start_date, settings.end_date)
    if job_type in (jobs.CouponSpendJob, jobs.CouponUsageJob):
        return job_type(days, _build_selector(settings, tables["tracked_coupon"]))
    if job_type is jobs.RepeatOrderFunnelJob:
        if settings.n_funnel is None:
            raise InvalidJob("bad_n", "an order funnel needs n_funnel")
        return job_type(days, settings.n_funnel)
    return job_type(days)


def _parse_day_range(start: str | None, end: str | None) -> DayRange:
    try:
        return DayRange.parse(start, end)
    except ValueError as error:
        raise InvalidJob("bad_date", f"{start!r} to {end!r}: {error}") from error


def _build_selector(
    settings: JobSettings, tracked_coupons: DataFrame
) -> CouponSelector:
    if settings.selector == "groups":
        return CouponSelector(
            group_ids=listed_groups(tracked_coupons, settings.job_name)
        )
    if settings.selector == "coupons":
        return CouponSelector(
            coupon_ids=listed_coupons(tracked_coupons, settings.job_name)
        )
    raise InvalidJob("no_selector", "the job lists neither coupons nor groups")


def _error_code(error: Exception) -> str:
    if isinstance(error, InvalidJob):
        return error.code
    return "no_sheet" if isinstance(error, UnknownSheet) else type(error).__name__


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def new_run_name() -> str:
    """Generate a run log name from the current UTC timestamp."""
    return _utc_now().strftime("%Y%m%d-%H%M%S-%f")


class TrackingRun:
    """A resumable run of the configured jobs, or of `job_list` if provided, recorded in `run_log`.

    Resuming from the same log produces the same sheets as an uninterrupted run; a new log starts a new run.
    Completed jobs and jobs with invalid settings are not retried. Jobs that were interrupted or
    failed for any other reason are retried without overwriting cells written by later jobs.

    The start of the run and each failure are logged, and passed to `notify` if provided.
    `overrides` maps job names to setting overrides, such as a `source` or a `classifier`.
    `sources` maps the source names that jobs can reference to their tables.
    `job_types` can register more types: any dataclass that takes a DayRange and has `cells`, like PointUsageJob.
    """

    def __init__(
        self,
        tables: Tables,
        workbook: Workbook,
        run_log: StoredTable,
        notify: Callable[[str], None] | None = None,
        overrides: Mapping[str, Mapping[str, Any]] | None = None,
        job_types: Mapping[str, type] = JOB_TYPES,
        sources: Mapping[str, Tables] | None = None,
        job_list: Sequence[JobSettings] | None = None,
    ):
        self.tables = tables
        self.workbook = workbook
        self.run_log = run_log
        self._notify = notify
        self._overrides = overrides or {}
        self._job_types = job_types
        self._sources = {None: tables, **(sources or {})}
        self._job_list = job_list

    def pending_jobs(self) -> list[tuple[int, JobSettings]]:
        """Return the run-order index and settings of each pending job."""
        all_jobs = (
            configured_jobs(self.tables) if self._job_list is None else self._job_list
        )
        return [
            (index, job)
            for index, job in enumerate(all_jobs)
            if not self.run_log.has_batch(_job_batch(job.job_name))
        ]

    def run(self, max_jobs: int | None = None) -> None:
        """Run the pending jobs, up to `max_jobs` if set. A failed job doesn't stop the others."""
        pending = self.pending_jobs()
        if not self.run_log.exists():
            self._record(_LogEntry(None, "started", _utc_now()))
            self._tell(f"Tracking run started with {len(pending)} jobs")
        with ExitStack() as cleanup:
            shared_inputs = self._shared_rows(pending[:max_jobs], cleanup)
            for index, settings in pending[:max_jobs]:
                self._report(
                    *self._attempt(
                        settings,
                        WriterId(self.run_log.path, index),
                        shared_inputs.get(index),
                    )
                )

    def outcomes(self) -> DataFrame:
        """Return the outcome of the latest attempt for each logged job."""
        latest_attempt = max_by(
            struct("outcome", "error", "result_days", "first_day"), "started_at"
        )
        attempts = self.run_log.read().filter(col("job_name").isNotNull())
        return (
            attempts.groupBy("job_name")
            .agg(latest_attempt.alias("last"))
            .select("job_name", "last.*")
        )

    def _shared_rows(
        self, pending: Sequence[tuple[int, JobSettings]], cleanup: ExitStack
    ) -> dict[int, SharedRows]:
        """Plan the inputs shared by jobs on the same source, keyed by job index."""
        jobs_by_source = defaultdict(dict)
        shared_inputs = {}
        for index, base_settings in pending:
            settings, parameters = self._overridden(base_settings)
            # Ignore build errors here; they are raised again and logged when the job runs.
            with suppress(Exception):
                jobs_by_source[self._source_of(settings)][index] = next(
                    self._halves(settings, parameters)
                )
        for tables, source_jobs in jobs_by_source.items():
            shared_inputs |= plan_shared_inputs(tables, source_jobs, cleanup)
        return shared_inputs

    def _overridden(self, settings: JobSettings) -> tuple[JobSettings, dict[str, Any]]:
        """Return the settings with overrides applied, and the remaining overrides as job class parameters."""
        overrides = self._overrides.get(settings.job_name, {})
        parameters = {name: overrides[name] for name in overrides.keys() - _SETTINGS}
        return (
            replace(
                settings,
                **{name: overrides[name] for name in overrides.keys() & _SETTINGS},
            ),
            parameters,
        )

    def _attempt(
        self, settings: JobSettings, writer_id: WriterId, load_shared: SharedRows | None
    ) -> tuple[_LogEntry, bool]:
        """Run a job. Return its log entry, with the first step's day count, and whether the outcome is terminal."""
        settings, parameters = self._overridden(settings)
        entry = _LogEntry(settings.job_name, "done", _utc_now(), source=settings.source)
        start_time = time.monotonic()
        is_terminal = True
        results = []
        try:
            for job in self._halves(settings, parameters):
                with temporary_steps(self.run_log.spark):
                    tables, shared_df = self._source_of(settings), (
                        load_shared() if load_shared else None
                    )
                    cells = (
                        job.cells(tables)
                        if shared_df is None
                        else job.cells_from(shared_df, tables)
                    )
                    results.append(
                        self.workbook.upsert(
                            settings.sheet_name, cells, author=writer_id
                        )
                    )
        except Exception as error:
            entry = replace(
                entry,
                outcome="failed",
                error=_error_code(error),
                error_detail=str(error),
            )
            is_terminal = isinstance(error, InvalidJob | UnknownSheet)
        if results:
            skipped = sum(result.skipped_headers for result in results)
            entry = replace(
                entry,
                result_days=results[0].days,
                first_day=results[0].first_day,
                skipped_headers=skipped,
            )
        return (
            replace(entry, elapsed_seconds=time.monotonic() - start_time),
            is_terminal,
        )

    def _halves(
        self, settings: JobSettings, parameters: Mapping[str, Any]
    ) -> Iterator[jobs.ReportJob]:
        """Lazily yield the job and its optional usage step, so an error in that step doesn't block the first write."""
        job = replace(build_job(settings, self.tables, self._job_types), **parameters)
        yield job
        if isinstance(job, jobs.PointSpendJob) and (
            settings.usage_start_date or settings.usage_end_date
        ):
            days = _parse_day_range(settings.usage_start_date, settings.usage_end_date)
            yield jobs.PointUsageJob(days.whole_days(), rounded=False)

    def _source_of(self, settings: JobSettings) -> Tables:
        if settings.source not in self._sources:
            raise UnknownSource(f"the run has no source named {settings.source!r}")
        return self._sources[settings.source]

    def _report(self, entry: _LogEntry, is_terminal: bool) -> None:
        self._record(entry, _job_batch(entry.job_name) if is_terminal else None)
        if entry.error:
            self._tell(
                f"Job {entry.job_name} failed with {entry.error}: {entry.error_detail}"
            )
        else:
            log.info(
                "Job %s wrote %d days in %.2f s",
                entry.job_name,
                entry.result_days,
                entry.elapsed_seconds,
            )

    def _record(self, entry: _LogEntry, batch: Batch | None = None) -> None:
        self.run_log.append(
            create_small_df(self.run_log.spark, [astuple(entry)], _LOG_SCHEMA), batch
        )

    def _tell(self, message: str) -> None:
        log.info(message)
        if self._notify is None:
            return
        try:
            self._notify(message)
        except Exception:
            log.exception("could not send the notification %r", message)


def _job_batch(job_name: str) -> Batch:
    return Batch(f"job {job_name}")
