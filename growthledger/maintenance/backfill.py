"""Resumable backfill of the full history of daily coupon spend."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from growthledger.coupons.joins import GROUP_KEY, join_definitions_and_history
from growthledger.coupons.measures import spend_measures
from growthledger.functions.days import DayRange, month_of
from growthledger.sources.tables import Tables
from growthledger.storage.folders import staged
from growthledger.storage.table import Batch, StoredTable

_SCHEMA = f"used_month DATE, used_day DATE, {GROUP_KEY} BIGINT, used_count BIGINT, used_amount BIGINT"


class SpendBackfill:
    """Backfills the table at `path` with spend per day and coupon group, one business month at a time.

    Each month's rows and its completion marker are committed atomically.
    """

    def __init__(self, tables: Tables, path: str):
        self._tables = tables
        self._redemptions = tables.redemptions.withColumn(
            "used_month", month_of("used_day")
        )
        self._table = StoredTable(
            self._redemptions.sparkSession, path, partition_by="used_month"
        )
        self._table.create(StructType.fromDDL(_SCHEMA))

    def pending_months(self) -> list[date]:
        """Return the months that have redemptions but haven't been backfilled yet, oldest first."""
        months = self._table.partitions_of(self._redemptions)
        return sorted(
            month for month in months if not self._table.has_batch(_month_batch(month))
        )

    def run(self, max_months: int | None = None, months_per_pass: int = 6) -> None:
        """Backfill all pending months, or only the next `max_months`.

        Issuance records have no date, so each pass may need a full scan of them. Processing several
        months per pass amortizes that cost, and an interruption loses at most one pass of work.
        """
        pending = self.pending_months()[:max_months]
        for start in range(0, len(pending), months_per_pass):
            months = pending[start : start + months_per_pass]
            with staged(self._spend_in(months)) as spend:
                for month in months:
                    self._table.replace(
                        [month],
                        spend.filter(col("used_month") == month),
                        _month_batch(month),
                    )

    def redo(self, month: date) -> None:
        """Recompute and overwrite only the partition for `month`, given as the first day of the month."""
        self._table.replace([month], self._spend_in([month]))

    def read(self) -> DataFrame:
        """Return the rows of all months backfilled so far."""
        return self._table.read().drop("used_month")

    def _spend_in(self, months: Sequence[date]) -> DataFrame:
        first, last = months[0], months[-1]
        date_range = DayRange(
            first,
            last.replace(day=monthrange(last.year, last.month)[1]),
            strict_days=True,
        )
        redemptions = self._redemptions.filter(date_range.covers("used_date"))
        history = self._tables["coupon_issued_history"]
        records = join_definitions_and_history(
            redemptions, self._tables["coupon"], history, by_date=True
        )
        return records.groupBy("used_month", "used_day", GROUP_KEY).agg(
            *spend_measures()
        )


def _month_batch(month: date) -> Batch:
    return Batch(f"month {month}")
