"""Report job types. Each defines a metric and its parameters, and produces the cells of a sheet.

Cells use long format: `report_day`, `header` and `cell_value`. Labels stay in rows and never have to be
collected to build a schema, regardless of their cardinality. Where `days` is optional, None means all days.
Jobs that implement `cells_from` can also read an input shared with other jobs; see `sharing`.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from growthledger.buyers import funnels
from growthledger.coupons import reports
from growthledger.coupons.joins import with_coupon_definition
from growthledger.coupons.labels import TERMS_CLASSIFIER_SQL
from growthledger.coupons.selection import CouponSelector
from growthledger.functions.days import DayRange
from growthledger.operators.classify import Classifier
from growthledger.operators.reshape import unpivot_metrics
from growthledger.points import metrics as points
from growthledger.sources.tables import Tables, get_issuances, get_redemptions
from growthledger.storage.workbook import unpivot_to_cells


class ReportJob(Protocol):
    def cells(self, tables: Tables) -> DataFrame: ...


@dataclass(frozen=True)
class CouponSpendJob:
    """Report the daily redeemed value, with one header per label."""

    days: DayRange | None
    selector: CouponSelector
    classifier: Classifier = TERMS_CLASSIFIER_SQL
    dimension: reports.Dimension | None = None

    def cells(self, tables: Tables) -> DataFrame:
        coupons = self.selector.select(tables.whole("coupon"))
        history = tables.whole("coupon_issued_history")
        redemptions = get_redemptions(tables.whole("issued_coupon"))
        return self._cells_of(
            reports.spend_detail(
                redemptions, coupons, history, self.days, self.dimension
            )
        )

    def cells_from(self, records: DataFrame, tables: Tables) -> DataFrame:
        redemptions = get_redemptions(records).filter(self.days.covers("used_date"))
        return self._cells_of(
            reports.spend_of_records(
                with_coupon_definition(
                    redemptions, self.selector.select(tables["coupon"])
                )
            )
        )

    def _cells_of(self, detail: DataFrame) -> DataFrame:
        by_label = reports.spend_by_label(detail, self.classifier)
        return by_label.select("used_day", "label", "used_amount").toDF(
            "report_day", "header", "cell_value"
        )


@dataclass(frozen=True)
class CouponUsageJob:
    """Report counts and usage rates per issue day, under the headers `<label>_<metric>`."""

    days: DayRange | None
    selector: CouponSelector
    classifier: Classifier = TERMS_CLASSIFIER_SQL
    dimension: reports.Dimension | None = None

    def cells(self, tables: Tables) -> DataFrame:
        coupons = self.selector.select(tables.whole("coupon"))
        history = tables.whole("coupon_issued_history")
        issued_coupons = tables.during(
            self.days and self.days.widened(after=1), "issued_coupon"
        ).whole("issued_coupon")
        issuances = get_issuances(issued_coupons)
        return self._cells_of(
            reports.issuance_detail(
                issuances, coupons, history, self.days, self.dimension
            )
        )

    def cells_from(self, records: DataFrame, tables: Tables) -> DataFrame:
        issuances = get_issuances(records).filter(
            self.days.covers("got_date", close_at_midnight=True)
        )
        return self._cells_of(
            reports.issuance_of_records(
                with_coupon_definition(
                    issuances, self.selector.select(tables["coupon"])
                )
            )
        )

    def _cells_of(self, detail: DataFrame) -> DataFrame:
        by_label = reports.usage_by_label(detail, self.classifier)
        return unpivot_metrics(
            by_label, ["issued_day", "label"], reports.USAGE_METRICS
        ).select(
            col("issued_day").alias("report_day"),
            concat_ws("_", "label", "metric").alias("header"),
            col("value").alias("cell_value"),
        )


@dataclass(frozen=True)
class FirstOrderFunnelJob:
    """Report first-order conversion for daily sign-up cohorts."""

    days: DayRange | None
    horizons: tuple[int, ...] = funnels.FIRST_ORDER_HORIZONS
    keep_empty_cohorts: bool = False

    def cells(self, tables: Tables) -> DataFrame:
        signups = tables.during(self.days, "app_user").signups
        orders = tables.orders
        funnel = funnels.first_order_funnel(
            signups, orders, self.days, self.horizons, self.keep_empty_cohorts
        )
        return unpivot_to_cells(funnel, "cohort_day")


@dataclass(frozen=True)
class RepeatOrderFunnelJob:
    """Report next-order conversion for buyer cohorts defined by the day of their n-th order."""

    days: DayRange | None
    n: int
    horizons: tuple[int, ...] = funnels.REORDER_HORIZONS
    keep_empty_cohorts: bool = False

    def cells(self, tables: Tables) -> DataFrame:
        return self.cells_from(tables.orders, tables)

    def cells_from(self, orders: DataFrame, tables: Tables) -> DataFrame:
        funnel = funnels.repeat_order_funnel(
            orders, self.n, self.days, self.horizons, self.keep_empty_cohorts
        )
        return unpivot_to_cells(funnel, "cohort_day")


@dataclass(frozen=True)
class PointSpendJob:
    """Report campaign points spent per day, under the header `used_amount`."""

    days: DayRange | None
    lookback_days: int = points.LOOKBACK_DAYS

    def cells(self, tables: Tables) -> DataFrame:
        tables = tables.during(
            self.days and self.days.widened(self.lookback_days),
            "point_grant",
            "point_used_history",
        )
        spend = points.daily_spend(
            tables["point_used_history"],
            tables.campaign_grants,
            self.days,
            self.lookback_days,
        )
        return unpivot_to_cells(spend, "used_day")


@dataclass(frozen=True)
class PointUsageJob:
    """Report the fraction of campaign points spent, by grant day, under the header `use_rate`."""

    days: DayRange
    rounded: bool = True

    def cells(self, tables: Tables) -> DataFrame:
        grants = tables.during(self.days, "point_grant").campaign_grants
        rates = points.daily_use_rate(
            grants, tables["point_used_history"], self.days, self.rounded
        )
        return unpivot_to_cells(rates, "grant_day")
