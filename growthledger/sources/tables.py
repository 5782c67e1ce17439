"""Source tables and the business events derived from them. Every metric is built on these DataFrames."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructType

from growthledger.functions.days import DayRange, local_day
from growthledger.operators.skew import join_lookup
from growthledger.sources.database import Database
from growthledger.sources.schemas import SCHEMAS, enforce_schema

# Spends have no primary key, and partitioning by grant id would read all of a hot grant's rows over one connection.
SPLIT_COLUMNS = {"point_used_history": "created_date"}


@dataclass(frozen=True)
class Rules:
    """Business rules, expressed as SQL predicates over the source system's numeric codes."""

    member: str = "level = 1"
    qualifying_order: str = "kind = 0 AND status > 1"
    campaign_grant: str = "status = 11"

    def members(self, users: DataFrame) -> DataFrame:
        """Ordinary accounts: `user_identifier`, `signup_at` and `signup_day`, both null if unknown."""
        return users.filter(self.member).select(
            col("identifier").alias("user_identifier"),
            col("created_date").alias("signup_at"),
            local_day("created_date").alias("signup_day"),
        )

    def signups(self, users: DataFrame) -> DataFrame:
        """Return the members with a non-null sign-up timestamp."""
        return self.members(users).filter("signup_at IS NOT NULL")

    def orders(self, orders: DataFrame, keep_undated: bool = False) -> DataFrame:
        """Return the qualifying orders with a non-null user, adding `order_day`."""
        not_null_filter = "user_identifier IS NOT NULL" + (
            "" if keep_undated else " AND created_date IS NOT NULL"
        )
        return (
            orders.filter(self.qualifying_order)
            .filter(not_null_filter)
            .select("order_id", "user_identifier", "created_date", "amount")
            .withColumn("order_day", local_day("created_date"))
        )

    def campaign_grants(self, grants: DataFrame) -> DataFrame:
        """Return the campaign point grants."""
        return grants.filter(self.campaign_grant)


def get_redemptions(issued_coupons: DataFrame) -> DataFrame:
    """Return the used coupons with a non-null redemption timestamp, adding `used_day`."""
    return issued_coupons.filter(
        "status = 'USED' AND used_date IS NOT NULL"
    ).withColumn("used_day", local_day("used_date"))


def get_issuances(issued_coupons: DataFrame) -> DataFrame:
    """Return the issued coupons with a non-null issue timestamp, adding `issued_day`."""
    return issued_coupons.filter("got_date IS NOT NULL").withColumn(
        "issued_day", local_day("got_date")
    )


def join_spends_to_grants(spends: DataFrame, grants: DataFrame) -> DataFrame:
    """The dated spends from `grants`, with their `used_day` and the grant's `user_identifier` and `grant_day`."""
    grant_lookup = grants.select(
        col("identifier").alias("accumulated_point_id"),
        "user_identifier",
        local_day("date").alias("grant_day"),
    )
    dated_spends = spends.filter("created_date IS NOT NULL").withColumn(
        "used_day", local_day("created_date")
    )
    return join_lookup(dated_spends, grant_lookup, "accumulated_point_id")


class Tables:
    """A catalog of source tables, each validated against its declared schema on first access.

    A date-partitioned source can provide `load_days` to read only the partitions covering a date range.
    """

    def __init__(
        self,
        load: Callable[[str], DataFrame],
        rules: Rules | None = None,
        load_days: Callable[[str, DayRange], DataFrame] | None = None,
    ):
        self.rules = rules or Rules()
        self._load = cache(load)
        self._load_days = load_days
        self._checked: dict[str, DataFrame] = {}

    @classmethod
    def parquet(
        cls, spark: SparkSession, folder: str, rules: Rules | None = None
    ) -> "Tables":
        """Create a catalog of tables stored at `<folder>/<name>.parquet`, each a file or a folder of files."""
        return cls(lambda name: spark.read.parquet(f"{folder}/{name}.parquet"), rules)

    def with_database(
        self,
        spark: SparkSession,
        database: Database,
        queries: Mapping[str, str],
        split_by: Mapping[str, str | None] | None = None,
    ) -> "Tables":
        """Return a catalog that loads each table named in `queries` by running its query on `database`.

        Reads are partitioned on the column given in `split_by`, falling back to SPLIT_COLUMNS; it need not be
        in the declared schema. Tables listed in neither are partitioned on their first column if it is a BIGINT.
        """
        partition_columns = {**SPLIT_COLUMNS, **(split_by or {})}

        def load_table(name: str) -> DataFrame:
            if name not in queries:
                return self._load(name)
            first_field = StructType.fromDDL(SCHEMAS[name])[0]
            partition_column = partition_columns.get(
                name, first_field.name if first_field.dataType == LongType() else None
            )
            return database.read(spark, queries[name], partition_column)

        return Tables(load_table, self.rules)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._checked:
            self._checked[name] = enforce_schema(self._load(name), SCHEMAS[name], name)
        return self._checked[name]

    def whole(self, name: str) -> DataFrame:
        """Return a table including its undeclared source columns, for use in caller-defined expressions."""
        return enforce_schema(self._load(name), SCHEMAS[name], name, keep_others=True)

    def during(self, days: DayRange | None, *names: str) -> "Tables":
        """Return a catalog in which rows created outside `days` may be pruned from the named tables."""
        if days is None or self._load_days is None:
            return self
        return Tables(
            lambda name: (
                self._load_days(name, days) if name in names else self._load(name)
            ),
            self.rules,
        )

    @property
    def members(self) -> DataFrame:
        return self.rules.members(self["app_user"])

    @property
    def signups(self) -> DataFrame:
        return self.rules.signups(self["app_user"])

    @property
    def orders(self) -> DataFrame:
        return self.rules.orders(self["user_order"])

    @property
    def issuances(self) -> DataFrame:
        return get_issuances(self["issued_coupon"])

    @property
    def redemptions(self) -> DataFrame:
        return get_redemptions(self["issued_coupon"])

    @property
    def campaign_grants(self) -> DataFrame:
        return self.rules.campaign_grants(self["point_grant"])

    @property
    def campaign_spends(self) -> DataFrame:
        return join_spends_to_grants(self["point_used_history"], self.campaign_grants)
