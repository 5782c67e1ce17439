"""Read query results over JDBC, in parallel when a partition column is available."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from growthledger.sources.schemas import enforce_schema
from growthledger.storage.table import StoredTable


@dataclass(frozen=True)
class Database:
    """A JDBC URL and the options, such as `user` and `password`, passed to Spark's JDBC source.

    `connections` is the maximum number of parallel reads per query. Each task opens its
    own connection and closes it on completion, so no connection outlives a job.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    fetch_rows: int = 10_000

    def read(
        self, spark: SparkSession, query: str, split_by: str | None = None
    ) -> DataFrame:
        """Return the result of running `query` on the database. Later filters and projections are pushed down.

        If `split_by` names an integer or timestamp column of the result, the read is range-partitioned on it.
        The first and last partitions are unbounded and one includes nulls, so each row is read exactly once.
        """
        subquery = f"({query}) extracted"
        reader = self._reader(spark, subquery)
        unpartitioned_df = reader.load()
        if split_by is None:
            return unpartitioned_df
        # Databases may upper- or lowercase unquoted identifiers. A missing column is left for schema validation to report.
        partition_column = next(
            (
                name
                for name in unpartitioned_df.columns
                if name.lower() == split_by.lower()
            ),
            None,
        )
        bounds_query = f"(SELECT MIN({split_by}) AS lowest, MAX({split_by}) AS highest FROM {subquery}) bounds"
        lower_bound, upper_bound = (
            self._reader(spark, bounds_query).load().first()
            if partition_column
            else (None, None)
        )
        if lower_bound is None:
            return unpartitioned_df
        if isinstance(lower_bound, datetime):
            return reader.jdbc(
                self.url,
                subquery,
                predicates=_partition_predicates(
                    split_by, lower_bound, upper_bound, self.connections
                ),
            )
        return reader.load(
            partitionColumn=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
        )

    def _reader(self, spark: SparkSession, table: str) -> DataFrameReader:
        default_options = {
            "url": self.url,
            "dbtable": table,
            "fetchsize": self.fetch_rows,
            "preferTimestampNTZ": True,
        }
        return spark.read.format("jdbc").options(**{**default_options, **self.options})


def _partition_predicates(
    column: str, lower_bound: datetime, upper_bound: datetime, num_partitions: int
) -> list[str]:
    """Build at most `num_partitions` SQL predicates such that every row matches exactly one.

    Boundaries are truncated to the hour so they stay ordered if the database parses them in a time zone with DST.
    """
    timestamps = (
        lower_bound + (upper_bound - lower_bound) * (i / num_partitions)
        for i in range(1, num_partitions)
    )
    boundaries = sorted(
        {
            f"{{ts '{timestamp.isoformat(' ', 'hours')}:00:00'}}"
            for timestamp in timestamps
        }
    )
    if not boundaries:
        return ["1 = 1"]
    inner_predicates = [
        f"{column} >= {start} AND {column} < {end}"
        for start, end in pairwise(boundaries)
    ]
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]


def extract(
    database: Database,
    query: str,
    schema: str,
    target: StoredTable,
    split_by: str | None = None,
) -> None:
    """Validate the result of `query` against `schema` and overwrite `target` with it."""
    target.overwrite(
        enforce_schema(
            database.read(target.spark, query, split_by), schema, "database query"
        )
    )
