"""Incremental daily aggregates over mutable state, such as a user's first order or a coupon's status.

Built-in streaming aggregations don't support retractions. Here a late row can also retract a count
or move it to another day, and there is no watermark to limit how late it can arrive.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from growthledger.functions.measures import sum_columns
from growthledger.operators.reshape import union_by_name
from growthledger.storage.facts import FactTable
from growthledger.storage.folders import staged
from growthledger.storage.table import Batch, StoredTable
from growthledger.streaming.live import LiveTable


class IncrementalRollup:
    """Incrementally maintains `report(fold(all facts so far))` in a stored table.

    `facts` is a stream of records keyed by `key`. `fold` reduces facts to the few rows needed per key,
    preserving the schema. `report` aggregates reduced facts into a day column, a count, and further
    measures that are additive across keys; a day is dropped when its count falls to 0.

    Each micro-batch is reduced before the shuffle, so hot keys don't cause skew. Only the keys in
    the batch are looked up. Their report is computed with and without the new facts, and the delta
    is applied to the totals.
    """

    def __init__(
        self,
        facts: DataFrame,
        folder: str,
        key: str,
        fold: Callable[[DataFrame], DataFrame],
        report: Callable[[DataFrame], DataFrame],
    ):
        self._stream = facts
        self._folder = folder
        self._fold = fold
        self._report = report
        self._facts = FactTable(facts.sparkSession, f"{folder}/facts", key, fold)
        self._facts.create(facts)
        self._totals = StoredTable(facts.sparkSession, f"{folder}/totals")
        self._totals.create(report(self._facts.read()).schema)

    def start_from(self, initial_facts: DataFrame) -> None:
        """Bootstrap from already reduced facts that precede the stream. Subsequent calls are no-ops."""
        self._totals.overwrite(self._report(initial_facts), Batch("start"))
        self._facts.start_from(initial_facts)

    def live(
        self, finalize: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> LiveTable:
        """Return the totals as a live table. `finalize` adds non-additive measures, such as rates, on read."""
        return LiveTable(
            self._stream,
            self._folder,
            self._absorb,
            self._facts.has_batch,
            lambda: finalize(self._totals.read()),
        )

    def _absorb(self, batch_df: DataFrame, batch: Batch) -> None:
        """Process a micro-batch. Totals are committed first, so a retry still has the old facts to compare against."""
        with staged(self._fold(batch_df)) as new_facts:
            with staged(self._facts.about(new_facts)) as old_facts:
                self._totals.overwrite(self._totals_after(old_facts, new_facts), batch)
            self._facts.add(new_facts, batch)
        self._totals.expire()

    def _totals_after(self, old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
        before = self._report(self._fold(old_facts))
        after = self._report(self._fold(old_facts.unionByName(new_facts)))
        day_col, *measures = before.columns
        retractions = before.withColumns({name: -col(name) for name in measures})
        totals = (
            union_by_name(self._totals.read(), after, retractions)
            .groupBy(day_col)
            .agg(*sum_columns(*measures))
        )
        return totals.filter(col(measures[0]) != 0).to(self._totals.read().schema)
