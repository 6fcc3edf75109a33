"""Skew-resistant ordered window functions that spread hot keys across tasks.

``Window.partitionBy(key).orderBy(...)`` sorts all rows of a key in a single task. A timeline range-partitions
the rows of hot keys into blocks of roughly equal size. Each window is evaluated within one block and seeded
with a summary of the key's preceding blocks. There is one summary per hot key and block, so their number is
bounded by the shuffle partition count, not the data volume. Without hot keys, this reduces to a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    get,
    lag,
    last,
    lit,
    max_by,
    reverse,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from matchlytics.operators.balance import find_hot_keys
from matchlytics.operators.selection import top_k_per_group
from matchlytics.scratch import materialize

BLOCK_COLUMN = "_block"
CARRY_COLUMN = "_carry"
UNSPLIT_BLOCK = -1


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Create with :meth:`of`, add window columns, then read :attr:`rows`."""

    blocks: DataFrame
    key: str
    order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        drawn_from: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline from ``df``. ``order`` must uniquely order the distinct rows of each key.

        If ``df`` is expensive to compute, pass its source table as ``drawn_from`` to detect hot keys there instead.
        """
        unsplit_df = df.withColumn(BLOCK_COLUMN, lit(UNSPLIT_BLOCK))
        hot_keys = find_hot_keys(df if drawn_from is None else drawn_from, key)
        if not hot_keys:
            return cls(unsplit_df, key, tuple(order))
        is_hot = col(key).isin(hot_keys).eqNullSafe(True) | (
            col(key).isNull() & lit(None in hot_keys)
        )
        # Range boundaries are sampled, so materialize the blocks once to keep them consistent across later steps.
        split_df = (
            df.filter(is_hot)
            .repartitionByRange(key, *order)
            .withColumn(BLOCK_COLUMN, spark_partition_id())
        )
        return cls(
            unsplit_df.filter(~is_hot).unionByName(materialize(split_df)),
            key,
            tuple(order),
        )

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(BLOCK_COLUMN)

    def with_sums_before(self, **amounts: Column) -> Timeline:
        """Add a running sum of each named amount over the key's preceding rows, or 0 if there are none."""
        block_totals_df = self._per_block(
            self._cut_rows(), *(F.sum(v).alias(n) for n, v in amounts.items())
        )
        carry = struct(
            *(
                F.sum(name).over(_before(self._across_blocks())).alias(name)
                for name in amounts
            )
        )
        preceding_window = _before(self._within_block())
        running_sums = {
            name: zeroifnull(F.sum(amount).over(preceding_window))
            + zeroifnull(col(CARRY_COLUMN)[name])
            for name, amount in amounts.items()
        }
        return self._with_carry(block_totals_df, carry, running_sums)

    def with_latest(self, name: str, value: Column) -> Timeline:
        """Forward-fill ``value``: add the key's last non-null value at or before each row."""
        non_null_order = when(value.isNotNull(), struct(*self.order))
        last_values_df = self._per_block(
            self._cut_rows(), max_by(value, non_null_order).alias(name)
        )
        carry = last(name, ignorenulls=True).over(_before(self._across_blocks()))
        running_window = self._within_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        latest = coalesce(
            last(value, ignorenulls=True).over(running_window), col(CARRY_COLUMN)
        )
        return self._with_carry(last_values_df, carry, {name: latest})

    def with_previous(self, name: str, value: Column, count: int = 1) -> Timeline:
        """Add an array of ``value`` from the key's previous ``count`` rows, most recent first and padded with nulls."""
        values_df = self._cut_rows().select(
            self.key,
            BLOCK_COLUMN,
            struct(*self.order).alias("_at"),
            value.alias("_value"),
        )
        last_values_df = top_k_per_group(
            values_df, [self.key, BLOCK_COLUMN], [desc("_at")], count
        )
        tail = sort_array(collect_list(struct("rank", "_value")), asc=False)["_value"]
        block_tails_df = self._per_block(last_values_df, tail.alias("_tail"))
        carry = reverse(
            flatten(collect_list("_tail").over(_before(self._across_blocks(), count)))
        )
        window = self._within_block()
        row_number = F.row_number().over(window)
        lagged_values = [
            when(row_number > offset, lag(value, offset).over(window)).otherwise(
                get(CARRY_COLUMN, offset - row_number)
            )
            for offset in range(1, count + 1)
        ]
        return self._with_carry(block_tails_df, carry, {name: array(*lagged_values)})

    def _cut_rows(self) -> DataFrame:
        """Return the rows of hot keys. If there are none, Catalyst prunes the block summaries from the plan."""
        return self.blocks.filter(col(BLOCK_COLUMN) != UNSPLIT_BLOCK)

    def _per_block(self, df: DataFrame, *agg_exprs: Column) -> DataFrame:
        return df.groupBy(self.key, BLOCK_COLUMN).agg(*agg_exprs)

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(self.key, BLOCK_COLUMN).orderBy(*self.order)

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(BLOCK_COLUMN)

    def _with_carry(
        self, summaries_df: DataFrame, carry: Column, new_cols: dict[str, Column]
    ) -> Timeline:
        carry_df = summaries_df.select(
            col(self.key).alias("_carry_key"),
            col(BLOCK_COLUMN).alias("_carry_block"),
            carry.alias(CARRY_COLUMN),
        )
        join_condition = col(self.key).eqNullSafe(col("_carry_key")) & (
            col(BLOCK_COLUMN) == col("_carry_block")
        )
        joined_df = self.blocks.join(broadcast(carry_df), join_condition, "left").drop(
            "_carry_key", "_carry_block"
        )
        return replace(self, blocks=joined_df.withColumns(new_cols).drop(CARRY_COLUMN))


def _before(window: WindowSpec, count: int | None = None) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding if count is None else -count, -1
    )
