"""Build a generalized suffix array over many symbol sequences and use it to find repeats.

The input has one row per symbol, with its ``sequence``, its ``position`` and the non-negative ``symbol`` itself.
Positions are unique, increase by one within a sequence, and determine which of two occurrences is earlier.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lead,
    lit,
    monotonically_increasing_id,
    nullif,
    shiftright,
    when,
)

from matchlytics.llm.frames import ROW_NUMBER_BITS
from matchlytics.operators.balance import mean_rows_per_partition
from matchlytics.operators.joins import SizedFrame, skew_join
from matchlytics.scratch import Scratch

END_SENTINEL = -1
BLOCK_BITS = 16
FAN_IN_BITS = 8
SUFFIX_ENTRY_SCHEMA = (
    "rank long, position long, before long, after long, repeat long, open boolean"
)


@dataclass(frozen=True)
class SuffixArray:
    suffixes: DataFrame
    """The input rows with their suffix's ``length`` and ``name``, an id that preserves lexicographic order."""
    levels: list[SizedFrame]
    """One table per doubling pass, mapping each ``name`` to the names of its ``left`` and ``right`` halves."""

    @classmethod
    def build(cls, symbols: DataFrame, scratch: Scratch) -> SuffixArray:
        """Sort the suffixes by prefix doubling (Manber and Myers, 1990).

        Each pass assigns names to prefixes of twice the length by sorting the distinct pairs of names from the
        previous pass, so even a very frequent prefix adds only one row to the sort. Iteration stops once a pass
        distinguishes no more suffixes.
        """
        sequence_window = Window.partitionBy("sequence").orderBy("position")
        last_position = F.max("position").over(Window.partitionBy("sequence"))
        length = (last_position - col("position") + 1).alias("length")
        suffixes = symbols.select(
            "sequence", "position", "symbol", length, col("symbol").alias("name")
        )
        max_length, total_symbols = (
            symbols.groupBy("sequence")
            .count()
            .agg(F.max("count"), F.sum("count"))
            .fillna(0)
            .first()
        )
        is_hot = col("count") > mean_rows_per_partition(
            symbols.sparkSession, total_symbols
        )
        levels: list[SizedFrame] = []
        while True:
            half_length = 1 << len(levels)
            halves = suffixes.withColumn(
                "right", lead("name", half_length, END_SENTINEL).over(sequence_window)
            )
            halves = scratch.save(halves.withColumnRenamed("name", "left"))
            sorted_pairs = (
                halves.groupBy("left", "right").count().orderBy("left", "right")
            )
            levels.append(
                SizedFrame.saved(
                    sorted_pairs.withColumn("name", monotonically_increasing_id()),
                    scratch,
                )
            )
            suffixes = skew_join(
                halves, levels[-1].rows, ["left", "right"], is_hot=is_hot
            )
            suffixes = suffixes.drop("left", "right", "count")
            if 2 * half_length >= max_length or (
                half_length > 1 and levels[-1].count == levels[-2].count
            ):
                return cls(scratch.save(suffixes), levels)

    def distinct_suffixes(self) -> DataFrame:
        """Return each distinct suffix's zero-based ``rank``, ``name``, ``symbol`` and earliest ``position``."""
        partition_id = shiftright("name", ROW_NUMBER_BITS).alias("part")
        # One row per partition of the last sort.
        partition_stats = (
            self.levels[-1]
            .rows.groupBy(partition_id)
            .agg(count("*").alias("size"), F.min("name").alias("first"))
        )
        rank_offset = (
            F.sum("size").over(Window.orderBy("part")) - col("size") - col("first")
        )
        unique_suffixes = self.suffixes.groupBy("name", "symbol").agg(
            F.min("position").alias("position")
        )
        with_offsets = unique_suffixes.select("*", partition_id).join(
            broadcast(partition_stats.select("part", rank_offset.alias("shift"))),
            "part",
        )
        return with_offsets.select(
            (col("name") + col("shift")).alias("rank"), "name", "symbol", "position"
        )

    def common_prefixes(
        self, ranked_suffixes: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return each distinct suffix's longest common prefix length (``lcp``) with its predecessor by rank, if nonzero.

        The two names are expanded level by level. If their left halves are equal, that length is added to the LCP
        and the comparison continues in the right halves; otherwise it continues in the left halves.
        """
        predecessors = ranked_suffixes.select(
            (col("rank") + 1).alias("rank"), "symbol", "name", "position"
        )
        pairs = ranked_suffixes.join(
            predecessors.toDF("rank", "symbol", "other", "position_below"),
            ["rank", "symbol"],
        )
        pairs = pairs.withColumn("lcp", lit(0).cast("long"))
        for depth, level in reversed(list(enumerate(self.levels))):
            halves = level.rows.select("name", "left", "right")
            expanded = pairs.join(halves, "name", "left")
            expanded = expanded.join(
                halves.toDF("other", "other_left", "other_right"), "other", "left"
            )
            is_left_equal = col("left") == col("other_left")
            # Give each exhausted suffix a unique join key that matches nothing, to avoid skew on the sentinel.
            next_name, next_other = (
                coalesce(
                    nullif(
                        when(is_left_equal, col(right)).otherwise(col(left)),
                        lit(END_SENTINEL),
                    ),
                    -1 - col("rank"),
                )
                for left, right in (("left", "right"), ("other_left", "other_right"))
            )
            lcp = col("lcp") + when(is_left_equal, 1 << depth).otherwise(0)
            updated_columns = (
                next_name.alias("name"),
                next_other.alias("other"),
                lcp.alias("lcp"),
            )
            pairs = scratch.save(
                expanded.select("rank", "position", "position_below", *updated_columns)
            )
        return pairs.select("rank", "position", "position_below", "lcp")


def longest_previous_factors(symbols: DataFrame, scratch: Scratch) -> DataFrame:
    """For each ``position``, return the length (``repeat``) of the longest run starting there that also starts earlier.

    Positions whose symbol has no earlier occurrence are omitted.
    """
    suffix_array = SuffixArray.build(symbols, scratch)
    ranked_suffixes = scratch.save(suffix_array.distinct_suffixes())
    first_occurrences = ranked_suffixes.select(
        "name", col("position").alias("earliest")
    )
    duplicates = skew_join(
        suffix_array.suffixes, first_occurrences, "name", "inner"
    ).filter(col("position") > col("earliest"))
    full_matches = duplicates.select("position", col("length").alias("repeat"))
    return full_matches.unionByName(
        _compute_lcp_interval_depths(
            suffix_array.common_prefixes(ranked_suffixes, scratch), scratch
        )
    )


def _compute_lcp_interval_depths(lcp_pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """For each distinct suffix, return the depth of the deepest enclosing LCP interval that contains an earlier suffix.

    The array is processed in blocks, each of which resolves the intervals that lie entirely within it. For an
    interval that crosses a block boundary, only the earliest suffix stays open and is carried into the next
    pass, which uses larger blocks. This avoids collecting an arbitrarily large interval in a single task.
    """
    zero = lit(0).cast("long")
    upper_entries = lcp_pairs.select(
        "rank", "position", col("lcp").alias("before"), zero.alias("after")
    )
    lower_entries = lcp_pairs.select(col("rank") - 1, "position_below", zero, "lcp")
    neighbor_lcps = F.max("before").alias("before"), F.max("after").alias("after")
    entries = (
        upper_entries.union(lower_entries)
        .groupBy("rank", "position")
        .agg(*neighbor_lcps)
        .withColumn("repeat", zero)
    )
    resolved_dfs, block_bits = [], BLOCK_BITS
    while True:
        blocks = entries.withColumn("block", shiftright("rank", block_bits)).groupBy(
            "block"
        )
        scanned = scratch.save(blocks.applyInArrow(_scan_block, SUFFIX_ENTRY_SCHEMA))
        resolved_dfs.append(
            scanned.filter(~col("open") & (col("repeat") > 0)).select(
                "position", "repeat"
            )
        )
        entries = scanned.filter("open")
        block_bits = min(block_bits + FAN_IN_BITS, 63)
        if entries.isEmpty():
            return reduce(DataFrame.union, resolved_dfs)


def _scan_block(block: pa.Table) -> pa.Table:
    """Match each entry with the nearest earlier suffix on either side of it in the block.

    The LCP of two adjacent entries is the minimum of the first's ``after`` and the second's ``before``. An entry
    stays ``open`` if a suffix outside the block could give a longer match; its ``before`` and ``after`` are then
    reduced to the minimum LCP across the resolved entries on each side.
    """
    block = block.sort_by("rank")
    position, before, after, repeat = (
        block[name].to_numpy() for name in ("position", "before", "after", "repeat")
    )
    adjacent_lcps = np.concatenate(
        [before[:1], np.minimum(after[:-1], before[1:]), after[-1:]]
    )
    lcp_below = _lcp_with_nearest_earlier(position, adjacent_lcps[:-1])
    lcp_above = _lcp_with_nearest_earlier(position[::-1], adjacent_lcps[:0:-1])[::-1]
    repeat = np.maximum.reduce([repeat, lcp_below, lcp_above])
    max_external_lcp = np.maximum(
        np.minimum.accumulate(adjacent_lcps[:-1]),
        np.minimum.accumulate(adjacent_lcps[:0:-1])[::-1],
    )
    is_open = repeat < max_external_lcp
    reduced_lcps = np.minimum.reduceat(
        adjacent_lcps, np.concatenate([[0], np.flatnonzero(is_open) + 1])
    )
    before, after = before.copy(), after.copy()
    before[is_open], after[is_open] = reduced_lcps[:-1], reduced_lcps[1:]
    column_names = ["rank", "position", "before", "after", "repeat", "open"]
    return pa.table(
        [block["rank"], position, before, after, repeat, is_open], column_names
    )


def _lcp_with_nearest_earlier(
    positions: np.ndarray, adjacent_lcps: np.ndarray
) -> np.ndarray:
    """Return each entry's LCP with the nearest preceding entry that has a lower position, or 0 if there is none."""
    match_lengths, stack = [], []
    for position, lcp in zip(positions.tolist(), adjacent_lcps.tolist()):
        while stack and stack[-1][0] > position:
            lcp = min(lcp, stack.pop()[1])
        match_lengths.append(lcp if stack else 0)
        stack.append((position, lcp))
    return np.array(match_lengths, np.int64)
