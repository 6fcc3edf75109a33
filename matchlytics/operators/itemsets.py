"""Weighted frequent itemset mining with additional summed columns."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, array_size, col, posexplode

from matchlytics.operators.joins import SizedFrame


def frequent_itemsets(
    baskets: DataFrame,
    items_col: str,
    weight_col: str,
    min_weight: int,
    max_size: int,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Return every ``itemset`` of up to ``max_size`` items with a weighted support of at least ``min_weight``.

    ``items_col`` must be a sorted array without duplicates. ``weight_col`` and ``totals`` are summed over the
    baskets that contain each itemset. Itemsets grow one item at a time and only frequent ones are extended
    (Apriori: Agrawal and Srikant, 1994), so a basket's cost depends on its frequent itemsets, not all its subsets.
    Each itemset size scans ``baskets`` once and shuffles only partial sums. Spark's FP-growth is not used
    because it can neither limit the itemset size nor aggregate additional columns.
    """
    sum_exprs = [F.sum(name).alias(name) for name in (weight_col, *totals)]
    candidates = baskets.withColumns(
        {"itemset": F.slice(items_col, 1, 0), "_rest": col(items_col)}
    )
    levels = []
    for _ in range(max_size):
        candidates = candidates.select(
            "*", posexplode("_rest").alias("_at", "_item")
        ).select(
            array_append("itemset", col("_item")).alias("itemset"),
            F.slice("_rest", col("_at") + 2, array_size("_rest")).alias("_rest"),
            weight_col,
            *totals,
        )
        frequent = SizedFrame.saved(
            candidates.groupBy("itemset")
            .agg(*sum_exprs)
            .filter(col(weight_col) >= min_weight)
        )
        levels.append(frequent.rows)
        if frequent.count == 0:
            break
        candidates = candidates.join(
            frequent.join_side.select("itemset"), "itemset", "left_semi"
        )
    return reduce(DataFrame.unionByName, levels)
