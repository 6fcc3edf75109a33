"""Numeric column expressions for scaling, scoring and rounding."""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when


def minmax_scale(
    column: str, window: WindowSpec, on_constant: float | None = None
) -> Column:
    """Min-max scale ``column`` to [0, 1] over ``window``, returning ``on_constant`` if all its values are equal."""
    min_value = F.min(column).over(window)
    max_value = F.max(column).over(window)
    scaled = try_divide(col(column) - min_value, max_value - min_value)
    if on_constant is None:
        return scaled
    return when(col(column).isNotNull(), coalesce(scaled, lit(on_constant)))


def share_of_group(column: str, window: WindowSpec) -> Column:
    """Return ``column`` as a fraction of its sum over ``window``."""
    return try_divide(column, F.sum(column).over(window))


def weighted_score(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named columns, added in the given order, or null if any of them is null."""
    return reduce(add, (col(name) * weight for name, weight in weights.items()))


def round_for_display(value: Column) -> Column:
    """Round half to even at one decimal place. Spark's ``round`` would round half away from zero instead."""
    return rint(value * 10) / 10
