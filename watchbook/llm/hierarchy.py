"""Aggregations over nested groups, such as hosts within a domain, for hierarchical priors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

from watchbook.operators.skew import LookupTable
from watchbook.workspace import materialize


def vector_sum(vector: Column, width: int) -> Column:
    """Sum arrays of length ``width`` element-wise across rows; return zeros if there are no rows."""
    return array(*(coalesce(F.sum(vector[i]), lit(0.0)) for i in range(width)))


def hierarchical_totals(
    df: DataFrame, levels: Sequence[str], vector_col: str, width: int
) -> DataFrame:
    """Return one row per leaf group, with a ``<level>_total`` column for each of ``levels``.

    Each total sums ``vector_col`` over that level's group, nested within the preceding levels.
    ``df`` is aggregated once at the last level, and parent totals are rolled up from the result.
    """
    leaf_total_col = f"{levels[-1]}_total"
    leaf_totals = materialize(
        df.groupBy(*levels).agg(
            vector_sum(col(vector_col), width).alias(leaf_total_col)
        )
    )
    joined = leaf_totals
    for depth, level in enumerate(levels[:-1], 1):
        total = vector_sum(col(leaf_total_col), width).alias(f"{level}_total")
        joined = LookupTable(
            leaf_totals.groupBy(*levels[:depth]).agg(total), levels[:depth]
        ).onto(joined)
    return joined
