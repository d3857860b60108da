"""Convex hulls of running totals, whose few vertices suffice to optimize any linear trade-off."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    get,
    inline,
    shiftright,
    sort_array,
    struct,
)

from holdfast.functions.metrics import to_wide_decimal

# Hulls are merged over progressively wider buckets of `x`. The last bucket covers the full range.
_BUCKET_SHIFT_BITS = (9, 16, 23, 63)


def lower_hull(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the rows whose `x` and `y` are vertices of their group's lower convex hull.

    Both must be integers, which makes the result exact; `x` must be non-negative and unique within
    a group. A vertex of the full hull is also a vertex of its bucket's hull, so a task processes
    only a small bucket or the vertices of smaller ones. Totals up to n yield at most
    O(n ** (2 / 3)) vertices.
    """
    point = struct("x", "y", *points.drop("x", "y", *by).columns)
    for bits in _BUCKET_SHIFT_BITS:
        buckets = points.groupBy(*by, shiftright("x", bits))
        sorted_buckets = buckets.agg(sort_array(collect_list(point)).alias("points"))
        points = sorted_buckets.select(*by, inline(_hull_vertices(col("points"))))
    return points


def _hull_vertices(points: Column) -> Column:
    def add_point(hull: Column, point: Column) -> Column:
        def is_convex(vertex: Column, index: Column) -> Column:
            prev = get(hull, index - 1)
            scaled_slope = to_wide_decimal(vertex.y - prev.y) * (point.x - prev.x)
            return (index == 0) | (
                scaled_slope < to_wide_decimal(point.y - prev.y) * (vertex.x - prev.x)
            )

        return concat(F.filter(hull, is_convex), array(point))

    return aggregate(points, F.slice(points, 1, 0), add_point)
