"""Column expressions that process a document's arrays within the row, avoiding an explode and a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    floor,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. A direct reference in a lambda may be evaluated per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with `combine`, in O(log n) passes."""

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), floor(log2(size(array) + 1)).cast("int"))
        return aggregate(
            transform(exponents, lambda k: F.pow(lit(2), k).cast("int")),
            array,
            scan_step,
        )

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    return let(values, scan)
