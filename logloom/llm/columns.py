"""Column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.records import let

_FRACTION_BITS = 53


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _FRACTION_BITS) / float(
        1 << _FRACTION_BITS
    )


def prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of an array in O(log n) passes."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def interleave(left: Column, right: Column) -> Column:
    """Concatenate alternating elements of `left` and `right` into a string until both arrays are exhausted."""
    return F.array_join(F.zip_with(left, right, lambda x, y: F.concat_ws("", x, y)), "")
