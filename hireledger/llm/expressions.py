"""Column expression helpers for operators that use only built-in Spark functions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_of(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it inside array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine`` function.

    Each pass doubles the stride. Appending to an accumulator instead would copy it for every element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, index: F.when(index < stride, x).otherwise(
                combine(acc[index - stride], x)
            ),
        )

    def stride_exponents(array: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))

    return let(
        values, lambda array: F.aggregate(stride_exponents(array), array, scan_step)
    )


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a large constant array from a single JSON literal, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
