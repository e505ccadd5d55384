"""Arithmetic helpers for small array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    zip_with,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. In array functions Spark would re-evaluate each reference."""
    return transform(array(value), func)[0]


def array_sum(values: Column | str) -> Column:
    """Return the sum of the elements, or 0 for an empty array."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def array_mean(values: Column | str) -> Column:
    """Return the mean of the elements, or null for an empty array."""
    return try_divide(array_sum(values), size(values))


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two arrays of the same length."""
    return sqrt(array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b))))
