"""Small tools for computing on the arrays of one row with built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
)

WHITE_SPACE = r"\x20\x09-\x0D"


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, which is computed once even if `body` uses it for every element of an array."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, by an associative function that leaves a number alone with 0.

    Every step doubles the distance looked back, so the work is n log n, where appending would take n squared.
    """

    def look_back(totals: Column, distance: Column) -> Column:
        return transform(
            totals,
            lambda total, at: combine(
                total, coalesce(get(totals, at - distance), lit(0))
            ),
        )

    def scan(elements: Column) -> Column:
        steps = sequence(lit(0), floor(log2(greatest(size(elements), lit(1)))))
        return aggregate(
            transform(steps, lambda step: F.pow(2, step).cast("int")),
            elements,
            look_back,
        )

    return bind_once(values, scan)
