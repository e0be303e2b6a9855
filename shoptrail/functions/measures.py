"""Mergeable aggregates that support partial aggregation, so hot keys can be split to handle skew."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
)

from shoptrail.schemas import MONEY_SUM


@dataclass(frozen=True)
class Measure:
    """A per-row expression, its aggregate function, and the equivalent function for merging two values."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


Measures = Mapping[str, Measure]


def min_measure(value: Column | str) -> Measure:
    return Measure(value, F.min, least)


def max_measure(value: Column | str) -> Measure:
    return Measure(value, F.max, greatest)


def sum_measure(value: Column | str) -> Measure:
    return Measure(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def count_if_measure(condition: Column) -> Measure:
    return sum_measure(when(condition, 1).otherwise(0))


def row_count() -> Measure:
    return sum_measure(lit(1))


def row_measure_columns(measures: Measures) -> list[Column]:
    """Return aliased columns that represent each input row as a single-row partial aggregate."""
    values = {name: measure.value for name, measure in measures.items()}
    return [
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in values.items()
    ]


def aggregate_measures(measures: Measures) -> list[Column]:
    """Return aliased aggregate expressions that compute the measures from input rows."""
    return [
        measure.aggregate(measure.value).alias(name)
        for name, measure in measures.items()
    ]


def merge_partial_measures(measures: Measures) -> list[Column]:
    """Return aliased aggregate expressions that merge partial aggregates of the same measures."""
    return [measure.aggregate(name).alias(name) for name, measure in measures.items()]


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_SUM)


def sort_key(*column_names: str) -> Column:
    """Build a struct that sorts by the given columns in order, each ascending with nulls last."""
    return struct(
        *(
            field
            for name in column_names
            for field in (isnull(name).alias(f"no_{name}"), col(name))
        )
    )
