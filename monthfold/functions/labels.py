"""Expressions that map values to labels and rates using fixed rules."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Level(NamedTuple):
    """A labelled range with inclusive bounds."""

    low: int
    high: int
    label: str


def map_values(
    value: Column, mapping: Mapping[object, object], default: object
) -> Column:
    """Look up `value` in `mapping` by exact match; return `default` if it is unmatched or null."""
    result = F.lit(default)
    for key, mapped_value in mapping.items():
        result = F.when(value == key, mapped_value).otherwise(result)
    return result


def compare_label(
    value: Column, baseline: Column, *, above: str, below: str, equal: str
) -> Column:
    """Label a value by comparing it with a baseline; return `equal` if either is null."""
    return (
        F.when(value > baseline, above).when(value < baseline, below).otherwise(equal)
    )


def classify(value: Column, levels: Sequence[Level], *, beyond: str) -> Column:
    """Return the first matching level's label, `beyond` if above all levels, or null otherwise."""
    level_labels = [
        F.when(value.between(level.low, level.high), level.label) for level in levels
    ]
    return F.coalesce(
        *level_labels, F.when(value > max(level.high for level in levels), beyond)
    )
