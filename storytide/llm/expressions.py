"""Helpers for operators built entirely from column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    from_json,
    lit,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM as one JSON string that the optimizer parses once."""
    return from_json(lit(json.dumps(value)), data_type)


def case_when(cases: Iterable[tuple[Column, Column]]) -> Column:
    """Return the value paired with the first true condition, or null if none is true."""
    (condition, value), *remaining_cases = cases
    result = when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result


def interleave(segments: Column, separators: Column) -> Column:
    """Join ``segments`` with one of ``separators`` between each pair; the inverse of ``split``."""
    return array_join(
        zip_with(segments, separators, lambda a, b: concat_ws("", a, b)), ""
    )
