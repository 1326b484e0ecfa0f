"""Helpers to avoid repeated evaluation of expensive Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that downstream filters reuse its value.

    Predicate pushdown inlines a projected expression into the filter, so a parser would run once
    for every field that is tested. Spark does not push such filters through a generator.
    """
    return explode(array(expr))
