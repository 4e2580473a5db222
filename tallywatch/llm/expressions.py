"""Helper for building complex column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside an array function's lambda for every element, which
    makes processing long texts quadratic.
    """
    return transform(array(value), lambda bound: body(bound))[0]
