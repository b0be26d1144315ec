"""Evaluate named conditions and return the names of those that are true."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, coalesce, when


def matching_flag_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of names whose condition is true, in input order. Null counts as false."""
    # Avoid array_compact, which disables codegen for the whole projection.
    names = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return array_remove(array(*names), "")


def first_matching_flag_name(conditions: Mapping[str, Column]) -> Column:
    """Return the first name whose condition is true, or null if there is none."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))
