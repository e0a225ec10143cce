"""Helpers to avoid repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that it is evaluated only once per row.

    Catalyst inlines an expression into every filter it pushes down, and each inner join adds
    such a filter on its join key. A filter cannot be pushed below the generator that produces its
    column. Predicate pushdown on other columns is unaffected.
    """
    return explode(array(expr))
