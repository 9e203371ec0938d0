"""Optimizer barriers that speed up expensive expressions without changing their values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(column: Column | str) -> Column:
    """Wrap an expression so that, once selected, later steps reuse it instead of recomputing it.

    Spark inlines an expression into the filters and lambdas that use it, but never across an
    ``explode``.
    """
    return F.explode(F.array(column))


def codegen_barrier(*columns: Column | str) -> Column:
    """Pass columns through unchanged. Select this on its own between two large projections.

    Spark then generates a separate method for each projection. A single method could exceed the
    JVM's 8000-byte JIT compilation limit and run interpreted.
    """
    return F.inline(F.array(F.struct(*columns)))
