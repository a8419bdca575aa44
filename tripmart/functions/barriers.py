"""Optimizer barriers that pin an expression to its position in the query plan."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(column: Column | str) -> Column:
    """Wrap ``column`` in a row-preserving, single-element generator. Use one per ``select``.

    Predicate pushdown inlines an ordinary expression into every filter that references it.
    Whole-stage codegen also fuses a chain of joins into one method, which becomes too complex for
    the JVM's optimizing JIT compiler and runs several times slower. A generator is never inlined
    and starts a separate generated method.
    """
    return F.explode_outer(F.array(column))
