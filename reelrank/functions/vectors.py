"""Arithmetic on ``array<float>`` columns, in double precision."""

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, expr

# Longer sums would push the generated method past the JVM's size limit for JIT compilation.
_MAX_UNROLLED_LENGTH = 24


def dot(left: str, right: str, length: int | None = None) -> Column:
    """Return the dot product of two vector columns, or null if either is null.

    If ``length`` is given and small, the sum is unrolled so that it stays in whole-stage codegen.
    """
    if length and length <= _MAX_UNROLLED_LENGTH:
        terms = (f"double({left}[{i}]) * double({right}[{i}])" for i in range(length))
        return expr(" + ".join(terms))
    products = f"zip_with({left}, {right}, (a, b) -> double(a) * double(b))"
    return expr(f"aggregate({products}, 0D, (running, product) -> running + product)")


def is_nonzero(vector: str = "features") -> Column:
    """True when the vector has a non-zero component, as cosine similarity requires."""
    return (array_max(vector) != 0) | (array_min(vector) != 0)
