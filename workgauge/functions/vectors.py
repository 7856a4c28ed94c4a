"""Array expressions for word-vector arithmetic, evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(F.transform(a, lambda x: x * x), F.lit(0.0), lambda acc, x: acc + x))


def vector_sum(vectors: Column) -> Column:
    """Element-wise sum of a non-empty array of equal-length vectors, left to right."""
    return F.aggregate(
        F.slice(vectors, 2, F.greatest(F.size(vectors) - 1, F.lit(0))),
        F.element_at(vectors, 1),
        lambda acc, v: F.zip_with(acc, v, lambda x, y: x + y),
    )


def scale(a: Column, factor: Column) -> Column:
    return F.transform(a, lambda x: x * factor)


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity, kept within [-1, 1]; null when either vector has zero length."""
    na, nb = norm(a), norm(b)
    return F.when((na > 0) & (nb > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot(a, b) / (na * nb))))
