"""Column functions for embedding vectors stored as arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_size,
    hypot,
    lit,
    rint,
    sqrt,
    transform,
    zip_with,
)

from shelflake.schema import EMBEDDING_DIMENSIONS

STORED_DECIMALS = 6


def is_usable(vector: Column, dimensions: int = EMBEDDING_DIMENSIONS) -> Column:
    """Return whether a vector is searchable: non-zero and of the expected dimensions. False for null."""
    return array_size(vector).eqNullSafe(dimensions) & ~is_zero(vector)


def is_zero(vector: Column) -> Column:
    return (array_max(vector) == 0) & (array_min(vector) == 0)


def norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def l2_normalize(vector: Column) -> Column:
    """Scale a non-zero vector to unit length. ``hypot`` avoids the overflow and underflow of a sum of squares.

    The division runs in the aggregate's finish function, so the norm is computed once rather than per element.
    """
    return aggregate(
        vector,
        lit(0.0),
        hypot,
        lambda l2_norm: transform(vector, lambda x: x / l2_norm),
    )


def distance(left: Column, right: Column) -> Column:
    return norm(zip_with(left, right, lambda a, b: a - b))


def round_vector(vector: Column, decimals: int = STORED_DECIMALS) -> Column:
    """Round each element, ties to even. Scaling a 32-bit float by a million is exact in a double.

    Adding zero normalizes the -0.0 produced by a tiny negative element to 0.0.
    """
    scale = 10.0**decimals
    return transform(vector, lambda x: rint(x.cast("double") * scale) / scale + 0.0)
