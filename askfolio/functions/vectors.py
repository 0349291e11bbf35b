"""Validation and norms of embedding vectors."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_size,
    lit,
    when,
)


def is_valid_vector(vector: Column, dimension: int) -> Column:
    """Return true if a vector has exactly ``dimension`` finite values; false or null otherwise."""
    # ``array_contains`` returns null for an array with a null element. Unlike a higher-order
    # function, these three calls support whole-stage codegen.
    return (
        (array_size(vector) == dimension)
        & ~array_contains(vector, lit(math.nan).cast("float"))
        & (array_max(vector) < math.inf)
        & (array_min(vector) > -math.inf)
    )


def vector_status(vector: Column, dimension: int) -> Column:
    """Classify a vector as ``missing``, ``wrong_dimension``, ``not_finite`` or ``ok``."""
    return (
        when(vector.isNull(), "missing")
        .when(array_size(vector) != dimension, "wrong_dimension")
        .when(is_valid_vector(vector, dimension), "ok")
        .otherwise("not_finite")
    )


def squared_norm(vector: Column) -> Column:
    """Compute the squared L2 norm in double precision."""
    return aggregate(vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)
