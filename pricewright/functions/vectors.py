"""Expressions for dense vectors, stored as a single array column regardless of dimension."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.numbers import is_finite


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sending the values to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def zeros(dim: Column | int) -> Column:
    return F.array_repeat(F.lit(0).cast("float"), dim)


def resize(vector: Column, dim: Column | int) -> Column:
    """Truncate a vector or right-pad it with zeros to ``dim`` floats. Nulls are preserved."""
    return F.slice(F.concat(vector.cast("array<float>"), zeros(dim)), 1, dim)


def sanitize_vector(vector: Column, dim: Column | int) -> Column:
    """Resize a vector to ``dim`` floats, zero-filling null vectors and null or non-finite elements."""
    floats = vector.cast("array<float>")
    # Fast path: most vectors are already valid and skip the per-element lambda. array_max detects NaN and infinity,
    # and array_contains returns null instead of false when the array contains a null.
    is_valid = (
        (F.size(floats) == dim)
        & (F.array_max(floats) < math.inf)
        & ~F.array_contains(floats, F.lit(-math.inf).cast("float"))
    )
    sanitized = F.transform(
        resize(floats, dim),
        lambda x: F.when(is_finite(x), x).otherwise(F.lit(0).cast("float")),
    )
    return (
        F.when(floats.isNull(), zeros(dim)).when(is_valid, floats).otherwise(sanitized)
    )


def block(vector: Column, start: int, length: int) -> Column:
    """Slice ``length`` elements from the 0-based index ``start``."""
    return F.slice(vector, start + 1, length)


def standardize(
    vector: Column, means: Sequence[float], stddevs: Sequence[float]
) -> Column:
    """Compute ``(x - mean) / stddev`` for each dimension, as doubles."""
    mean = constant_array(means, "double")
    stddev = constant_array(stddevs, "double")
    return F.transform(vector, lambda x, i: (x - mean[i]) / stddev[i])


def get_active_indices_and_values(ml_vector: Column) -> tuple[Column, Column]:
    """Return the indices and values stored in a sparse or dense Spark ML vector."""
    unwrapped = F.unwrap_udt(ml_vector)
    return (
        F.coalesce(
            unwrapped["indices"], F.transform(unwrapped["values"], lambda _, i: i)
        ),
        unwrapped["values"],
    )


def get_active_entries(ml_vector: Column) -> Column:
    """Return the entries stored in a sparse or dense Spark ML vector as structs of ``column_no`` and ``entry``."""
    indices, values = get_active_indices_and_values(ml_vector)
    return F.arrays_zip(indices.alias("column_no"), values.alias("entry"))
