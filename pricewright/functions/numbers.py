"""Strict number parsing and the handling of NaN and infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.text import full_match

FLOAT32_MAX = 3.4028234663852886e38


def _build_decimal_pattern(digits: str) -> str:
    return rf"[+-]?(?:{digits}(?:\.(?:{digits})?)?|\.{digits})(?:[eE][+-]?{digits})?"


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer from ASCII digits. Return null for invalid input."""
    return full_match(text, "[+-]?[0-9]++").try_cast("long")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with an optional exponent. Return null otherwise, even for ``1d``, which a cast accepts."""
    return full_match(text, _build_decimal_pattern("[0-9]++")).try_cast("double")


def parse_amount(text: Column) -> Column:
    """Parse like ``parse_decimal``, but also accept infinity and single underscores between digits."""
    pattern = (
        _build_decimal_pattern("[0-9]++(?:_[0-9]++)*+") + "|[+-]?(?i:inf|infinity)"
    )
    return F.replace(full_match(text, pattern), F.lit("_")).try_cast("double")


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values, and null for null input. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def null_if_nan(number: Column) -> Column:
    return F.when(~F.isnan(number), number)


def clamp_to_float(number: Column) -> Column:
    """Clamp values to the finite float32 range, for estimators that reject infinity."""
    return F.when(
        F.abs(number) > FLOAT32_MAX, F.signum(number) * FLOAT32_MAX
    ).otherwise(number)
