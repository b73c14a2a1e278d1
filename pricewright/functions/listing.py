"""Parsers for the labelled lines of a listing: ``Item Name:``, ``Bullet Point N:``, ``Value:`` and ``Unit:``.

LF is the only line terminator. Labels are case-sensitive and must start the line, after any indentation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.numbers import parse_amount
from pricewright.functions.text import SPACES, strip

_INDENT = rf"[{SPACES}&&[^\n]]*+"
_LINE_START = f"(?dm)^{_INDENT}"


def _extract_last_labelled_line(listing: Column, label: str) -> Column:
    # The full-text scan is identical for all three labels, so subexpression elimination evaluates it only once.
    labelled_lines = F.regexp_extract_all(
        listing, F.lit(f"{_LINE_START}((?:Item Name|Value|Unit):.*+)")
    )
    matches = F.regexp_extract_all(
        F.array_join(labelled_lines, "\n"), F.lit(f"(?dm)^{label}(.*+)")
    )
    return strip(F.replace(F.try_element_at(matches, F.lit(-1)), F.lit(label)))


def item_name(listing: Column) -> Column:
    """Return the text of the last ``Item Name:`` line, or null if there is none."""
    return _extract_last_labelled_line(listing, "Item Name:")


def line_value(listing: Column) -> Column:
    """Parse the number on the last ``Value:`` line. Return null if invalid, without falling back to earlier lines."""
    return parse_amount(_extract_last_labelled_line(listing, "Value:"))


def line_unit(listing: Column) -> Column:
    """Return the raw unit from the last ``Unit:`` line, or null if there is none."""
    return _extract_last_labelled_line(listing, "Unit:")


def bullet_points(listing: Column) -> Column:
    """Extract all bullets in order: the trimmed text after a line's first colon, or the whole line if it has none."""
    pattern = (
        rf"{_LINE_START}(?=Bullet Point)(?:[^:\n]*+:{_INDENT})?+((?:.*[^{SPACES}])?)"
    )
    return F.regexp_extract_all(F.coalesce(listing, F.lit("")), F.lit(pattern))


def bullets_to_json(bullets: Column) -> Column:
    return F.to_json(bullets)


def bullets_from_json(text: Column) -> Column:
    """Parse a JSON array of bullets, preserving nulls. Malformed JSON fails the job to avoid silent data loss."""
    return F.from_json(
        text, "array<string>", {"mode": "FAILFAST", "allowSingleQuotes": "false"}
    )
