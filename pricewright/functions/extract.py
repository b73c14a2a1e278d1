"""Regex extraction of pack quantity, amount, unit, weight and brand from anywhere in a listing.

The patterns use possessive quantifiers and match numbers only from their first digit, so matching time is linear in
the text length.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.text import SPACES, WORD_CHARACTERS, first_match, strip

UNKNOWN = "unknown"
OUNCES_PER_POUND = 16

_FIRST_DIGIT = "[0-9](?<![0-9]{2})"
_OPTIONAL_WHITESPACE = f"[{SPACES}]*+"

# Pack quantity patterns, highest priority first. N is the quantity and a tilde matches zero or more whitespace chars.
RANKED_PACK_PHRASES = (
    r"\(pack of N\)",
    "pack of N",
    "N~-~pack",
    "N~packs",
    "case of N",
    "set of N",
    "N~count",
    "N~ct",
    f"N~x[{SPACES}]",
    "includes N boxes",
    "N~cans",
    "N~bottles",
)

# Pack quantity patterns for the text models, all with equal priority.
UNRANKED_PACK_PHRASES = (r"\(pack of N\)", "N per case", "pk- N")


def _build_count_pattern(*phrases: str) -> str:
    """Build a regex that matches only the count in any of the phrases, using lookarounds for the surrounding text."""
    affixes = (
        phrase.replace("~", _OPTIONAL_WHITESPACE).split("N") for phrase in phrases
    )
    alternatives = (
        f"(?<={prefix}[0-9])[0-9]*+(?={suffix})" for prefix, suffix in affixes
    )
    return f"{_FIRST_DIGIT}(?i:{'|'.join(alternatives)})"


def _extract_leftmost_count(listing: Column, *phrases: str) -> Column:
    return F.regexp_extract(listing, _build_count_pattern(*phrases), 0).try_cast("long")


def _extract_best_ranked_match(
    listing: Column, build_result: Callable[[Column, int], Column]
) -> Column:
    candidates = [
        build_result(_extract_leftmost_count(listing, phrase), rank)
        for rank, phrase in enumerate(RANKED_PACK_PHRASES, 1)
    ]
    # Check the combined pattern first so listings with no match skip the per-phrase scans.
    return F.when(
        listing.rlike(_build_count_pattern(*RANKED_PACK_PHRASES)),
        F.coalesce(*candidates),
    )


def extract_ranked_pack_quantity(listing: Column) -> Column:
    """Extract the count from the highest-priority phrase whose first match fits in a long, defaulting to 1."""
    return F.coalesce(
        _extract_best_ranked_match(listing, lambda count, _: count), F.lit(1)
    )


def extract_ranked_pack_match(listing: Column) -> Column:
    """Return a struct of the ranked ``pack_qty`` and the matching phrase's 1-based ``rule_no`` (null if defaulted)."""

    def build_match(count: Column, rule_no: int | None) -> Column:
        return F.struct(
            count.cast("long").alias("pack_qty"),
            F.lit(rule_no).cast("int").alias("rule_no"),
        )

    best_match = _extract_best_ranked_match(
        listing, lambda count, rank: F.when(count.isNotNull(), build_match(count, rank))
    )
    return F.coalesce(best_match, build_match(F.lit(1), None))


def extract_leftmost_pack_quantity(listing: Column) -> Column:
    """Extract the count from the leftmost unranked phrase, defaulting to 1 if it is missing or overflows a long."""
    return F.coalesce(
        _extract_leftmost_count(listing, *UNRANKED_PACK_PHRASES), F.lit(1)
    )


def extract_value(listing: Column) -> Column:
    """Parse the first sequence of digits and dots after ``value:``, defaulting to 0.0 if missing or invalid."""
    return F.coalesce(
        F.regexp_extract(
            listing, f"(?i)value:{_OPTIONAL_WHITESPACE}([0-9.]++)", 1
        ).try_cast("double"),
        F.lit(0.0),
    )


def extract_unit(listing: Column) -> Column:
    """Extract the first line of text after ``unit:``, up to any punctuation. Unit aliases are not applied."""
    raw_unit = first_match(listing, f"(?i:unit:)([{WORD_CHARACTERS}{SPACES}]++)")
    return F.coalesce(
        strip(F.substring_index(strip(raw_unit), "\n", 1)), F.lit(UNKNOWN)
    )


def extract_quantity_ounces(listing: Column) -> Column:
    """Extract the first weight in ounces or pounds and convert it to ounces. Return null if there is none."""
    number_pattern = rf"{_FIRST_DIGIT}[0-9]*+\.?+[0-9]*+"
    weight = F.regexp_extract(
        listing, f"{number_pattern}{_OPTIONAL_WHITESPACE}(?i:ounce|oz|pound)", 0
    )
    factor = F.when(weight.rlike("(?i)pound"), OUNCES_PER_POUND).otherwise(1)
    return F.regexp_extract(weight, number_pattern, 0).try_cast("double") * factor


def brand(listing: Column) -> Column:
    """Extract the first two words between ``Item Name:`` and the next comma. The match may span lines."""
    word_pattern = f"[^,{SPACES}]*+"
    raw_brand = first_match(
        listing,
        f"Item Name:(?=[^,])({_OPTIONAL_WHITESPACE}{word_pattern}{_OPTIONAL_WHITESPACE}{word_pattern})",
    )
    return F.coalesce(
        F.regexp_replace(strip(raw_brand), f"[{SPACES}]++", " "), F.lit(UNKNOWN)
    )
