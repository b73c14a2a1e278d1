"""Whitespace handling, missing-value markers, text cleaning and tokenization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the four ASCII separators, as literal characters and as a regex character class body.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACES = r"\p{IsWhite_Space}\x1c-\x1f"
WORD_CHARACTERS = r"\p{L}\p{N}_"

# Strings that spreadsheets and DataFrame libraries use for missing values in CSV.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def strip(text: Column) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` only removes the space character by default."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return F.coalesce(strip(text), F.lit("")) == ""


def null_if_missing_marker(text: Column) -> Column:
    """Replace text with null if it is empty or exactly matches a missing-value marker."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match, or null if there is no match or the group is empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def full_match(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise an empty string."""
    return F.regexp_extract(text, rf"\A(?:{pattern})\z", 0)


def clean_text(text: Column) -> Column:
    """Lowercase a listing, remove its name and bullet labels, and keep only a-z, 0-9 and whitespace.

    A null listing becomes the string ``nan`` so the text models can distinguish it from an empty one.
    """
    lowercased = F.lower(F.coalesce(text, F.lit("nan")))
    return F.regexp_replace(
        lowercased, rf"item name:|bullet point [0-9]++:|[^a-z0-9{SPACES}]", ""
    )


def concat_name_and_bullets(item_name: Column, bullet_points: Column) -> Column:
    """Concatenate the name, a space and the space-separated bullets. Nulls are treated as empty."""
    return F.concat(
        F.coalesce(item_name, F.lit("")), F.lit(" "), F.concat_ws(" ", bullet_points)
    )


def words(text: Column) -> Column:
    """Split text on whitespace without normalizing it."""
    return F.regexp_extract_all(text, F.lit(f"[^{SPACES}]++"), 0)


def tokens(text: Column, stop_words: Sequence[str]) -> Column:
    """Extract lowercase tokens of two or more word characters, excluding stop words. Null yields an empty array."""
    all_tokens = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(f"[{WORD_CHARACTERS}]{{2,}}+"), 0
    )
    return (
        F.filter(all_tokens, lambda token: ~token.isin(*stop_words))
        if stop_words
        else all_tokens
    )


def normalize_for_tokenization(text: Column) -> Column:
    """Lowercase text and replace non-ASCII non-word characters with spaces, leaving its ``tokens`` unchanged."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    is_ascii = F.octet_length(lowercased) == F.length(lowercased)
    # Consuming a run of allowed characters in one match is faster than attempting a match at every character.
    allowed_pattern = rf"(?:[\x00-\x7f]++|[{WORD_CHARACTERS}])*+"
    return F.when(is_ascii, lowercased).otherwise(
        F.regexp_replace(lowercased, f"(?s)({allowed_pattern}).?", "$1 ")
    )


def build_bigrams(token_list: Column) -> Column:
    """Join each pair of adjacent tokens with a space."""
    n_bigrams = F.greatest(F.size(token_list) - 1, F.lit(0))
    return F.zip_with(
        F.slice(token_list, 1, n_bigrams),
        F.slice(token_list, 2, n_bigrams),
        lambda left, right: F.concat(left, F.lit(" "), right),
    )


def count_words_in_term(term: Column) -> Column:
    """Return 1 for a unigram and 2 for a bigram."""
    return F.when(term.contains(" "), 2).otherwise(1)
