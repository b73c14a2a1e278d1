"""Parsing and cleaning of raw listings. Nothing here shuffles, so it also works on streaming DataFrames."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions import listing
from pricewright.functions.numbers import null_if_nan
from pricewright.functions.text import (
    is_blank,
    concat_name_and_bullets,
    null_if_missing_marker,
)
from pricewright.runtime.joins import lookup_join
from pricewright.runtime.layout import with_columns_once

CLEANED_COLUMNS = (
    "sample_id",
    "item_name",
    "bullet_points",
    "value",
    "unit",
    "image_link",
    "price",
)
KEPT = "kept"


@dataclass(frozen=True)
class OutlierLimits:
    """Upper bounds for value and price; anything above is an outlier."""

    max_value: float = 561.4
    max_price: float = 437.578


def with_unit(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Look up each ``spelling`` and add ``unit`` and ``has_alias``. With no alias, the unit defaults to the spelling."""
    joined = lookup_join(df, aliases.select("spelling", "unit"), ["spelling"])
    return joined.withColumns(
        {"has_alias": F.col("unit").isNotNull(), "unit": F.coalesce("unit", "spelling")}
    )


def parse_listings(catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``item_name``, ``bullet_points``, ``value`` and ``unit``. A missing or NaN price becomes null."""
    text = F.col("catalog_content")
    extracted = with_columns_once(
        catalog,
        item_name=listing.item_name(text),
        value=listing.line_value(text),
        spelling=listing.line_unit(text),
    )
    price = (
        null_if_nan(F.col("price"))
        if "price" in catalog.columns
        else F.lit(None).cast("double")
    )
    parsed = with_unit(extracted, aliases).drop("spelling", "has_alias")
    return parsed.withColumns(
        {"bullet_points": listing.bullet_points(text), "price": price}
    )


def nullify_missing_markers(parsed: DataFrame) -> DataFrame:
    """Replace missing-value markers in text fields with null, as a CSV round trip would.

    Unit aliases are resolved first, so ``None`` becomes null while ``N/A`` has already been mapped to ``other``.
    """
    return parsed.withColumns(
        {
            name: null_if_missing_marker(F.col(name))
            for name in ("item_name", "unit", "image_link")
        }
    )


def build_cleaning_rules(limits: OutlierLimits = OutlierLimits()) -> dict[str, Column]:
    """Return the predicates a valid row must satisfy, in evaluation order and keyed by rejection reason."""
    return {
        "no_value": F.col("value").isNotNull(),
        "no_unit": F.col("unit").isNotNull(),
        "no_name": F.col("item_name").isNotNull(),
        "value_range": F.col("value").between(0, limits.max_value),
        "price_range": F.col("price").between(0, limits.max_price),
    }


def with_outcome(
    catalog: DataFrame, aliases: DataFrame, limits: OutlierLimits = OutlierLimits()
) -> DataFrame:
    """Parse labelled listings and add each row's ``outcome``: the first rule it fails, or ``kept`` if all pass."""
    violations = [
        F.when(~rule.eqNullSafe(True), outcome)
        for outcome, rule in build_cleaning_rules(limits).items()
    ]
    return nullify_missing_markers(parse_listings(catalog, aliases)).withColumn(
        "outcome", F.coalesce(*violations, F.lit(KEPT))
    )


def clean_listings(
    catalog: DataFrame, aliases: DataFrame, limits: OutlierLimits = OutlierLimits()
) -> DataFrame:
    """Parse labelled listings and filter out incomplete rows and outliers."""
    rules = build_cleaning_rules(limits)
    # Price needs no parsing, so filter on it first to allow predicate pushdown.
    df = nullify_missing_markers(
        parse_listings(catalog.filter(rules.pop("price_range")), aliases)
    )
    for rule in rules.values():
        df = df.filter(rule)
    return df


def select_tabular_inputs(cleaned: DataFrame) -> DataFrame:
    """Select the tabular model inputs: a combined ``text`` column, plus value, unit and price."""
    text = concat_name_and_bullets(F.col("item_name"), F.col("bullet_points"))
    return with_columns_once(cleaned, text=text).select(
        "sample_id", "text", "value", "unit", "price"
    )


def filter_trainable_rows(cleaned: DataFrame) -> DataFrame:
    """Return the rows of ``select_tabular_inputs`` that have a price, value, unit and non-blank text."""
    return (
        select_tabular_inputs(cleaned)
        .dropna(subset=["price", "value", "unit"])
        .filter(~is_blank(F.col("text")))
    )
