"""Built-in unit aliases for callers that do not provide their own alias table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.vectors import constant_array
from pricewright.runtime.layout import listed

# Maps each canonical unit to the exact spellings found in listings.
UNIT_SPELLINGS = {
    "ounce": ["Ounce", "ounce", "oz", "Oz", "OZ", "ounces", "Ounces"],
    "pound": ["Pound", "pound", "lb", "LB", "pounds", "Pounds"],
    "gram": ["Gram", "gram", "gramm", "grams", "Grams(gm)", "gr"],
    "kilogram": ["kg"],
    "fluid_ounce": [
        "Fl Oz",
        "fl oz",
        "FL Oz",
        "FL OZ",
        "Fl. Oz",
        "Fl oz",
        "fl. oz.",
        "Fluid Ounce",
        "fluid ounce",
        "fluid ounces",
        "Fluid Ounces",
        "fluid ounce(s)",
        "Fl.oz",
        "Fl Ounce",
        "Fluid ounce",
    ],
    "liter": ["Liters", "ltr"],
    "milliliter": ["milliliter", "millilitre", "mililitro"],
    "count": ["Count", "count", "ct", "CT", "COUNT"],
    "each": ["each", "Each"],
    "pack": ["pack", "Pack", "packs", "Packs", "PACK"],
    "bottle": ["bottle", "Bottle", "bottles"],
    "can": ["can", "Can"],
    "bag": ["bag", "Bag"],
    "box": ["box", "Box"],
    "pouch": ["pouch", "Pouch"],
    "jar": ["jar", "Jar"],
    "carton": ["carton", "Carton"],
    "bucket": ["bucket", "Bucket"],
    "other": [
        "Piece",
        "K-Cups",
        "Tea bags",
        "Tea Bags",
        "Ziplock bags",
        "Paper Cupcake Liners",
        "capsule",
        "unità",
        "units",
        "Foot",
        "Sq Ft",
        "sq ft",
        "in",
        "per Carton",
        "per Box",
        "Per Package",
        "BOX/12",
        "7,2 oz",
        "product_weight",
        "---",
        "-",
        "1",
        "8",
        "24",
        "varies",
        "various",
        "N/A",
        "n/a",
        "NA",
        "na",
    ],
}


def built_in_unit_aliases(spark: SparkSession) -> DataFrame:
    """Return a lookup table mapping each known ``spelling`` to its canonical ``unit``."""
    aliases = [
        {"spelling": text, "unit": unit}
        for unit, spellings in UNIT_SPELLINGS.items()
        for text in spellings
    ]
    return listed(spark).select(
        F.inline(constant_array(aliases, "struct<spelling: string, unit: string>"))
    )
