"""Queries that parse and clean the catalogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions import listing
from pricewright.operators import cleaning
from pricewright.operators.cleaning import CLEANED_COLUMNS
from pricewright.operators.products import deduplicate_products
from pricewright.plans.cleaning import (
    audit_cleaning,
    clean_catalogs,
    write_cleaned_unlabelled,
)
from pricewright.queries import sql_parts as sql
from pricewright.runtime.layout import repartition_if_small, with_columns_once
from pricewright.runtime.storage import create_scratch_folder
from pricewright.sources.csv_files import read_cleaned_catalog
from pricewright.sources.tables import TEST, TRAIN, DataFolder
from pricewright.sources.units import UNIT_SPELLINGS, built_in_unit_aliases


def catalog_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the key-value lines of each labelled listing into typed columns, with normalised units."""
    data = DataFolder(spark, data_dir)
    parsed = cleaning.parse_listings(
        repartition_if_small(data.table("catalog_train")), data.table("unit_aliases")
    )
    return parsed.select(*CLEANED_COLUMNS)


CATALOG_PARSE_SQL = f"SELECT * FROM {sql.parse_catalog(sql.LABELLED)}"


def bullet_point_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each labelled product's bullet points into rows, numbered from 1 in order of appearance."""
    products = deduplicate_products(DataFolder(spark, data_dir).table("catalog_train"))
    bullets = products.select(
        "sample_id", F.posexplode(listing.bullet_points(F.col("catalog_content")))
    )
    return bullets.select(
        "sample_id", (F.col("pos") + 1).alias("bullet_no"), F.col("col").alias("bullet")
    )


BULLET_POINT_ROWS_SQL = f"""
SELECT sample_id, generate_subscripts(bullet_points, 1)::INT AS bullet_no, unnest(bullet_points) AS bullet
FROM {sql.with_line_fields(sql.products("catalog_train"))}
"""


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job, and return the cleaned labelled catalog as read back from its CSV."""
    data = DataFolder(spark, data_dir)
    paths = data.table_path("catalog_train"), data.table_path("catalog_test")
    return clean_catalogs(
        spark,
        *paths,
        create_scratch_folder(spark, "cleaned"),
        data.table("unit_aliases"),
    )


CLEAN_CATALOG_SQL = f"SELECT * FROM {sql.CLEANED}"


def clean_unlabelled_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed, unfiltered unlabelled catalog as CSV, and read it back the same way the model jobs do."""
    data = DataFolder(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "cleaned")
    path = write_cleaned_unlabelled(
        data.table("catalog_test"), data.table("unit_aliases"), scratch_dir
    )
    return read_cleaned_catalog(spark, path)


CLEAN_UNLABELLED_CATALOG_SQL = (
    f"SELECT * FROM {sql.parse_catalog_with_nulls(sql.UNLABELLED)}"
)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and products rejected by each cleaning rule, and write out the rejected rows."""
    data = DataFolder(spark, data_dir)
    return audit_cleaning(
        data.table("catalog_train"),
        data.table("unit_aliases"),
        create_scratch_folder(spark, "funnel"),
    )


CLEANING_FUNNEL_SQL = f"""
SELECT outcome, count(sample_id) AS n_rows, count(DISTINCT sample_id) AS n_products
FROM (SELECT unnest(['no_value', 'no_unit', 'no_name', 'value_range', 'price_range', 'kept']) AS outcome)
LEFT JOIN (
    SELECT sample_id, CASE
        WHEN value IS NULL THEN 'no_value'
        WHEN unit IS NULL THEN 'no_unit'
        WHEN item_name IS NULL THEN 'no_name'
        WHEN value NOT BETWEEN 0 AND 561.4 THEN 'value_range'
        WHEN price BETWEEN 0 AND 437.578 THEN 'kept'
        ELSE 'price_range' END AS outcome
    FROM {sql.parse_catalog_with_nulls(sql.LABELLED)}
) USING (outcome)
GROUP BY outcome
"""


def _filter_by_rules(spark: SparkSession, data_dir: str, *rule_names: str) -> DataFrame:
    df = cleaning.nullify_missing_markers(catalog_parse(spark, data_dir))
    for rule_name in rule_names:
        df = df.filter(cleaning.build_cleaning_rules()[rule_name])
    return df


def complete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed labelled rows with a non-null value, unit and name, including outliers."""
    return _filter_by_rules(spark, data_dir, "no_value", "no_unit", "no_name")


COMPLETE_LISTINGS_SQL = f"""
SELECT * FROM {sql.parse_catalog_with_nulls(sql.LABELLED)} WHERE value IS NOT NULL AND unit IS NOT NULL AND item_name IS NOT NULL
"""


def plausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed labelled rows whose value is within the outlier bounds."""
    return _filter_by_rules(spark, data_dir, "value_range")


PLAUSIBLE_VALUES_SQL = f"SELECT * FROM {sql.parse_catalog_with_nulls(sql.LABELLED)} WHERE value BETWEEN 0 AND 561.4"


def plausible_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed labelled rows whose price is within the outlier bounds."""
    return _filter_by_rules(spark, data_dir, "price_range")


PLAUSIBLE_PRICES_SQL = f"SELECT * FROM {sql.parse_catalog_with_nulls(sql.LABELLED)} WHERE price BETWEEN 0 AND 437.578"


def unit_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each unit spelling with its normalised unit and row count per split, to help find missing aliases."""
    data = DataFolder(spark, data_dir)
    spellings = with_columns_once(
        data.catalogs(), spelling=listing.line_unit(F.col("catalog_content"))
    )
    counts = (
        spellings.filter(F.col("spelling").isNotNull())
        .groupBy("spelling")
        .agg(
            *(
                F.count_if(F.col("split") == split).alias(f"n_{split}")
                for split in (TRAIN, TEST)
            )
        )
    )
    report = cleaning.with_unit(counts, data.table("unit_aliases"))
    return report.select("spelling", "unit", "has_alias", "n_train", "n_test")


UNIT_SPELLING_REPORT_SQL = f"""
SELECT spelling, coalesce(any_value(a.unit), spelling) AS unit, count(a.unit) > 0 AS has_alias,
    count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
FROM {sql.with_line_fields(sql.CATALOGS)} LEFT JOIN unit_aliases a USING (spelling)
WHERE spelling IS NOT NULL GROUP BY spelling
"""


def built_in_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled row's raw and normalised unit, using the built-in aliases instead of the alias table."""
    catalog = repartition_if_small(DataFolder(spark, data_dir).table("catalog_train"))
    spellings = catalog.select(
        "sample_id", listing.line_unit(F.col("catalog_content")).alias("spelling")
    )
    return cleaning.with_unit(spellings, built_in_unit_aliases(spark)).select(
        "sample_id", "spelling", "unit"
    )


BUILT_IN_UNITS_SQL = f"""
SELECT sample_id, spelling,
    CASE {" ".join(f"WHEN spelling IN {spellings} THEN '{unit}'" for unit, spellings in UNIT_SPELLINGS.items())}
    ELSE spelling END AS unit
FROM {sql.with_line_fields("catalog_train")}
"""


def bullets_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each labelled row's bullet points to a JSON array, as stored in the cleaned CSV."""
    catalog = repartition_if_small(DataFolder(spark, data_dir).table("catalog_train"))
    bullets = listing.bullets_to_json(listing.bullet_points(F.col("catalog_content")))
    return catalog.select("sample_id", bullets.alias("bullet_points"))


BULLETS_AS_JSON_SQL = f"""
SELECT sample_id, to_json(bullet_points)::VARCHAR AS bullet_points FROM {sql.with_line_fields("catalog_train")}
"""


def baseline_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tabular baselines' training set: the combined text, value, unit and price of each cleaned row."""
    data = DataFolder(spark, data_dir)
    cleaned = cleaning.clean_listings(
        repartition_if_small(data.table("catalog_train")), data.table("unit_aliases")
    )
    return cleaning.filter_trainable_rows(cleaned)


BASELINE_TRAINING_ROWS_SQL = f"SELECT * FROM {sql.TRAINABLE}"


def baseline_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tabular baselines' inputs for each distinct unlabelled product, keeping rows with nulls."""
    data = DataFolder(spark, data_dir)
    parsed = cleaning.parse_listings(
        data.table("catalog_test"), data.table("unit_aliases")
    )
    return deduplicate_products(
        cleaning.select_tabular_inputs(cleaning.nullify_missing_markers(parsed)).drop(
            "price"
        )
    )


BASELINE_SCORING_ROWS_SQL = f"SELECT DISTINCT * EXCLUDE (price) FROM {sql.tabular(sql.parse_catalog_with_nulls(sql.UNLABELLED))}"
