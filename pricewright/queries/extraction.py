"""Queries that extract fields from anywhere in the raw listing text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions import extract, listing, text
from pricewright.ml.codes import FirstSeenIndexerModel, FirstSeenIndexer
from pricewright.operators.sampling import take_first_products
from pricewright.plans.sparse_text import text_inputs
from pricewright.queries import sql_parts as sql
from pricewright.runtime.layout import repartition_if_small, with_columns_once
from pricewright.runtime.storage import join_path, materialize, create_scratch_folder
from pricewright.sources.tables import DataFolder

PREVIEW_SIZE = 5


def _catalog_content() -> Column:
    return F.col("catalog_content")


def _extract_listing_fields(
    spark: SparkSession, data_dir: str, table: str = "catalog_train", **fields: Column
) -> DataFrame:
    return with_columns_once(
        repartition_if_small(DataFolder(spark, data_dir).table(table)), **fields
    ).select("sample_id", *fields)


def pack_quantity_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing's pack quantity and rule number, using the highest-priority match of twelve patterns."""
    return _extract_listing_fields(
        spark, data_dir, match=extract.extract_ranked_pack_match(_catalog_content())
    ).select("sample_id", "match.*")


PACK_QUANTITY_PRIORITY_SQL = f"""
SELECT sample_id, {sql.PRIORITY_PACK_QTY} AS pack_qty,
    list_position([n IS NOT NULL FOR n IN {sql.PACK_COUNTS}], true) AS rule_no
FROM catalog_train
"""


def pack_quantity_leftmost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pack quantity used by the text baselines: the leftmost match of three patterns."""
    return _extract_listing_fields(
        spark,
        data_dir,
        pack_qty=extract.extract_leftmost_pack_quantity(_catalog_content()),
    )


PACK_QUANTITY_LEFTMOST_SQL = (
    f"SELECT sample_id, {sql.LEFTMOST_PACK_QTY} AS pack_qty FROM catalog_train"
)


def value_unit_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first value and raw unit found anywhere in each listing, as used by the main model."""
    value = extract.extract_value(_catalog_content())
    unit = extract.extract_unit(_catalog_content())
    return _extract_listing_fields(spark, data_dir, value=value, unit=unit)


VALUE_UNIT_SEARCH_SQL = f"""
SELECT sample_id, {sql.SEARCHED_VALUE} AS value, {sql.SEARCHED_UNIT} AS unit FROM catalog_train
"""


def quantity_ounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first weight in each listing, converted to ounces."""
    return _extract_listing_fields(
        spark, data_dir, quantity_oz=extract.extract_quantity_ounces(_catalog_content())
    )


QUANTITY_OUNCES_SQL = (
    f"SELECT sample_id, {sql.OUNCES} AS quantity_oz FROM catalog_train"
)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each listing's text to plain lowercase words."""
    return _extract_listing_fields(
        spark, data_dir, cleaned_text=text.clean_text(_catalog_content())
    )


CLEAN_TEXT_SQL = (
    f"SELECT sample_id, {sql.CLEANED_TEXT} AS cleaned_text FROM catalog_train"
)


def brand_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing's brand and label-encode it in order of first appearance."""
    brands = materialize(
        _extract_listing_fields(
            spark, data_dir, brand=extract.brand(_catalog_content())
        ),
        "brands",
    )
    return (
        FirstSeenIndexer("brand")
        .fit(brands)
        .transform(brands)
        .select("sample_id", "brand", "brand_code")
    )


BRAND_CODES_SQL = f"""
SELECT sample_id, brand, brand_code
FROM (SELECT sample_id, {sql.BRAND} AS brand FROM catalog_train)
JOIN {sql.first_seen_codes(sql.BRAND, "brand")} USING (brand)
"""


def _fit_unit_codes(spark: SparkSession, data_dir: str) -> FirstSeenIndexerModel:
    return FirstSeenIndexer("unit").fit(
        _extract_listing_fields(
            spark, data_dir, unit=extract.extract_unit(_catalog_content())
        )
    )


def unit_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main model's mapping of raw units to codes, in order of first appearance, as saved for scoring."""
    path = join_path(create_scratch_folder(spark, "units"), "codes")
    _fit_unit_codes(spark, data_dir).save(path)
    codes = FirstSeenIndexerModel.load(path).codes
    n_units = F.lit(codes.count()).cast("int").alias("n_units")
    return codes.select(
        "unit", F.col("unit_code").cast("int"), "first_sample_id", n_units
    )


UNIT_CODES_SQL = f"""
SELECT unit, unit_code::INT AS unit_code, first_sample_id, (count(*) OVER ())::INT AS n_units
FROM {sql.first_seen_codes(sql.SEARCHED_UNIT, "unit")}
"""


def unit_codes_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the unlabelled listings' units with codes fitted on the labelled listings; unseen units get -1."""
    units = _extract_listing_fields(
        spark, data_dir, "catalog_test", unit=extract.extract_unit(_catalog_content())
    )
    return (
        _fit_unit_codes(spark, data_dir)
        .transform(units)
        .select("sample_id", "unit", F.col("unit_code").cast("int"))
    )


UNIT_CODES_APPLY_SQL = f"""
SELECT sample_id, unit, coalesce(unit_code, -1)::INT AS unit_code
FROM (SELECT sample_id, {sql.SEARCHED_UNIT} AS unit FROM catalog_test)
LEFT JOIN {sql.first_seen_codes(sql.SEARCHED_UNIT, "unit")} USING (unit)
"""


def extractor_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products where extractors disagree on pack quantity, value or unit, giving the models different inputs."""
    extracted = _extract_listing_fields(
        spark,
        data_dir,
        priority_qty=extract.extract_ranked_pack_quantity(_catalog_content()),
        leftmost_qty=extract.extract_leftmost_pack_quantity(_catalog_content()),
        line_value=listing.line_value(_catalog_content()),
        search_value=extract.extract_value(_catalog_content()),
        line_unit=listing.line_unit(_catalog_content()),
        search_unit=extract.extract_unit(_catalog_content()),
    )
    mismatch_flags = {
        "pack_differs": F.col("priority_qty") != F.col("leftmost_qty"),
        "value_differs": F.coalesce("line_value", F.lit(0.0)) != F.col("search_value"),
        "unit_differs": F.coalesce("line_unit", F.lit(extract.UNKNOWN))
        != F.col("search_unit"),
    }
    return (
        extracted.withColumns(mismatch_flags)
        .filter(F.greatest(*mismatch_flags))
        .distinct()
    )


EXTRACTOR_DISAGREEMENT_SQL = f"""
SELECT *, priority_qty <> leftmost_qty AS pack_differs, coalesce(line_value, 0) <> search_value AS value_differs,
    coalesce(line_unit, 'unknown') <> search_unit AS unit_differs
FROM (
    SELECT sample_id, {sql.PRIORITY_PACK_QTY} AS priority_qty, {sql.LEFTMOST_PACK_QTY} AS leftmost_qty, value AS line_value,
        {sql.SEARCHED_VALUE} AS search_value, spelling AS line_unit, {sql.SEARCHED_UNIT} AS search_unit
    FROM {sql.with_line_fields(sql.products("catalog_train"))}
)
WHERE pack_differs OR value_differs OR unit_differs
"""


def catalog_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the engineered features of the first few labelled products, as a sanity check before a long run."""
    return text_inputs(
        take_first_products(
            DataFolder(spark, data_dir).table("catalog_train"), PREVIEW_SIZE
        )
    ).drop("price")


CATALOG_PREVIEW_SQL = f"""
SELECT sample_id, {sql.LEFTMOST_PACK_QTY} AS pack_qty, {sql.OUNCES} AS quantity_oz, {sql.BRAND} AS brand,
    {sql.CLEANED_TEXT} AS cleaned_text
FROM {sql.products("catalog_train")} ORDER BY sample_id LIMIT 5
"""
