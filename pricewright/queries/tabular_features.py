"""Value, unit and text features for the cleaned catalog, fitted on labelled products."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.text import count_words_in_term
from pricewright.functions.vectors import constant_array, get_active_entries
from pricewright.ml.scaling import MedianScaler
from pricewright.ml.sparse import OneHot
from pricewright.ml.stage import load_model, save_model
from pricewright.operators.cleaning import (
    clean_listings,
    nullify_missing_markers,
    parse_listings,
    filter_trainable_rows,
)
from pricewright.operators.terms import (
    count_terms_per_document,
    collect_stop_words,
    with_terms,
)
from pricewright.plans.tabular import feature_names, fit_tabular_features, text_weights
from pricewright.queries import sql_parts as sql
from pricewright.queries.cleaning import (
    BASELINE_SCORING_ROWS_SQL,
    baseline_scoring_rows,
)
from pricewright.runtime.layout import repartition_if_small
from pricewright.runtime.storage import join_path, materialize, create_scratch_folder
from pricewright.sources.tables import DataFolder, union_splits

_TRAINING_PRODUCTS_SQL = sql.products(sql.TRAINABLE)
_UNIT_CATEGORIES_SQL = f"""(
    SELECT unit, (row_number() OVER (ORDER BY unit) - 1)::INT AS category_no FROM {sql.CLEANED} GROUP BY unit
)"""


def _trainable_products(data: DataFolder, *columns: str) -> DataFrame:
    """Load training products. Parse, filter and project before deduplicating to avoid shuffling raw listings."""
    catalog_df = data.table("catalog_train")
    cleaned_df = clean_listings(
        repartition_if_small(catalog_df), data.table("unit_aliases")
    )
    return repartition_if_small(
        filter_trainable_rows(cleaned_df).select("sample_id", *columns).distinct(),
        part_of=catalog_df,
    )


def _load_field_by_split(data: DataFolder, field: str) -> tuple[DataFrame, DataFrame]:
    """Load one parsed field for cleaned labelled products and for all unlabelled products, deduplicating both."""
    labelled_df = clean_listings(
        data.table("catalog_train"), data.table("unit_aliases")
    )
    unlabelled_df = nullify_missing_markers(
        parse_listings(data.table("catalog_test"), data.table("unit_aliases"))
    )
    return (
        labelled_df.select("sample_id", field).distinct(),
        unlabelled_df.select("sample_id", field).distinct(),
    )


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unigrams and bigrams in each training product's name and bullet points."""
    data = DataFolder(spark, data_dir)
    products_df = _trainable_products(data, "text")
    stop_words = collect_stop_words(data.table("stop_words"))
    documents_df = with_terms(products_df, F.col("text"), stop_words, pairs=True)
    counts_df = count_terms_per_document(documents_df.select("sample_id", "terms"))
    n_words = count_words_in_term(F.col("term")).alias("n_words")
    return counts_df.select("sample_id", "term", n_words, "term_count")


NGRAM_COUNTS_SQL = f"""
SELECT sample_id, term, len(string_split(term, ' '))::INT AS n_words, count(*) AS term_count
FROM {sql.term_occurrences(_TRAINING_PRODUCTS_SQL, pairs=True)} GROUP BY ALL
"""


def tfidf_bigram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for training product names and bullet points over 5,000 unigrams and bigrams."""
    data = DataFolder(spark, data_dir)
    products_df = materialize(_trainable_products(data, "text"), "products")
    return (
        text_weights(collect_stop_words(data.table("stop_words")))
        .fit(products_df)
        .weight_rows(products_df)
        .drop("column_no")
    )


TFIDF_BIGRAM_SQL = f"""
WITH fitted AS {_TRAINING_PRODUCTS_SQL} SELECT sample_id, term, weight FROM {sql.term_weights("fitted", "fitted", 5_000, pairs=True)}
"""


def impute_scale_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each unlabelled product's value after imputing missing values with the training median."""
    labelled_df, unlabelled_df = _load_field_by_split(
        DataFolder(spark, data_dir), "value"
    )
    scaler = MedianScaler("value").fit(labelled_df)
    scaled_df = scaler.transform(unlabelled_df).filter(F.lit(scaler.is_fitted))
    return scaled_df.select("sample_id", "was_missing", "filled_value", "scaled_value")


def _scaled_values_sql(train_relation: str, input_relation: str) -> str:
    return f"""(
    WITH statistics AS (
        SELECT median(value) AS middle, avg(value) AS mean,
            CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS deviation
        FROM {train_relation}
    )
    SELECT *, (filled_value - (SELECT mean FROM statistics)) / (SELECT deviation FROM statistics) AS scaled_value
    FROM (
        SELECT *, NOT coalesce(isfinite(value), false) AS was_missing,
            CASE WHEN was_missing THEN (SELECT middle FROM statistics) ELSE value END AS filled_value
        FROM {input_relation}
    )
)"""


IMPUTE_SCALE_VALUE_SQL = f"""
SELECT sample_id, was_missing, filled_value, scaled_value
FROM {_scaled_values_sql(sql.products(sql.CLEANED), f"({BASELINE_SCORING_ROWS_SQL})")} WHERE scaled_value IS NOT NULL
"""


def one_hot_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each unlabelled product's unit. Units not seen in training encode as all zeros."""
    labelled_df, unlabelled_df = _load_field_by_split(
        DataFolder(spark, data_dir), "unit"
    )
    return (
        OneHot("unit")
        .fit(labelled_df)
        .transform(unlabelled_df)
        .select(
            "sample_id",
            "unit",
            F.get(get_active_entries(F.col("indicators")), 0)["column_no"].alias(
                "category_no"
            ),
            vector_to_array(F.col("indicators")).cast("array<int>").alias("indicators"),
        )
    )


ONE_HOT_UNIT_SQL = f"""
WITH units AS {_UNIT_CATEGORIES_SQL}
SELECT sample_id, unit, category_no, [(i IS NOT DISTINCT FROM category_no)::INT FOR i IN range(n_units)] AS indicators
FROM (
    SELECT sample_id, coalesce(unit, 'missing') AS unit, (SELECT count(*) FROM units) AS n_units
    FROM ({BASELINE_SCORING_ROWS_SQL})
) LEFT JOIN units USING (unit)
"""


def tabular_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the feature pipeline, then return the named non-zero features for both catalogs.

    The ``value`` feature is always included, even when it is zero.
    """
    data = DataFolder(spark, data_dir)
    path = join_path(create_scratch_folder(spark, "tabular"), "features")
    train_df = materialize(
        _trainable_products(data, "text", "value", "unit"), "products"
    )
    save_model(
        spark,
        fit_tabular_features(train_df, collect_stop_words(data.table("stop_words"))),
        path,
    )
    feature_model = load_model(path)
    features_df = feature_model.transform(
        union_splits(train_df, baseline_scoring_rows(spark, data_dir))
    )
    features_df = features_df.filter(F.lit(feature_model.stages[0].is_fitted))

    value_entry = F.struct(
        F.lit(0).alias("column_no"), F.col("scaled_value").alias("entry")
    )
    entries_df = features_df.select(
        "*",
        F.posexplode(
            F.array_prepend(get_active_entries(F.col("features")), value_entry)
        ),
    )
    feature_index = F.col("col.column_no")
    feature_value = F.col("col.entry")
    return entries_df.filter(
        (F.col("pos") == 0) | (feature_index > 0) & (feature_value != 0)
    ).select(
        "split",
        "sample_id",
        feature_index,
        constant_array(feature_names(feature_model), "string")[feature_index].alias(
            "feature"
        ),
        feature_value.alias("feature_value"),
    )


TABULAR_TEXT_FEATURES_SQL = f"""
WITH fitted AS {_TRAINING_PRODUCTS_SQL},
unlabelled AS ({BASELINE_SCORING_ROWS_SQL}),
applied AS (SELECT 'train' AS split, * EXCLUDE (price) FROM fitted UNION ALL SELECT 'test', * FROM unlabelled),
units AS {_UNIT_CATEGORIES_SQL},
weights AS (
    SELECT 'train' AS split, * FROM {sql.term_weights("fitted", "fitted", 5_000, pairs=True)}
    UNION ALL SELECT 'test', * FROM {sql.term_weights("fitted", "unlabelled", 5_000, pairs=True)}
)
SELECT split, sample_id, 0 AS column_no, 'value' AS feature, scaled_value AS feature_value
FROM {_scaled_values_sql("fitted", "applied")} WHERE scaled_value IS NOT NULL
UNION ALL
SELECT split, sample_id, 1 + category_no, 'unit=' || units.unit, 1
FROM applied JOIN units ON coalesce(applied.unit, 'missing') = units.unit
UNION ALL
SELECT split, sample_id, (1 + (SELECT count(*) FROM units) + column_no)::INT, 'text=' || term, weight FROM weights
"""
