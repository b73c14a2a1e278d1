"""Vocabulary, TF-IDF and sparse feature matrix queries for raw listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.numbers import null_if_nan
from pricewright.functions.vectors import get_active_entries
from pricewright.ml.sparse import TfIdf, TfIdfModel
from pricewright.operators.products import deduplicate_products
from pricewright.operators.terms import collect_stop_words
from pricewright.plans import sparse_text
from pricewright.plans.sparse_text import WORDS, WORDS_AND_BRAND, TextRecipe
from pricewright.queries import sql_parts as sql
from pricewright.runtime.storage import join_path, materialize, create_scratch_folder
from pricewright.sources.tables import DataFolder

_LABELLED_TEXTS = sql.cleaned_texts(sql.products("catalog_train"))


def _load_documents(data: DataFolder, table: str) -> DataFrame:
    return sparse_text.text_inputs(deduplicate_products(data.table(table))).select(
        "sample_id", "cleaned_text"
    )


def _build_tfidf_estimator(data: DataFolder, config: TextRecipe) -> TfIdf:
    return config.term_weights(collect_stop_words(data.table("stop_words")))


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10,000 most frequent unigrams and bigrams with their feature indices and IDF values."""
    data = DataFolder(spark, data_dir)
    return _build_tfidf_estimator(data, WORDS_AND_BRAND).vocabulary(
        _load_documents(data, "catalog_train")
    )


TOP_TERMS_SQL = f"SELECT * FROM {sql.vocabulary(_LABELLED_TEXTS, 10_000, pairs=True)}"


def tfidf_unigram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unigram TF-IDF weights for each labelled product using a 5,000-term vocabulary."""
    data = DataFolder(spark, data_dir)
    documents_df = materialize(_load_documents(data, "catalog_train"), "texts")
    return (
        _build_tfidf_estimator(data, WORDS)
        .fit(documents_df)
        .weight_rows(documents_df)
        .drop("column_no")
    )


TFIDF_UNIGRAM_SQL = f"""
SELECT sample_id, term, weight FROM {sql.term_weights(_LABELLED_TEXTS, _LABELLED_TEXTS, 5_000, pairs=False)}
"""


def tfidf_apply_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a TF-IDF model on labelled products, save and reload it, then compute weights for unlabelled products."""
    data = DataFolder(spark, data_dir)
    path = join_path(create_scratch_folder(spark, "terms"), "vocabulary")
    _build_tfidf_estimator(data, WORDS_AND_BRAND).fit(
        _load_documents(data, "catalog_train")
    ).save(path)
    return TfIdfModel.load(path).weight_rows(_load_documents(data, "catalog_test"))


TFIDF_APPLY_UNLABELLED_SQL = f"""
SELECT * FROM {sql.term_weights(_LABELLED_TEXTS, sql.cleaned_texts(sql.products("catalog_test")), 10_000, pairs=True)}
"""


def sparse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text baseline's non-zero features: TF-IDF weights, pack quantity, ounces and brand code."""
    data = DataFolder(spark, data_dir)
    inputs_df = sparse_text.stored_text_inputs(data.table("catalog_train"))
    feature_model = sparse_text.fit_text_features(
        inputs_df, collect_stop_words(data.table("stop_words")), WORDS_AND_BRAND
    )
    entries_df = feature_model.transform(inputs_df).select(
        "sample_id", F.inline(get_active_entries(F.col("features")))
    )
    return entries_df.filter(F.col("entry") != 0).select(
        "sample_id",
        "column_no",
        null_if_nan(F.col("entry")).alias("feature_value"),
        F.lit(sparse_text.feature_width(feature_model)).alias("width"),
    )


SPARSE_FEATURES_SQL = f"""
WITH terms AS (SELECT count(*) AS n FROM ({TOP_TERMS_SQL})),
cells AS (
    SELECT sample_id, column_no, weight AS feature_value
    FROM {sql.term_weights(_LABELLED_TEXTS, _LABELLED_TEXTS, 10_000, pairs=True)}
    UNION ALL
    SELECT sample_id, (SELECT n FROM terms) + unnest(range(3)), unnest([pack_qty::DOUBLE, ounces, brand_code::DOUBLE])
    FROM (
        SELECT sample_id, {sql.LEFTMOST_PACK_QTY} AS pack_qty, {sql.OUNCES} AS ounces, {sql.BRAND} AS brand
        FROM {sql.products("catalog_train")}
    ) JOIN {sql.first_seen_codes(sql.BRAND, "brand")} USING (brand)
)
SELECT sample_id, column_no::INT AS column_no, feature_value, (SELECT n + 3 FROM terms)::INT AS width
FROM cells WHERE feature_value IS DISTINCT FROM 0
"""
