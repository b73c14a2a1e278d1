"""Check query results on a small catalog against hand-computed values."""

from datetime import UTC, datetime
from math import exp, hypot, log, pi, sqrt

import pytest

from pricewright.queries import (
    embeddings,
    evaluation,
    pictures,
    profiling,
    tabular_features,
    text_features,
)
from tests.compare import assert_rows
from tests.shop import write_tables

# Each term appears in two or one of the three labelled products: IDF = ln(4 / (1 + document frequency)) + 1.
IN_TWO, IN_ONE = log(4 / 3) + 1, log(2) + 1
# The labelled values are 1, 2 and 6: median 2, mean 3, sum of squared deviations 14.
EXPECTED_STDDEV = sqrt(14 / 3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    def make_listing(
        sample_id: int,
        name: str,
        value: object,
        unit: str,
        image_link: str | None,
        price: float | None,
    ) -> dict:
        text = f"Item Name: {name}\nValue: {value}\nUnit: {unit}"
        return {
            "sample_id": sample_id,
            "catalog_content": text,
            "image_link": image_link,
            "price": price,
        }

    def make_vector_row(sample_id: int, split: str, dim: int | None) -> dict:
        embedding = None if dim is None else [1.0] * dim
        return {
            "sample_id": sample_id,
            "split": split,
            "embedding": embedding,
            "modified_at": datetime.now(UTC),
        }

    tea = make_listing(1, "tea, tea", 1, "oz", "http://a/x", 10.0)
    train_rows = [
        tea,
        tea,
        make_listing(2, "the tea, rice", 2, "jar", "http://b/x", 20.0),
    ]
    train_rows += [make_listing(3, "oil", 6, "oz", "http://b/x", 30.0)]
    predictions = [
        (1, 10.0, 30.0),
        (1, 10.0, 30.0),
        (2, 20.0, 20.0),
        (3, 30.0, 20.0),
        (9, 5.0, -0.5),
    ]
    tables = {
        "catalog_train": train_rows,
        "catalog_test": [
            make_listing(7, "rice salt", "?", "jar", None, None),
            make_listing(8, "salt", 10, "sack", None, None),
        ],
        "unit_aliases": [{"spelling": "oz", "unit": "ounce"}],
        "stop_words": [
            {"word": word} for word in ("the", "value", "unit", "oz", "jar")
        ],
        "image_responses": [
            {"url": f"http://{host}/x", "status_code": 200, "body": b"same"}
            for host in "ab"
        ],
        "text_vectors": [
            make_vector_row(1, "train", 1024),
            make_vector_row(2, "train", 5),
            make_vector_row(7, "train", 1024),
        ],
        "image_vectors": [
            make_vector_row(7, "test", None),
            make_vector_row(8, "test", 385),
        ],
        "holdout_predictions": [
            {
                "sample_id": sample_id,
                "run_name": "a",
                "price": price,
                "log_prediction": log(1 + predicted),
            }
            for sample_id, price, predicted in predictions
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


# The products' terms are "tea tea", "tea rice" and "oil". With bigrams, these are their weights by column index.
FIRST = hypot(2 * IN_TWO, IN_ONE)
SECOND = hypot(IN_TWO, IN_ONE, IN_ONE)
EXPECTED_TFIDF_WEIGHTS = [
    (1, "tea", 2, 2 * IN_TWO / FIRST),
    (1, "tea tea", 4, IN_ONE / FIRST),
    (2, "rice", 1, IN_ONE / SECOND),
    (2, "tea", 2, IN_TWO / SECOND),
    (2, "tea rice", 3, IN_ONE / SECOND),
    (3, "oil", 0, 1.0),
]


def test_top_terms(spark, folder):
    actual = text_features.top_terms(spark, folder).select("term", "column_no", "idf")
    vocabulary = ["oil", "rice", "tea", "tea rice", "tea tea"]
    assert_rows(
        actual,
        [
            (term, index, IN_TWO if term == "tea" else IN_ONE)
            for index, term in enumerate(vocabulary)
        ],
    )


def test_tfidf_weights(spark, folder):
    l2_norm = hypot(IN_TWO, IN_ONE)
    unigram_weights = [
        (1, "tea", 1.0),
        (2, "tea", IN_TWO / l2_norm),
        (2, "rice", IN_ONE / l2_norm),
        (3, "oil", 1.0),
    ]
    assert_rows(text_features.tfidf_unigram(spark, folder), unigram_weights)
    assert_rows(
        tabular_features.tfidf_bigram(spark, folder),
        [(*row[:2], row[3]) for row in EXPECTED_TFIDF_WEIGHTS],
    )
    assert_rows(
        text_features.tfidf_apply_unlabelled(spark, folder), [(7, "rice", 1, 1.0)]
    )


def test_sparse_features(spark, folder):
    entries = [
        (sample_id, index, weight)
        for sample_id, _, index, weight in EXPECTED_TFIDF_WEIGHTS
    ]
    # Every pack size is 1, the ounces feature is always null, and the three brands are encoded as 0, 1 and 2.
    entries += [
        (sample_id, *entry)
        for sample_id in (1, 2, 3)
        for entry in [(5, 1.0), (6, None)]
    ]
    entries += [(2, 7, 1.0), (3, 7, 2.0)]
    assert_rows(
        text_features.sparse_features(spark, folder), [(*entry, 8) for entry in entries]
    )


def test_value_scaling_and_unit_one_hot_encoding(spark, folder):
    expected = [
        (7, True, 2.0, -1 / EXPECTED_STDDEV),
        (8, False, 10.0, 7 / EXPECTED_STDDEV),
    ]
    assert_rows(tabular_features.impute_scale_value(spark, folder), expected)
    assert_rows(
        tabular_features.one_hot_unit(spark, folder),
        [(7, "jar", 0, [1, 0]), (8, "sack", None, [0, 0])],
    )


def test_tabular_features(spark, folder):
    entries = [
        (sample_id, 0, "value", deviation / EXPECTED_STDDEV)
        for sample_id, deviation in {1: -2, 2: -1, 3: 3, 7: -1, 8: 7}.items()
    ]
    entries += [
        (2, 1, "unit=jar", 1.0),
        (7, 1, "unit=jar", 1.0),
        (1, 2, "unit=ounce", 1.0),
        (3, 2, "unit=ounce", 1.0),
    ]
    entries += [
        (sample_id, 3 + index, f"text={term}", weight)
        for sample_id, term, index, weight in EXPECTED_TFIDF_WEIGHTS
    ]
    entries += [(7, 4, "text=rice", 1.0)]
    assert_rows(
        tabular_features.tabular_text_features(spark, folder).drop("split"), entries
    )


def test_kernel_density(spark, folder):
    # Duplicates are included, so the prices are 10, 10, 20 and 30 (sum of squared deviations 275). Bin width is 0.4.
    bandwidth = sqrt(275 / 3) * 4**-0.2
    kernel_near = exp(-50 / bandwidth**2)
    kernel_far = exp(-200 / bandwidth**2)
    normalizer = 4 * bandwidth * sqrt(2 * pi)
    densities = {
        10.0: (2 + kernel_near + kernel_far) / normalizer,
        30.0: (1 + kernel_near + 2 * kernel_far) / normalizer,
    }
    endpoints = profiling.kernel_density(spark, folder).filter(
        "measure = 'price' AND point_no IN (0, 199)"
    )
    assert_rows(
        endpoints.select("x", "density", "expected_rows"),
        [(x, y, 4 * 0.4 * y) for x, y in densities.items()],
    )


def test_embedding_coverage(spark, folder):
    expected = [
        ("train", "text", 3, 1, 0, 1, 0, 1, 1),
        ("train", "image", 3, 3, 0, 0, 0, 0, 0),
        ("test", "text", 2, 2, 0, 0, 0, 0, 0),
        ("test", "image", 2, 0, 1, 0, 1, 0, 0),
    ]
    assert_rows(embeddings.embedding_coverage(spark, folder), expected)


def test_error_by_unit(spark, folder):
    expected = [
        ("a", "ounce", 2, (100 + 40) / 2, 15.0),
        ("a", "jar", 1, 0.0, 0.0),
        ("a", "missing", 1, 200.0, 5.0),
    ]
    assert_rows(evaluation.error_by_unit(spark, folder), expected)


def test_file_name_collisions(spark, folder):
    assert_rows(pictures.file_name_collisions(spark, folder), [("train", "x", 2, 3, 1)])
