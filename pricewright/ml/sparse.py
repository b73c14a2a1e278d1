"""Sparse feature stages: TF-IDF, one-hot encoding and vector assembly."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.numbers import FLOAT32_MAX, null_if_nan
from pricewright.functions.vectors import constant_array, get_active_entries
from pricewright.ml.stage import Learner, Stage
from pricewright.operators.term_batches import weight_vectors
from pricewright.operators.terms import (
    count_top_term_candidates,
    get_token_text,
    top_terms,
)
from pricewright.runtime.layout import collect_bounded

MISSING_CATEGORY = "missing"

# Sentinel for missing numeric values, lower than any pack quantity, weight or category code.
MISSING_NUMBER = -2.0


def _with_empty_vector(dataset: DataFrame, name: str) -> DataFrame:
    """Add a zero-length vector column. Fitting on empty input gives this size, which Spark's transformers reject."""
    empty = array_to_vector(constant_array([], "double"))
    return dataset.select(
        "*", empty.alias(name, metadata={"ml_attr": {"num_attrs": 0}})
    )


def _vectorize_counts(
    dataset: DataFrame, vocabulary: Sequence[str], source: str, target: str
) -> DataFrame:
    """Replace a string array column with a sparse vector of vocabulary term counts."""
    if not vocabulary:
        return _with_empty_vector(dataset.drop(source), target)
    # CountVectorizerModel.from_vocabulary makes one JVM call per term, so pass the vocabulary in a single call instead.
    jvm = dataset.sparkSession._jvm
    string_array_class = jvm.java.lang.Class.forName("[Ljava.lang.String;")
    java_terms = jvm.com.fasterxml.jackson.databind.ObjectMapper().readValue(
        json.dumps(vocabulary), string_array_class
    )
    java_model = jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
    return (
        CountVectorizerModel(java_model)
        .setInputCol(source)
        .setOutputCol(target)
        .transform(dataset)
        .drop(source)
    )


@dataclass(eq=False)
class TfIdfModel(Stage):
    """Adds ``term_weights``, an L2-normalized vector of each vocabulary term's count times its IDF."""

    column: str
    stop_words: list[str]
    pairs: bool
    terms: list[str]
    idf: list[float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self.terms:
            return _with_empty_vector(dataset, "term_weights")
        compute_weights = partial(
            weight_vectors, self.terms, self.idf, self.stop_words, self.pairs
        )
        n_terms = len(self.terms)

        @F.arrow_udf(VectorUDT())
        def vectorize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for indices, weights in compute_weights(batches):
                vector_types = np.zeros(len(indices), np.int8)
                sizes = np.full(len(indices), n_terms, np.int32)
                yield pa.StructArray.from_arrays(
                    [vector_types, sizes, indices, weights], VectorUDT.sqlType().names
                )

        tfidf = vectorize(get_token_text(dataset, F.col(self.column)))
        return dataset.select(
            "*",
            tfidf.alias("term_weights", metadata={"ml_attr": {"num_attrs": n_terms}}),
        )

    def weight_rows(self, documents: DataFrame) -> DataFrame:
        """Return the weights in long format: one row per ``sample_id`` and ``term``, with its ``column_no``."""
        entries = self.transform(documents).select(
            "sample_id", F.inline(get_active_entries(F.col("term_weights")))
        )
        term = constant_array(self.terms, "string")[F.col("column_no")]
        return entries.select(
            "sample_id", term.alias("term"), "column_no", F.col("entry").alias("weight")
        )


@dataclass(eq=False)
class TfIdf(Learner):
    """Learns the ``size`` most frequent terms of a text column, treating each row as one document."""

    column: str
    stop_words: list[str]
    size: int
    pairs: bool

    def vocabulary(self, documents: DataFrame) -> DataFrame:
        counts = count_top_term_candidates(
            documents, F.col(self.column), self.stop_words, self.pairs, self.size
        )
        return top_terms(counts, self.size, documents.count())

    def _fit(self, dataset: DataFrame) -> TfIdfModel:
        entries = sorted(
            self.vocabulary(dataset).collect(), key=lambda entry: entry.column_no
        )
        terms = [entry.term for entry in entries]
        idf = [entry.idf for entry in entries]
        return TfIdfModel(self.column, list(self.stop_words), self.pairs, terms, idf)


@dataclass(eq=False)
class OneHotModel(Stage):
    """Fills null categories with ``missing`` and adds one-hot ``indicators``, all zeros for unseen categories."""

    column: str
    categories: list[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        filled = dataset.fillna({self.column: MISSING_CATEGORY}).withColumn(
            "_category", F.array(self.column)
        )
        return _vectorize_counts(filled, self.categories, "_category", "indicators")


@dataclass(eq=False)
class OneHot(Learner):
    """Learns a column's categories in code-point order. Each adds a dimension, so it fails above ``max_categories``."""

    column: str
    max_categories: int = 1_000_000

    def _fit(self, dataset: DataFrame) -> OneHotModel:
        categories = dataset.select(
            F.coalesce(self.column, F.lit(MISSING_CATEGORY))
        ).distinct()
        rows = collect_bounded(
            categories, self.max_categories, f"categories of {self.column}"
        )
        return OneHotModel(self.column, sorted(row[0] for row in rows))


@dataclass(eq=False)
class NonFiniteImputer(Stage):
    """Imputes missing values and clips infinite ones, both of which tree models reject. Preserves value ordering."""

    columns: list[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        filled = {
            name: F.coalesce(null_if_nan(F.col(name)), F.lit(MISSING_NUMBER))
            for name in self.columns
        }
        bound = F.lit(FLOAT32_MAX)
        return dataset.withColumns(
            {
                name: F.greatest(F.least(col, bound), -bound)
                for name, col in filled.items()
            }
        )


@dataclass(eq=False)
class SparseAssembler(Stage):
    """Concatenates vector and numeric columns into ``features``. Numeric nulls become NaN, distinct from zero."""

    columns: list[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        assembler = VectorAssembler(
            inputCols=self.columns, outputCol="features", handleInvalid="keep"
        )
        # Clear the assembler's per-feature column metadata, which would bloat every downstream plan.
        return assembler.transform(dataset).withMetadata("features", {})
