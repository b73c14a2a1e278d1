"""Batched TF-IDF weights match the output of Spark ML's built-in transformers."""

import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from pricewright.ml.sparse import TfIdf
from pricewright.operators.terms import with_terms
from tests.plans import get_physical_plan
from tests.test_term_counts import STOP_WORDS, edge_case_documents


@pytest.mark.parametrize("size, pairs", [(100, False), (30, True)])
def test_tfidf_matches_spark_ml_without_building_term_arrays(make_frame, size, pairs):
    documents = edge_case_documents(make_frame)
    model = TfIdf("text", STOP_WORDS, size, pairs).fit(documents)
    stages = [
        CountVectorizerModel.from_vocabulary(model.terms, "terms", "counts"),
        ElementwiseProduct(
            scalingVec=Vectors.dense(model.idf), inputCol="counts", outputCol="weighted"
        ),
        Normalizer(inputCol="weighted", outputCol="term_weights"),
    ]
    expected = PipelineModel(stages).transform(
        with_terms(documents, F.col("text"), STOP_WORDS, pairs)
    )
    actual = model.transform(documents).select("sample_id", "term_weights")
    assert dict(actual.collect()) == dict(expected.select(actual.columns).collect())
    assert "regexp_extract_all" not in get_physical_plan(actual)
