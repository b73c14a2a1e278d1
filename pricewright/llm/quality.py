"""Grades documents with a cumulative-link (proportional odds) model on hashed text features (McCullagh, 1980).

A single weight vector gives each text a latent score, and ordered thresholds map it to ``P(grade >= g)`` per grade.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.arrays import GOLDEN_GAMMA, changes, sizes_to_segment_ids
from pricewright.llm.batches import (
    Columns,
    apply_text_udf,
    build_struct_lists,
    with_struct_fields,
)
from pricewright.llm.fitting import sample_labelled_documents, minimise, sigmoid
from pricewright.llm.tokens import Words
from pricewright.runtime.layout import repartition_if_small

FEATURE_BITS = 17

# Maps letters and digits to their character class; every other ASCII character maps to itself.
_BYTE_SHAPE_TABLE = np.frombuffer(
    b"".join(
        (
            b"A"
            if byte.isupper()
            else (
                b"0"
                if byte.isdigit()
                else b"a" if byte.islower() or not byte.isascii() else byte
            )
        )
        for byte in (bytes([value]) for value in range(256))
    ),
    np.uint8,
).astype(np.uint64)


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed word and word-shape features as a sparse COO matrix of rows, columns and values.

    Each value is the square root of the feature's relative frequency in its text. A word's shape encodes the character
    class of its first byte and last two bytes, whether it repeats the previous word, and its length bucket.
    """
    words = Words.split(texts)
    data = np.frombuffer(words.raw, np.uint8)
    shapes = (
        _BYTE_SHAPE_TABLE[data[words.starts]] << 16
        | _BYTE_SHAPE_TABLE[data[words.ends - 2]] << 8
        | _BYTE_SHAPE_TABLE[data[words.ends - 1]]
    )
    is_repeat = ~changes(words.hashes, words.owners)
    shapes |= (2 * np.minimum(words.sizes >> 4, 2) + is_repeat).view(np.uint64) << 24
    columns = (
        np.stack((words.hashes, shapes * GOLDEN_GAMMA)) >> (64 - FEATURE_BITS)
    ).view(np.int64)
    cell_keys = np.sort(words.owners << FEATURE_BITS | columns, axis=None)
    run_starts = np.flatnonzero(changes(cell_keys))
    rows = cell_keys[run_starts] >> FEATURE_BITS
    frequencies = np.diff(run_starts, append=len(cell_keys)) / words.counts[rows]
    return rows, cell_keys[run_starts] & ((1 << FEATURE_BITS) - 1), np.sqrt(frequencies)


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model. ``thresholds[k]`` is the latent score at which ``P(grade > grades[k])`` is 0.5."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def transform(self, docs: DataFrame, min_grade: float) -> DataFrame:
        """Add ``expected_grade`` and ``tail_probability``, i.e. ``P(grade >= min_grade)``, for filtering documents.

        Null texts and texts with no words get the lowest grade. Each row is scored independently on its full text,
        without a shuffle. A model fitted on no ratings returns nulls.
        """
        if not len(self.grades):
            return docs.withColumns(
                dict.fromkeys(
                    ("expected_grade", "tail_probability"), F.lit(None).cast("double")
                )
            )
        schema = "expected_grade double, tail_probability double"
        text = F.col("text").cast("binary")
        return with_struct_fields(
            repartition_if_small(docs),
            apply_text_udf(partial(self._grade, min_grade), schema, text),
        )

    def _grade(self, min_grade: float, texts: pa.Array) -> Columns:
        rows, columns, values = extract_hashed_features(texts)
        scores = np.bincount(rows, self.weights[columns] * values, len(texts))
        scores = np.where(np.bincount(rows, minlength=len(texts)) > 0, scores, -np.inf)
        exceedance_probs = sigmoid(scores[:, None] - self.thresholds)
        grade_probs = -np.diff(exceedance_probs, prepend=1, append=0)
        return {
            "expected_grade": (grade_probs * self.grades).sum(axis=1),
            "tail_probability": np.minimum(
                grade_probs[:, self.grades >= min_grade].sum(axis=1), 1
            ),
        }


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_documents: int = 8_000,
    max_bytes: int = 16 << 20,
    penalty: float = 0.05,
) -> QualityModel:
    """Fit a model to the ``doc_id`` and numeric ``grade`` columns of ``ratings``, with any number of distinct grades.

    Features are extracted in Spark, and the weights are fitted on a sample capped at ``max_documents`` distinct
    texts and ``max_bytes``. Null and NaN grades are ignored, and conflicting grades resolve to the highest.
    """
    labels = ratings.select(
        "doc_id", F.nanvl(F.col("grade").cast("double"), F.lit(None)).alias("label")
    )
    features = apply_text_udf(
        _build_feature_lists,
        "cells array<struct<column: int, value: float>>",
        F.col("text"),
    )
    sample = with_struct_fields(
        sample_labelled_documents(docs, labels, max_documents, max_bytes), features
    ).drop("text")
    table = sample.toArrow().sort_by("draw")
    grades, ranks = np.unique(table["label"].to_numpy(), return_inverse=True)
    feature_lists = table["cells"].combine_chunks()
    columns, values = (field.to_numpy() for field in feature_lists.flatten().flatten())
    rows = sizes_to_segment_ids(feature_lists.value_lengths().to_numpy())
    return QualityModel(
        grades, *_fit(rows, columns.astype(np.int64), values, ranks, penalty)
    )


def _build_feature_lists(texts: pa.Array) -> Columns:
    rows, columns, values = extract_hashed_features(texts)
    return {
        "cells": build_struct_lists(
            rows, len(texts), column=columns, value=values.astype(np.float32)
        )
    }


def _fit(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    ranks: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the thresholds and weights that maximise the penalised likelihood."""
    n_thresholds = int(ranks.max(initial=0))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        cutpoints = np.concatenate(([-np.inf], params[:n_thresholds], [np.inf]))
        weights = params[n_thresholds:]
        gaps = np.diff(cutpoints)[ranks]
        # Every grade has examples, so the loss acts as a barrier function that keeps the thresholds ordered.
        if (gaps <= 0).any():
            return np.inf, params
        scores = np.bincount(rows, weights[columns] * values, len(ranks))
        logit_below = cutpoints[ranks] - scores
        logit_above = scores - cutpoints[ranks + 1]
        loss = (
            np.logaddexp(0, logit_below)
            + np.logaddexp(0, logit_above)
            - np.log(-np.expm1(-gaps))
        ).sum()
        barrier_term = np.exp(-gaps) / -np.expm1(-gaps)
        cutpoint_grad = np.bincount(
            ranks, sigmoid(logit_below) + barrier_term, len(cutpoints)
        )
        cutpoint_grad -= np.bincount(
            ranks + 1, sigmoid(logit_above) + barrier_term, len(cutpoints)
        )
        weight_grad = np.bincount(
            columns,
            (sigmoid(logit_above) - sigmoid(logit_below))[rows] * values,
            len(weights),
        )
        return loss, np.append(cutpoint_grad[1:-1], weight_grad)

    cumulative_probs = np.cumsum(np.bincount(ranks))[:-1] / max(len(ranks), 1)
    prior = np.append(
        np.log(cumulative_probs / (1 - cumulative_probs)), np.zeros(1 << FEATURE_BITS)
    )
    fitted_params = minimise(loss_and_gradient, prior, penalty)
    return fitted_params[:n_thresholds], fitted_params[n_thresholds:]
