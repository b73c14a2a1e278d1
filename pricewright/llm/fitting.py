"""Training utilities for both classifiers: bounded sampling of labelled texts and a minimiser for smooth convex losses."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.runtime.storage import cached_on_disk


def is_held_out(doc_id: Column) -> Column:
    """Return True for a deterministic 20% of ids, which are held out from training for evaluation."""
    return (F.crc32(doc_id.cast("string")) % 5).eqNullSafe(0)


def sample_by_smallest_hash(df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the smallest 64-bit hashes in ``draw``, in ascending hash order.

    Rows are prefiltered on the hash, so the tasks together return only slightly more than ``limit`` rows.
    """
    with cached_on_disk(df):
        fraction = (1.25 * limit + 100) / max(df.count(), 1)
        candidates = (
            df
            if fraction >= 1
            else df.filter(F.col("draw") < int(fraction * 2**64) - 2**63)
        )
        return candidates.orderBy("draw").limit(limit).toArrow()


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample distinct, untruncated texts with their ``label`` by hash, up to ``max_documents`` and ``max_bytes``.

    Rows with a null id, text or label are dropped. If a document or text has several labels, the largest one is
    used.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("draw")).filter(
        F.col("text").isNotNull()
    )
    doc_labels = (
        labels.filter(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    candidates = (
        texts.select("doc_id", "draw", F.octet_length("text").alias("size"))
        .join(doc_labels, "doc_id")
        .groupBy("draw", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
    )
    sampled_keys = sample_by_smallest_hash(
        candidates.filter(F.col("size") <= max_bytes), max_documents
    )
    sampled_keys = sampled_keys.filter(
        np.cumsum(sampled_keys["size"].to_numpy()) <= max_bytes
    )
    sampled_keys_df = F.broadcast(
        docs.sparkSession.createDataFrame(sampled_keys, candidates.schema)
    )
    sample = texts.join(sampled_keys_df, ["doc_id", "draw"]).dropDuplicates(["draw"])
    return sample.select("draw", F.make_valid_utf8("text").alias("text"), "label")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    prior: np.ndarray,
    penalty: float | np.ndarray,
    max_steps: int = 100,
) -> np.ndarray:
    """Minimise a loss with L-BFGS and L2 regularisation towards ``prior``.

    ``loss_fn`` returns the loss and its gradient. The L2 term is ``penalty / 2`` times the squared distance from ``prior``.
    """

    def compute_objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_fn(parameters)
        penalty_gradient = penalty * (parameters - prior)
        return (
            loss + penalty_gradient @ (parameters - prior) / 2,
            gradient + penalty_gradient,
        )

    parameters, history = prior.astype(float), deque(maxlen=8)
    loss, gradient = compute_objective(parameters)
    for _ in range(max_steps):
        step = _compute_lbfgs_direction(gradient, history)
        if -gradient @ step <= 1e-6 * max(abs(loss), 1):
            break
        while not (trial := compute_objective(parameters + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if (trial[1] - gradient) @ step > 0:
            history.append((step, trial[1] - gradient))
        parameters, (loss, gradient) = parameters + step, trial
    return parameters


def _compute_lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the search direction with the two-loop recursion over recent steps and gradient differences."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, gradient_diff in reversed(history):
        alphas.append(step @ direction / (step @ gradient_diff))
        direction -= alphas[-1] * gradient_diff
    step, gradient_diff = history[-1]
    direction *= (step @ gradient_diff) / (gradient_diff @ gradient_diff)
    for step, gradient_diff in history:
        direction += (
            alphas.pop() - gradient_diff @ direction / (step @ gradient_diff)
        ) * step
    return direction
