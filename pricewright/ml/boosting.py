"""Gradient-boosted trees with early stopping on any metric, on top of Spark's ``GBTRegressor``."""

import math
import threading
import uuid
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml import Estimator, Model
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.metrics import Metric
from pricewright.ml.sparse_boosting import SparseBooster
from pricewright.operators.evaluation import (
    EARLY_STOPPING_PATIENCE,
    compute_error_curves,
    find_early_stopping_point,
)
from pricewright.operators.sampling import SEED
from pricewright.runtime.storage import cached_on_disk, materialize, get_checkpoint_dir

# Spark's learner stores four bytes per cell (row x column), even for sparse input. The maximum caps task size. The
# minimum limits splitting across idle cores, since every task adds a set of histograms.
_MIN_CELLS_PER_TASK = 1 << 18
_MAX_CELLS_PER_TASK = 1 << 26

# A fit above this threshold saturates all cores and executor memory, so such fits run one at a time.
_SHARED_CELLS_PER_CORE = 1 << 23
_large_fit_lock = threading.Lock()

TREES_PER_PLAN = 50


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. ``loss`` is ``squared`` or ``absolute``; a tree has at most ``2 ** depth`` leaves.

    Early stopping monitors the holdout set, which makes the holdout score slightly optimistic. Set
    ``validation_fraction`` to use a separate validation set instead.

    ``estimator`` builds a custom estimator from these settings, such as one that keeps sparse features sparse. It
    receives ``features`` and ``label`` and must write predictions to ``output``. With early stopping, it also receives
    the validation rows, flagged by ``is_validation``, and is responsible for deciding when to stop.
    """

    rounds: int
    rate: float
    depth: int
    loss: str = "squared"
    row_sample: float = 1.0
    column_sample: float = 1.0
    min_leaf_rows: int = 20
    bins: int = 32
    patience: int = EARLY_STOPPING_PATIENCE
    validation_fraction: float = 0.0
    seed: int = SEED
    estimator: Callable[["BoostingSettings"], Estimator] | None = None

    def with_rounds(self, rounds: int | None) -> "BoostingSettings":
        """Return these settings with the round limit overridden, if one is given."""
        return self if rounds is None else replace(self, rounds=rounds)

    def regressor(self, rounds: int) -> GBTRegressor:
        return GBTRegressor(
            maxIter=rounds,
            lossType=self.loss,
            # Spark's gradient of the squared loss is twice the residual.
            stepSize=self.rate / 2 if self.loss == "squared" else self.rate,
            maxDepth=self.depth,
            subsamplingRate=self.row_sample,
            featureSubsetStrategy=(
                "all" if self.column_sample == 1 else str(self.column_sample)
            ),
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            seed=self.seed,
            predictionCol="output",
        )


@dataclass(frozen=True)
class BoostedTrees:
    """``model`` is truncated at the best round; ``grown`` has all trees. ``scores`` has one per evaluated round."""

    model: Model
    grown: Model
    scores: list[float]
    rounds: int

    @property
    def has_tree_outputs(self) -> bool:
        return isinstance(self.grown, GBTRegressionModel)


def with_tree_outputs(
    df: DataFrame, model: GBTRegressionModel, trees_per_plan: int = TREES_PER_PLAN
) -> DataFrame:
    """Add ``tree_outputs``, each tree's weighted contribution to the prediction. ``sample_id`` must be unique.

    Trees are scored in materialized batches, so that no query plan or task holds an entire large ensemble.
    """
    weighted_trees = list(zip(model.trees, model.treeWeights, strict=True))

    def score_batch(start: int) -> DataFrame:
        scored, outputs = df, []
        for i, (tree, weight) in enumerate(
            weighted_trees[start : start + trees_per_plan]
        ):
            scored = tree.setPredictionCol(f"_tree_{i}").transform(scored)
            outputs.append(F.col(f"_tree_{i}") * weight)
        return scored.select(*df.columns, F.array(outputs).alias("tree_outputs"))

    if len(weighted_trees) <= trees_per_plan:
        return score_batch(0)
    batches = [
        materialize(
            score_batch(start).select(
                "sample_id", F.lit(start).alias("first"), "tree_outputs"
            ),
            "outputs",
        )
        for start in range(0, len(weighted_trees), trees_per_plan)
    ]
    ordered_outputs = F.flatten(
        F.sort_array(F.collect_list(F.struct("first", "tree_outputs")))["tree_outputs"]
    )
    outputs = (
        reduce(DataFrame.union, batches)
        .groupBy("sample_id")
        .agg(ordered_outputs.alias("tree_outputs"))
    )
    return df.join(outputs, "sample_id")


def truncate_ensemble(
    spark: SparkSession, model: GBTRegressionModel, rounds: int
) -> GBTRegressionModel:
    """Keep the first ``rounds`` trees without refitting. Only the JVM class can be built from existing trees."""
    if rounds == model.getNumTrees:
        return model
    java_model = model._java_obj
    truncated = spark._jvm.org.apache.spark.ml.regression.GBTRegressionModel(
        java_model.uid(),
        java_model.trees()[:rounds],
        java_model.treeWeights()[:rounds],
        java_model.numFeatures(),
    )
    return GBTRegressionModel(truncated).setPredictionCol(model.getPredictionCol())


def next_round_limit(settings: BoostingSettings, n_trees: int, best_round: int) -> int:
    """Return the next round limit after a fit of ``n_trees`` that did not trigger early stopping.

    Spark cannot pause or resume a fit, so every attempt retrains from scratch. The limit grows quickly while the last
    round is still the best. After that the score is plateauing, so it grows by only a few patience windows.
    """
    if 0 < n_trees == best_round:
        limit = 4 * n_trees
    else:
        limit = max(best_round + 3 * settings.patience, 5 * n_trees // 4, n_trees + 1)
    # An attempt just short of the full limit would save little and might have to be repeated.
    return settings.rounds if 5 * limit > 4 * settings.rounds else limit


def _repartition_for_training(df: DataFrame, n_cells: int) -> DataFrame:
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(n_cells / _MAX_CELLS_PER_TASK),
        min(cores, math.ceil(n_cells / _MIN_CELLS_PER_TASK)),
    )
    # The learner pairs rows with their residuals by position, so a recomputed partition must keep its order.
    return df.repartition(n_partitions, "sample_id").sortWithinPartitions("sample_id")


def fit_trees(
    training: DataFrame,
    n_cells: int,
    settings: BoostingSettings,
    validation: DataFrame | None = None,
    stop_metric: Metric | None = None,
    sparse: bool = False,
) -> BoostedTrees:
    """Fit boosted trees to predict ``label`` from ``features``. ``n_cells`` is the row count times the feature count.

    With a ``stop_metric``, training stops ``settings.patience`` rounds after the best validation score, and the model
    is truncated at the best round. With ``sparse``, time and memory scale with the number of stored feature entries.
    """
    if settings.estimator is not None:
        flagged = training.withColumn("is_validation", F.lit(False))
        df = (
            flagged.unionByName(validation.withColumn("is_validation", F.lit(True)))
            if stop_metric
            else flagged
        )
        model = settings.estimator(settings).fit(df)
        return BoostedTrees(
            model, model, [], getattr(model, "getNumTrees", settings.rounds)
        )

    spark = training.sparkSession
    # With a checkpoint directory set, Spark's learner truncates its lineage every ten rounds.
    get_checkpoint_dir(spark)
    # Make the plan unique: identical plans share a cache entry, which the first fit to finish would unpersist.
    training = _repartition_for_training(training, n_cells).select(
        "label", "features", F.lit(uuid.uuid4().hex).alias("fit")
    )
    is_large = (
        not sparse
        and n_cells > _SHARED_CELLS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    with _large_fit_lock if is_large else nullcontext(), cached_on_disk(training) as df:
        if sparse:
            booster = SparseBooster(df, settings.regressor(settings.rounds))
            return _fit_with_early_stopping(
                booster.grow_to, settings, validation, stop_metric
            )
        return _fit_with_early_stopping(
            lambda limit: settings.regressor(limit).fit(df),
            settings,
            validation,
            stop_metric,
        )


def _fit_with_early_stopping(
    fit_model: Callable[[int], GBTRegressionModel],
    settings: BoostingSettings,
    validation: DataFrame | None,
    stop_metric: Metric | None,
) -> BoostedTrees:
    if stop_metric is None:
        model = fit_model(settings.rounds)
        return BoostedTrees(model, model, [], settings.rounds)
    spark = validation.sparkSession
    limit = next_round_limit(settings, 0, 0)
    while True:
        full_model = fit_model(limit)
        scored = with_tree_outputs(validation, full_model)
        curve = compute_error_curves(
            scored, "role", {"score": (stop_metric, F.col("label"), F.col("output"))}
        )
        stop, points = curve.agg(
            find_early_stopping_point(F.col("score"), settings.patience),
            F.collect_list(F.struct("round_no", "score")),
        ).first()
        if stop.stopped or limit == settings.rounds:
            scores = [score for _, score in sorted(points)[: stop.last_round]]
            return BoostedTrees(
                truncate_ensemble(spark, full_model, stop.best_round),
                full_model,
                scores,
                stop.best_round,
            )
        limit = next_round_limit(settings, limit, stop.best_round)
