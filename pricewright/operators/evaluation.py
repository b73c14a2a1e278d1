"""Evaluation of log-price predictions: errors, per-round error curves and early stopping."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.metrics import Metric, price_from_log
from pricewright.functions.numbers import is_finite
from pricewright.sources.tables import PREDICTION_KEY

EARLY_STOPPING_PATIENCE = 100


def filter_finite_predictions(predictions: DataFrame) -> DataFrame:
    """Add ``actual`` and the unclipped ``predicted`` price, and keep the rows where both are finite."""
    with_prices = predictions.withColumns(
        {"actual": F.col("price"), "predicted": price_from_log(F.col("log_prediction"))}
    )
    return with_prices.filter(
        is_finite(F.col("actual"))
        & is_finite(F.col("log_prediction"))
        & is_finite(F.col("predicted"))
    )


def get_distinct_finite_predictions(predictions: DataFrame) -> DataFrame:
    """Apply ``filter_finite_predictions`` and deduplicate by prediction key."""
    return filter_finite_predictions(predictions).dropDuplicates(PREDICTION_KEY)


def top_k_per_group(df: DataFrame, group_col: str, score_col: str, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring rows per group, ranked in ``place``. Ties go to the smaller ``sample_id``.

    Spark applies the limit in every task before the shuffle, so no single task receives all of a large group.
    """
    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(F.desc(score_col), "sample_id")
    )
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def accumulate_tree_outputs(tree_outputs: Column) -> Column:
    """Return cumulative sums of per-round outputs in double precision. Null and non-finite entries count as zero."""

    @F.arrow_udf("array<double>")
    def running_sums(arrays: pa.Array) -> pa.Array:
        values = arrays.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        values[~np.isfinite(values)] = 0
        end_offsets = np.cumsum(arrays.value_lengths().fill_null(0).to_numpy())
        for row in np.split(values, end_offsets[:-1]):
            np.cumsum(row, out=row)
        return pa.ListArray.from_arrays(np.concatenate([[0], end_offsets]), values)

    return running_sums(tree_outputs)


def compute_error_curves(
    df: DataFrame, group_col: str, metrics: Mapping[str, tuple[Metric, Column, Column]]
) -> DataFrame:
    """Compute each group's error after every boosting round from the ``tree_outputs`` array column.

    ``metrics`` maps names to ``(metric, actual, predicted)``, where ``predicted`` is an expression over ``output``,
    the row's cumulative sum. Rows with fewer rounds have their last loss carried forward after the aggregation.
    """
    staged = df.filter(F.size("tree_outputs") > 0).withColumn(
        "n_rounds", F.size("tree_outputs")
    )
    staged = staged.select(
        "*",
        F.posexplode(accumulate_tree_outputs(F.col("tree_outputs"))).alias(
            "at", "output"
        ),
    )
    losses = staged.select(
        group_col,
        (F.col("at") + 1).alias("round_no"),
        (F.col("at") + 1 == F.col("n_rounds")).alias("is_last"),
        F.lit(1).alias("n_rows"),
        *(
            metric.loss(actual, predicted).alias(name)
            for name, (metric, actual, predicted) in metrics.items()
        ),
    )
    sum_cols = ["n_rows", *metrics]
    sums = losses.groupBy(group_col, "round_no").agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        *(
            F.sum(F.when(F.col("is_last"), F.col(name))).alias(f"{name}_ending")
            for name in sum_cols
        ),
    )
    earlier_rounds = (
        Window.partitionBy(group_col)
        .orderBy("round_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = sums.withColumns(
        {
            name: F.col(name)
            + F.coalesce(F.sum(f"{name}_ending").over(earlier_rounds), F.lit(0))
            for name in sum_cols
        }
    )
    scores = [
        metric.finish(F.col(name) / F.col("n_rows")).alias(name)
        for name, (metric, _, _) in metrics.items()
    ]
    return sums.select(group_col, "round_no", "n_rows", *scores)


def find_early_stopping_point(
    score: Column, patience: int = EARLY_STOPPING_PATIENCE, min_gain: float = 0.0
) -> Column:
    """Aggregate an error curve into a struct of ``best_round``, ``best_score``, ``last_round`` and ``stopped``.

    A round becomes the best if it lowers the best score by more than ``min_gain``. Evaluation stops ``patience``
    rounds after the best. A curve has one row per ``round_no``, so it is no longer than one ``tree_outputs`` array.
    """

    def make_state(
        best_round: Column, best_score: Column, last_round: Column, stopped: Column
    ) -> Column:
        return F.struct(
            best_round.alias("best_round"),
            best_score.alias("best_score"),
            last_round.alias("last_round"),
            stopped.alias("stopped"),
        )

    def update_state(state: Column, point: Column) -> Column:
        is_best = (state.best_round == 0) | (
            state.best_score - point.score > min_gain
        ) & ~F.isnan(point.score)
        should_stop = point.round_no - state.best_round >= patience
        return (
            F.when(state.stopped, state)
            .when(
                is_best,
                make_state(point.round_no, point.score, point.round_no, F.lit(False)),
            )
            .otherwise(
                make_state(
                    state.best_round, state.best_score, point.round_no, should_stop
                )
            )
        )

    curve = F.sort_array(F.collect_list(F.struct("round_no", score.alias("score"))))
    return F.aggregate(
        curve, make_state(F.lit(0), F.lit(0.0), F.lit(0), F.lit(False)), update_state
    )
