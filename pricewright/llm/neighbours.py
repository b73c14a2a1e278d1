"""Approximate nearest neighbour search by inner product on shifted Hilbert curves (based on Liao et al., 2001).

Rows are range-partitioned and numbered along each curve. Each query is compared with the rows in a window around its
position on every curve, and the top candidates from all windows are merged and ranked by exact score.

The required window size depends on the data, so it is calibrated by brute-force search on a sample of queries: the
window is just wide enough to reach the target recall on that sample. It covers a small part of the table for
clustered vectors, and most of it for unstructured ones.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.vectors import constant_array
from pricewright.llm.arrays import concat_ranges
from pricewright.llm.batches import matrix_to_list_array
from pricewright.llm.fitting import sample_by_smallest_hash
from pricewright.llm.hilbert import Curves
from pricewright.runtime.storage import materialize, releasing_shuffles

_PAIR_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_MAX_SCORES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class CurveSearchConfig:
    """Search settings. Curves are fitted on ``fit_rows`` rows; the window is calibrated on ``probe_queries`` queries.

    Each task compares at most ``max_cell_rows`` rows with ``max_block_queries`` queries, even with duplicate vectors.
    """

    target_recall: float = 0.95
    n_curves: int = 4
    fit_rows: int = 4_096
    probe_queries: int = 256
    max_cell_rows: int = 4_096
    max_block_queries: int = 4_096
    seed: int = 0


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The neighbour ``pairs`` and the minimum window radius, in rows, searched on each curve (``reach``)."""

    pairs: DataFrame
    reach: int


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: CurveSearchConfig = CurveSearchConfig(),
) -> NeighbourSearchResult:
    """Find each query's top ``k`` neighbours, as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id. Scores
    are double-precision inner products, with ties broken by the smaller id. Rows are skipped if the id is null, or if
    the vector is null, all zeros, differs from the table's most common dimension, or contains a null or non-finite
    value. Duplicate ids keep the lexicographically smallest vector. The result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    with releasing_shuffles(spark):
        dim_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        dim = (
            dim_counts.agg(F.max(F.struct("count", "length"))["length"]).first()[0] or 0
        )
        rows, queries = (
            materialize(_deduplicate_vectors(df, dim), "vectors")
            for df in (vectors, queries)
        )
        if queries.isEmpty():
            return NeighbourSearchResult(spark.createDataFrame([], _RESULT_SCHEMA), 0)
        squared_norm = F.aggregate(
            "embedding", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2)
        )
        n_rows, max_norm = rows.agg(F.count("*"), F.sqrt(F.max(squared_norm))).first()
        curves = Curves.fit(
            _to_embedding_matrix(_sample_vectors(rows, config.fit_rows)),
            max_norm,
            config.n_curves,
            config.seed,
        )
        positions = materialize(
            _compute_curve_positions(rows, queries, curves, n_rows), "places"
        )
        radius = max(
            _estimate_window_radius(
                rows,
                _sample_vectors(queries, config.probe_queries),
                positions,
                k,
                config.target_recall,
            ),
            k + 1,
        )
        pairs = _rank_top_k(
            _search_windows(rows, queries, positions, n_rows, radius, k, config), k
        )
        return NeighbourSearchResult(pairs, radius)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    )


def _deduplicate_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).filter(F.size("embedding") == dim)
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _sample_vectors(vectors: DataFrame, limit: int) -> pa.Table:
    return sample_by_smallest_hash(
        vectors.withColumn("draw", F.xxhash64("vec_id")), limit
    )


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _explode_curve_keys(key_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
    def compute_keys(embeddings: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            key_fn(_to_embedding_matrix(pa.table({"embedding": embeddings})))
        )

    return F.posexplode(F.arrow_udf(compute_keys, "array<long>")("embedding")).alias(
        "curve", "key"
    )


def _compute_curve_positions(
    rows: DataFrame, queries: DataFrame, curves: Curves, n_rows: int
) -> DataFrame:
    """Count the rows (``place``) and queries (``queries_before``) preceding each row and query on each curve.

    A query sorts before rows with the same key, which puts it next to the smallest ids, the ones that win ties.
    """
    entries = rows.select(
        "vec_id", F.lit(1).alias("is_row"), _explode_curve_keys(curves.row_keys)
    ).union(queries.select("vec_id", F.lit(0), _explode_curve_keys(curves.query_keys)))
    sort_cols = ["curve", "key", "is_row", "vec_id"]
    # Range boundaries are resampled on every execution, so materialize the partitions before counting their rows.
    range_partitioned = materialize(entries, "keys").repartitionByRange(*sort_cols)
    with_partition_id = materialize(
        range_partitioned.withColumn("slice", F.spark_partition_id()), "slices"
    )
    counts = {
        (row.slice, row.is_row): row["count"]
        for row in with_partition_id.groupBy("slice", "is_row").count().collect()
    }
    preceding_window = (
        Window.partitionBy("slice")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def count_preceding(is_row: int) -> Column:
        offsets = accumulate(
            (
                counts.get((partition_id, is_row), 0)
                for partition_id in range(max(counts)[0])
            ),
            initial=0,
        )
        return constant_array(offsets, "long")[F.col("slice")] + F.count_if(
            F.col("is_row") == is_row
        ).over(preceding_window)

    position = count_preceding(1) - F.col("curve").cast("long") * n_rows
    return with_partition_id.select(
        "vec_id",
        "curve",
        "is_row",
        position.alias("place"),
        count_preceding(0).alias("queries_before"),
    )


def _estimate_window_radius(
    rows: DataFrame, probes: pa.Table, positions: DataFrame, k: int, recall: float
) -> int:
    """Estimate the radius that achieves ``recall`` on the probe queries, using each pair's minimum curve distance."""

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k_pairs(
                k, probes, pa.Table.from_batches([batch])
            ).to_batches()

    ground_truth = F.broadcast(
        materialize(
            _rank_top_k(rows.mapInArrow(search_batches, _PAIR_SCHEMA), k), "probes"
        )
    )
    query_positions = (
        positions.filter("is_row = 0")
        .select("vec_id", "curve", "place")
        .toDF("query_id", "curve", "origin")
    )
    distances = (
        positions.filter("is_row = 1")
        .join(ground_truth, "vec_id")
        .join(query_positions, ["query_id", "curve"])
        .groupBy("query_id", "vec_id")
        .agg(F.min(F.abs(F.col("place") - F.col("origin"))).alias("distance"))
    )
    return math.ceil(distances.agg(F.percentile("distance", recall)).first()[0] or 0)


def _search_windows(
    rows: DataFrame,
    queries: DataFrame,
    positions: DataFrame,
    n_rows: int,
    radius: int,
    k: int,
    config: CurveSearchConfig,
) -> DataFrame:
    """Partition each curve into cells of rows, and score each query block against the cells its windows overlap."""
    rows_per_cell = min(max(radius // 2, 4 * k), config.max_cell_rows)

    def cell_at(offset: int) -> Column:
        return F.floor(
            F.greatest(F.lit(0), F.least(F.col("place") + offset, F.lit(n_rows - 1)))
            / rows_per_cell
        )

    task_keys = ["curve", "cell", "block"]
    query_tasks = positions.filter("is_row = 0").select(
        "vec_id",
        "curve",
        F.explode(F.sequence(cell_at(-radius), cell_at(radius))).alias("cell"),
        F.floor(F.col("queries_before") / config.max_block_queries).alias("block"),
    )
    row_cells = positions.filter("is_row = 1").select(
        "vec_id", "curve", cell_at(0).alias("cell")
    )
    candidates = row_cells.join(
        query_tasks.select(*task_keys).distinct(), ["curve", "cell"]
    ).join(rows, "vec_id")
    grouped_queries, candidates = (
        df.select(F.xxhash64(*task_keys), "vec_id", "embedding")
        .toDF("task", "vec_id", "embedding")
        .groupBy("task")
        for df in (query_tasks.join(queries, "vec_id"), candidates)
    )
    return grouped_queries.cogroup(candidates).applyInArrow(
        partial(_find_top_k_pairs, k), _PAIR_SCHEMA
    )


def _find_top_k_pairs(k: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    """Return each query's top ``k`` rows by brute-force inner product, excluding self-matches."""
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_matrix = _to_embedding_matrix(queries)
    row_matrix = _to_embedding_matrix(rows)
    # Matrix multiplication may round identical rows differently, so use it only to select candidates, with a tolerance.
    tolerance = (
        1e-12
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(row_matrix, axis=1).max()
    )
    batch_size = max(_MAX_SCORES_PER_BATCH // len(rows), 1)
    results = []
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        is_not_self = query_ids[batch, None] != row_ids
        approx_scores = np.where(
            is_not_self, query_matrix[batch] @ row_matrix.T, -np.inf
        )
        kth = max(len(rows) - k, 0)
        query_idx, row_idx = np.nonzero(
            is_not_self
            & (
                approx_scores
                >= (np.partition(approx_scores, kth)[:, kth] - tolerance[batch])[
                    :, None
                ]
            )
        )
        scores = sum(
            query_matrix[batch, axis][query_idx] * row_matrix[:, axis][row_idx]
            for axis in range(row_matrix.shape[1])
        )
        top_k_idx = np.lexsort((row_ids[row_idx], -scores, query_idx))[
            concat_ranges(0, np.bincount(query_idx)) < k
        ]
        pairs = pa.table(
            {
                "query_id": query_ids[batch][query_idx],
                "vec_id": row_ids[row_idx],
                "score": scores,
            }
        )
        results.append(pairs.take(top_k_idx))
    return pa.concat_tables(results)


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    """Rank pairs by score and keep the top ``k`` distinct pairs per query.

    Spark also applies the rank limit before the shuffle, so each task shuffles only a few pairs per query.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        pairs.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )
