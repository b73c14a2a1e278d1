"""Mix sources to target weights by hash-based sampling, using only DataFrame operations and no document sort.

Each source contributes full passes over its documents, then fills the remainder of its target with documents whose
hash is below a threshold. A histogram of sizes by hash prefix locates the bucket containing the threshold, and only
that bucket is refined. All budgets use the same hash, so a smaller budget's mixture is a subset of every larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.tokens import WORD_PATTERN
from pricewright.operators.ranking import with_row_number
from pricewright.runtime.joins import lookup_join
from pricewright.runtime.layout import unique_column_name
from pricewright.runtime.storage import materialize

_HASH_BITS = 60
_BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight``, cycling ``pattern`` over them in code point order, nulls last."""
    numbered = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weight = F.lit([float(value) for value in pattern])[F.col("place") % len(pattern)]
    return numbered.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_passes: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count by default), ``source_size`` and the per-budget arrays ``targets`` and ``copies``.

    Each budget is a fraction of the total corpus size, allocated to sources by weight. A source's target is capped
    at ``max_passes`` times its size, and the excess is redistributed. The sampled size is within half a document of
    the target.

    A null source is treated as its own source, and sources without a positive weight are not sampled. Null text has
    size 0. Rows with the same id and size, such as duplicate rows, share a hash and are sampled as one document of
    their combined size. The result is independent of row order and partitioning.
    """
    size = (
        word_count(F.col("text"))
        if size is None
        else F.coalesce(size, F.lit(0)).cast("long")
    )
    sized_docs = docs.withColumn("size", size)
    doc_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "size"), 64 - _HASH_BITS
    )
    doc_hashes = materialize(
        sized_docs.select(_source_key().alias("key"), "size", doc_hash.alias("draw")),
        "sizes",
    )
    sources = materialize(_join_source_weights(doc_hashes, weights), "sources")
    targets = materialize(
        _compute_source_targets(sources, budgets, max_passes), "targets"
    )

    quota_struct = F.struct(
        "budget",
        "target",
        "passes",
        F.coalesce("threshold", F.lit(0)).alias("threshold"),
    )
    plans = (
        targets.join(
            _compute_sampling_thresholds(doc_hashes, targets), ["key", "budget"], "left"
        )
        .groupBy("key", "source_size")
        .agg(F.sort_array(F.collect_list(quota_struct)).alias("quotas"))
        .select("key", F.struct("source_size", "quotas").alias("plan"))
    )
    key_col = unique_column_name(docs, "key")
    plan_col = unique_column_name(docs, "plan")
    docs_with_plan = lookup_join(
        sized_docs.withColumn(key_col, _source_key()),
        materialize(plans, "plans").toDF(key_col, plan_col),
        [key_col],
    )
    quotas = F.col(plan_col)["quotas"]
    output_columns = {
        "source_size": F.col(plan_col)["source_size"],
        "targets": quotas["target"],
        "copies": F.transform(
            quotas,
            lambda quota: quota["passes"] + (doc_hash < quota["threshold"]).cast("int"),
        ),
    }
    return docs_with_plan.withColumns(output_columns).drop(key_col, plan_col)


def select_mixture(mixed: DataFrame, budget_index: int = 0) -> DataFrame:
    """Explode ``mix_sources`` output into one row per sampled copy for a budget, with a zero-based ``copy`` index."""
    copy_col = unique_column_name(mixed, "copy")
    copies = F.col("copies")[budget_index]
    exploded = mixed.withColumn(
        copy_col, F.explode(F.when(copies > 0, F.sequence(F.lit(0), copies - 1)))
    )
    return exploded.withColumn("copy", F.col(copy_col)).drop(
        copy_col, "size", "source_size", "targets", "copies"
    )


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _join_source_weights(doc_hashes: DataFrame, weights: DataFrame) -> DataFrame:
    valid_weights = weights.filter((F.col("weight") > 0) & ~F.isnan("weight"))
    source_weights = valid_weights.groupBy(_source_key().alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    source_sizes = doc_hashes.groupBy("key").agg(F.sum("size").alias("source_size"))
    return source_sizes.join(source_weights, "key", "left").fillna({"weight": 0.0})


def _compute_source_targets(
    sources: DataFrame, budgets: Sequence[float], max_passes: int
) -> DataFrame:
    """Compute the ``target`` size per source and budget, split into full ``passes`` and a remainder (``rest``)."""
    total_size = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = max_passes * F.col("source_size")
    sizes_per_weight = [
        _compute_size_per_weight(sources, cap, fraction * total_size)
        for fraction in budgets
    ]
    rounded_target = F.round("target").cast("long")
    divisor = F.greatest("source_size", F.lit(1))
    return (
        sources.select(
            "*", F.posexplode(F.lit(sizes_per_weight)).alias("budget", "level")
        )
        .withColumn(
            "target", F.least(cap.cast("double"), F.col("level") * F.col("weight"))
        )
        .withColumns(
            {
                "passes": F.floor(rounded_target / divisor).cast("int"),
                "rest": rounded_target % divisor,
            }
        )
    )


def _compute_size_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Compute the size allocated per unit of weight, redistributing the excess of capped sources (water-filling)."""
    size_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * size_per_weight > cap
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_size_per_weight = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight:
            return size_per_weight
        size_per_weight = next_size_per_weight


def _compute_sampling_thresholds(
    doc_hashes: DataFrame, targets: DataFrame
) -> DataFrame:
    """For each source and budget with a remainder, find the hash threshold whose sampled size is closest to it."""
    doc_hashes = doc_hashes.filter(F.col("size") > 0)
    pending = targets.filter(F.col("rest") > 0).select(
        "key", "budget", "rest", F.lit(0).cast("long").alias("prefix")
    )
    has_single_hash = F.col("lowest") == F.col("highest")
    resolved = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        candidates = doc_hashes.withColumn(
            "prefix", F.shiftright("draw", shift + _BUCKET_BITS)
        )
        if resolved:
            candidates = candidates.join(pending, ["key", "prefix"], "left_semi")
        histogram = candidates.groupBy(
            "key", "prefix", F.shiftright("draw", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("key", "prefix").orderBy("bucket")
        ) - F.col("size")
        boundaries = materialize(
            histogram.withColumn("before", preceding_size)
            .join(pending, ["key", "prefix"])
            .withColumn("rest", F.col("rest") - F.col("before"))
            .filter((F.col("rest") >= 0) & (F.col("rest") < F.col("size"))),
            "boundaries",
        )
        threshold = F.col("lowest") + (2 * F.col("rest") >= F.col("size")).cast("long")
        resolved.append(
            boundaries.filter(has_single_hash).select(
                "key", "budget", threshold.alias("threshold")
            )
        )
        pending = boundaries.filter(~has_single_hash).select(
            "key", "budget", "rest", F.col("bucket").alias("prefix")
        )
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, resolved)
