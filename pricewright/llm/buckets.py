"""Candidate buckets for set similarity joins, stored as rows of ``member`` and ``group`` (the bucket key)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.runtime.storage import materialize


def find_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Return one ``group`` per distinct member set with ``n_members`` > 1. ``n_keys`` counts the groups with that set."""
    return (
        entries.groupBy("group")
        .agg(F.count("*").alias("n_members"), F.bit_xor("member").alias("all_members"))
        .filter(F.col("n_members") > 1)
        .groupBy("all_members", "n_members")
        .agg(F.min("group").alias("group"), F.count("*").alias("n_keys"))
        .drop("all_members")
    )


def split_oversized_buckets(
    oversized: DataFrame, shingle_sets: DataFrame, min_percent: int, bucket_size: int
) -> DataFrame:
    """Split oversized buckets, preserving every candidate pair with a Jaccard similarity of at least ``min_percent``.

    Pages built from the same template land in the same buckets without being near duplicates, so comparing them would
    be quadratic. ``shingle_sets`` has one row per ``member``, with its ``shingles``. A shingle is *rare* if it occurs in
    at most ``bucket_size`` members. A pair is bucketed by its rarest shared shingle, or stays in its original buckets
    if that shingle is not rare. Any rarer shingles are known mismatches, which bounds the similarity and prunes most
    candidates (the positional filter of Xiao et al., 2008).
    """
    sizes = shingle_sets.select("member", F.size("shingles").cast("long").alias("size"))
    fallback_buckets = oversized.withColumns(
        {"n_members": F.lit(bucket_size + 1), "n_keys": F.lit(0)}
    )
    entries = (
        _find_rare_shingles(shingle_sets, bucket_size)
        .unionByName(fallback_buckets)
        .unionByName(sizes, allowMissingColumns=True)
    )

    # A pair can only match if 100 * (size - n_unmatched) >= min_percent * (size + the other member's n_unmatched).
    member_window = Window.partitionBy("member")
    size = F.max("size").over(member_window)
    n_unmatched = F.sum("n_keys").over(
        member_window.orderBy("n_members", "group")
    ) - F.col("n_keys")
    with_bounds = entries.withColumns(
        {
            "needs": min_percent * n_unmatched,
            "spares": 100 * (size - n_unmatched) - min_percent * size,
        }
    )
    eligible = with_bounds.filter((F.col("n_members") > 1) & (F.col("spares") >= 0))
    candidates = materialize(
        eligible.select("member", "group", "needs", "spares"), "meetings"
    )

    bucket_thresholds = candidates.groupBy(F.col("group").alias("bucket")).agg(
        F.min("needs").alias("least_need")
    )
    positive_thresholds = materialize(
        bucket_thresholds.filter(F.col("least_need") > 0), "partners"
    )
    is_below_threshold = (F.col("group") == F.col("bucket")) & (
        F.col("spares") < F.col("least_need")
    )
    return candidates.join(positive_thresholds, is_below_threshold, "left_anti").select(
        "member", "group"
    )


def _find_rare_shingles(shingle_sets: DataFrame, bucket_size: int) -> DataFrame:
    """Return each member's rare shingles, collapsing the ``n_keys`` shingles with identical members into one ``group``.

    Frequent shingles are counted and filtered out first, so no collected list exceeds ``bucket_size`` members.
    """
    occurrences = shingle_sets.select("member", F.explode("shingles").alias("group"))
    frequent_shingles = materialize(
        occurrences.groupBy("group").count().filter(F.col("count") > bucket_size),
        "shingles",
    )
    return (
        occurrences.join(frequent_shingles, "group", "left_anti")
        .groupBy("group")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .groupBy("members", F.size("members").alias("n_members"))
        .agg(F.min("group").alias("group"), F.count("*").alias("n_keys"))
        .select(F.explode("members").alias("member"), "group", "n_members", "n_keys")
    )
