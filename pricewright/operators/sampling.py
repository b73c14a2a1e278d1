"""Seeded samples and holdout splits of exact size.

Each product id gets a seeded 64-bit hash (the ``lot`` column), and the smallest hashes are selected. The hash is
one-to-one on 64-bit ids, so there are no collisions. Once the cutoff hash is known, selection is a comparison that
needs no shuffle and depends only on the seed and the set of ids.
"""

import logging
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

SEED = 42
TRAINING = "train"
VALIDATION = "validation"
HOLDOUT = "holdout"

_BITS_PER_PASS = 12
_MAX_TOP_K_HASHES = 100_000


def _compute_bucket_sizes(hashes: DataFrame, shift: int) -> list[tuple[int, int]]:
    """Count hashes, bucketed by their leading bits. Each pass has at most ``2 ** _BITS_PER_PASS`` buckets."""
    return sorted(
        tuple(row)
        for row in hashes.groupBy(F.shiftright("lot", shift)).count().collect()
    )


def _find_hash_at_rank(
    hashes: DataFrame, rank: int, shift: int, bucket_sizes: list[tuple[int, int]]
) -> int:
    """Find the ``rank``-th smallest hash (one-based) by radix selection on the leading bits."""
    for bucket, size in bucket_sizes:
        if rank <= size:
            break
        rank -= size
    candidates = hashes.filter(F.shiftright("lot", shift) == bucket)
    if size <= _MAX_TOP_K_HASHES:
        return candidates.orderBy("lot").limit(rank).agg(F.max("lot")).first()[0]
    shift = max(shift - _BITS_PER_PASS, 0)
    return _find_hash_at_rank(
        candidates, rank, shift, _compute_bucket_sizes(candidates, shift)
    )


class _ProductHashes:
    """Seeded hashes of a table's distinct product ids."""

    def __init__(self, products: DataFrame, seed: int):
        self._lot = F.xxhash64(F.lit(seed), F.col("sample_id").cast("long"))
        self._lots = products.select(self._lot.alias("lot")).distinct()
        self._shift = 64 - _BITS_PER_PASS
        self._sizes = _compute_bucket_sizes(self._lots, self._shift)
        self.n_products = sum(size for _, size in self._sizes)

    def share(self, fraction: float) -> int:
        """Convert a fraction to a product count, rounding up.

        Uses exact arithmetic because in floating point, 7% of 100 would round up to 8.
        """
        if not 0 <= fraction <= 1:
            raise ValueError(
                f"A fraction of the products must lie between 0 and 1, got {fraction}."
            )
        return math.ceil(Fraction(str(fraction)) * self.n_products)

    def is_among_first(self, n: int) -> Column:
        if not 0 < n < self.n_products:
            return F.lit(n > 0)
        return self._lot <= _find_hash_at_rank(self._lots, n, self._shift, self._sizes)


def role_of(
    products: DataFrame,
    fraction: float,
    seed: int = SEED,
    validation_fraction: float = 0.0,
) -> Column:
    """Return a column that assigns each product to ``holdout``, ``validation`` or ``train``.

    ``fraction`` of the products go to holdout, a further ``validation_fraction`` to validation, and the rest to train.
    """
    hashes = _ProductHashes(products, seed)
    n_holdout = hashes.share(fraction)
    n_validation = min(hashes.share(validation_fraction), hashes.n_products - n_holdout)
    n_training = hashes.n_products - n_holdout - n_validation
    logger.info(
        "Products per role: %s",
        {TRAINING: n_training, VALIDATION: n_validation, HOLDOUT: n_holdout},
    )
    role = F.when(hashes.is_among_first(n_holdout), HOLDOUT)
    if n_validation:
        role = role.when(hashes.is_among_first(n_holdout + n_validation), VALIDATION)
    return role.otherwise(TRAINING)


def assign_folds(products: DataFrame, n_folds: int, seed: int = SEED) -> Column:
    """Return a column with each product's one-based fold number. Fold sizes differ by at most one.

    The hashes are independent of those in ``role_of``, so a holdout sampled from some folds is spread evenly over them.
    """
    if n_folds < 2:
        raise ValueError(f"There must be at least two folds, got {n_folds}.")
    hashes = _ProductHashes(products, ~seed)
    cutoff_conditions = (
        hashes.is_among_first(fold * hashes.n_products // n_folds)
        for fold in range(1, n_folds)
    )
    return n_folds - sum(condition.cast("int") for condition in cutoff_conditions)


def with_role(
    products: DataFrame,
    fraction: float,
    seed: int = SEED,
    validation_fraction: float = 0.0,
) -> DataFrame:
    return products.withColumn(
        "role", role_of(products, fraction, seed, validation_fraction)
    )


def filter_by_role(products: DataFrame, role: str) -> DataFrame:
    return products.filter(F.col("role") == role)


def sample_products(catalog: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` products without replacement, one row each. Return all products if there are fewer."""
    if size < 0:
        raise ValueError(f"The sample size must not be negative, got {size}.")
    return catalog.filter(
        _ProductHashes(catalog, seed).is_among_first(size)
    ).dropDuplicates(["sample_id"])


def take_first_products(catalog: DataFrame, size: int) -> DataFrame:
    """Return one row for each of the ``size`` smallest ids. Only the id column is fully scanned."""
    last_id = (
        catalog.select("sample_id")
        .distinct()
        .orderBy("sample_id")
        .limit(size)
        .agg(F.max("sample_id"))
        .first()[0]
    )
    return catalog.filter(F.col("sample_id") <= F.lit(last_id)).dropDuplicates(
        ["sample_id"]
    )
