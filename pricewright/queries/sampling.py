"""Reproducible splits and samples of the labelled products."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.numbers import null_if_nan
from pricewright.operators import sampling
from pricewright.plans import multimodal, tabular
from pricewright.runtime.layout import run_concurrently
from pricewright.sources.tables import DataFolder


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    main_fraction: float = multimodal.HOLDOUT_FRACTION,
    baseline_fraction: float = tabular.HOLDOUT_FRACTION,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Assign each labelled product to training or holdout, separately for the main model and the baselines."""
    ids_df = DataFolder(spark, data_dir).table("catalog_train").select("sample_id")
    split_tasks = [
        partial(sampling.role_of, ids_df, fraction, seed)
        for fraction in (main_fraction, baseline_fraction)
    ]
    main_role, baseline_role = run_concurrently(spark, *split_tasks)
    return ids_df.distinct().withColumns(
        {"main_role": main_role, "baseline_role": baseline_role}
    )


def sample_products(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = sampling.SEED
) -> DataFrame:
    """Return a seeded, fixed-size sample of labelled products for a quick trial run."""
    sample_df = sampling.sample_products(
        DataFolder(spark, data_dir).table("catalog_train"), size, seed
    )
    return sample_df.withColumn("price", null_if_nan(F.col("price")))
