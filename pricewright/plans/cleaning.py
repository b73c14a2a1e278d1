"""Batch job that cleans raw catalogs and writes the results and data profiles as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.cleaning import (
    CLEANED_COLUMNS,
    KEPT,
    OutlierLimits,
    clean_listings,
    build_cleaning_rules,
    parse_listings,
    with_outcome,
)
from pricewright.operators.distributions import (
    binned_frequency,
    histogram,
    kernel_density,
    ranked_counts,
)
from pricewright.runtime.layout import listed, run_concurrently, repartition_if_small
from pricewright.runtime.storage import join_path, materialize, temporary_table
from pricewright.sources.csv_files import read_catalog, read_cleaned_catalog, write_csv
from pricewright.sources.stores import write_report
from pricewright.sources.tables import TEST, TRAIN
from pricewright.sources.units import built_in_unit_aliases

MEASURE_COLUMNS = ("value", "price")


def cleaned_path(output_dir: str, split: str) -> str:
    return join_path(output_dir, f"{split}_cleaned")


def write_cleaned_labelled(
    catalog: DataFrame,
    aliases: DataFrame,
    output_dir: str,
    limits: OutlierLimits = OutlierLimits(),
) -> str:
    """Write a labelled catalog as CSV, dropping incomplete rows and outliers, and return the path."""
    path = cleaned_path(output_dir, TRAIN)
    write_csv(
        clean_listings(repartition_if_small(catalog), aliases, limits).select(
            *CLEANED_COLUMNS
        ),
        path,
    )
    return path


def write_cleaned_unlabelled(
    catalog: DataFrame, aliases: DataFrame, output_dir: str
) -> str:
    """Write an unlabelled catalog as CSV, parsed but unfiltered since every product needs a predicted price."""
    path = cleaned_path(output_dir, TEST)
    write_csv(
        parse_listings(repartition_if_small(catalog), aliases).select(*CLEANED_COLUMNS),
        path,
    )
    return path


def clean_catalogs(
    spark: SparkSession,
    labelled_path: str,
    unlabelled_path: str,
    output_dir: str,
    aliases: DataFrame | None = None,
    limits: OutlierLimits = OutlierLimits(),
) -> DataFrame:
    """Clean both catalogs, given as CSV or Parquet, and return the labelled one read back from its output.

    Writes ``train_cleaned``, ``test_cleaned`` and the ``unit_counts`` and ``frequencies`` reports to ``output_dir``.
    """
    labelled = read_catalog(spark, labelled_path, TRAIN)
    unlabelled = read_catalog(spark, unlabelled_path, TEST)
    aliases = built_in_unit_aliases(spark) if aliases is None else aliases
    labelled_output_path, _ = run_concurrently(
        spark,
        lambda: write_cleaned_labelled(labelled, aliases, output_dir, limits),
        lambda: write_cleaned_unlabelled(unlabelled, aliases, output_dir),
    )
    cleaned = read_cleaned_catalog(spark, labelled_output_path)
    with temporary_table(
        cleaned.select("unit", *MEASURE_COLUMNS), "profile"
    ) as profile_input:
        run_concurrently(
            spark,
            lambda: write_csv(
                ranked_counts(profile_input, "unit"),
                join_path(output_dir, "unit_counts"),
            ),
            lambda: write_csv(
                binned_frequency(profile_input, MEASURE_COLUMNS),
                join_path(output_dir, "frequencies"),
            ),
        )
    return cleaned


def write_plot_data(spark: SparkSession, output_dir: str) -> None:
    """Write the ``histogram`` and ``density`` of value and price beside the cleaned catalog, as CSV for plotting."""
    cleaned = read_cleaned_catalog(spark, cleaned_path(output_dir, TRAIN))
    with temporary_table(cleaned.select(*MEASURE_COLUMNS), "profile") as profile_input:
        write_csv(
            histogram(profile_input, MEASURE_COLUMNS),
            join_path(output_dir, "histogram"),
        )
        write_csv(
            kernel_density(profile_input, MEASURE_COLUMNS),
            join_path(output_dir, "density"),
        )


def audit_cleaning(
    catalog: DataFrame,
    aliases: DataFrame,
    output_dir: str,
    limits: OutlierLimits = OutlierLimits(),
) -> DataFrame:
    """Write the raw rows that cleaning removes to ``removed_rows``, and count rows and products per outcome."""
    classified = with_outcome(
        repartition_if_small(catalog).withColumn("raw", F.struct(*catalog.columns)),
        aliases,
        limits,
    )
    is_removed = F.col("outcome") != KEPT
    audited = materialize(
        classified.select(
            "sample_id", "outcome", F.when(is_removed, F.col("raw")).alias("raw")
        ),
        "audit",
    )
    write_report(
        audited.filter(is_removed).select("raw.*", "outcome"),
        join_path(output_dir, "removed_rows"),
    )
    counts = audited.groupBy("outcome").agg(
        F.count("*").alias("n_rows"), F.count_distinct("sample_id").alias("n_products")
    )
    outcomes = listed(
        catalog.sparkSession, outcome=[*build_cleaning_rules(limits), KEPT]
    )
    return outcomes.join(F.broadcast(counts), "outcome", "left").fillna(0)
