"""Profiling queries for the labelled catalog: counts, distributions and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.extract import brand, extract_ranked_pack_quantity
from pricewright.functions.listing import line_value
from pricewright.functions.metrics import has_log_price, log_price
from pricewright.functions.text import clean_text, tokens, build_bigrams
from pricewright.operators import distributions, sketches
from pricewright.operators.cleaning import OutlierLimits, clean_listings
from pricewright.operators.terms import collect_stop_words, with_terms
from pricewright.plans.cleaning import MEASURE_COLUMNS
from pricewright.queries import sql_parts as sql
from pricewright.runtime.layout import repartition_if_small, with_columns_once
from pricewright.sources.tables import DataFolder

CUTOFF_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.95, 0.99, 0.999)

_UNPIVOTED_MEASURES_SQL = f"(SELECT unnest(['value', 'price']) AS measure, unnest([value, price]) AS x FROM {sql.CLEANED})"


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return clean_listings(
        repartition_if_small(data.table("catalog_train")), data.table("unit_aliases")
    )


def unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows per unit and rank the units by descending frequency."""
    return distributions.ranked_counts(_cleaned(spark, data_dir), "unit").orderBy(
        "place"
    )


UNIT_COUNTS_SQL = f"""
SELECT unit, count(*) AS n_rows, (row_number() OVER (ORDER BY count(*) DESC, unit))::INT AS place
FROM {sql.CLEANED} GROUP BY unit ORDER BY place
"""


def binned_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows in ten equal-width, right-closed bins each for value and price."""
    return distributions.binned_frequency(_cleaned(spark, data_dir), MEASURE_COLUMNS)


BINNED_FREQUENCY_SQL = f"""
WITH measured AS {_UNPIVOTED_MEASURES_SQL},
ranges AS (
    SELECT measure, min(x) = max(x) AS flat,
        CASE WHEN NOT flat THEN 0 WHEN min(x) = 0 THEN 1e-3 ELSE 1e-3 * abs(min(x)) END AS margin,
        min(x) - margin AS a, max(x) + margin AS b
    FROM measured GROUP BY measure
),
bins AS (
    SELECT measure, i::INT AS bin_no,
        CASE WHEN i = 0 AND NOT flat THEN a - (b - a) * 1e-3 ELSE a + i * ((b - a) / 10) END AS lo,
        CASE WHEN i = 9 THEN b ELSE a + (i + 1) * ((b - a) / 10) END AS hi
    FROM (SELECT *, unnest(range(10)) AS i FROM ranges)
)
SELECT *, (SELECT count(*) FROM measured m WHERE m.measure = bins.measure AND lo < x AND x <= hi) AS n_rows FROM bins
"""


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of cleaned value and price."""
    return distributions.histogram(_cleaned(spark, data_dir), MEASURE_COLUMNS)


HISTOGRAM_SQL = f"""
WITH measured AS {_UNPIVOTED_MEASURES_SQL},
ranges AS (
    SELECT measure, CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS margin, min(x) - margin AS a, max(x) + margin AS b
    FROM measured GROUP BY measure
),
bins AS (
    SELECT measure, i::INT AS bin_no, a + i * ((b - a) / 50) AS lo,
        CASE WHEN i = 49 THEN b ELSE a + (i + 1) * ((b - a) / 50) END AS hi
    FROM (SELECT *, unnest(range(50)) AS i FROM ranges)
)
SELECT *, (
    SELECT count(*) FROM measured m WHERE m.measure = bins.measure AND lo <= x AND (x < hi OR bin_no = 49)
) AS n_rows
FROM bins
"""


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of cleaned value and price at 200 points each."""
    return distributions.kernel_density(_cleaned(spark, data_dir), MEASURE_COLUMNS)


KERNEL_DENSITY_SQL = f"""
WITH measured AS {_UNPIVOTED_MEASURES_SQL},
ranges AS (
    SELECT measure, count(*) AS n, min(x) AS a, max(x) AS b, stddev_samp(x) * pow(count(*), -0.2) AS h
    FROM measured GROUP BY measure HAVING a < b
),
points AS (SELECT *, a + i * (b - a) / 199 AS point FROM (SELECT *, unnest(range(200)) AS i FROM ranges)),
curves AS (
    SELECT measure, i, point, n * (b - a) / 50 AS scale,
        avg(exp(-0.5 * pow((point - x) / h, 2)) / (h * sqrt(2 * pi()))) AS height
    FROM points JOIN measured USING (measure) GROUP BY ALL
)
SELECT measure, i::INT AS point_no, point AS x, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density,
    density * scale AS expected_rows
FROM curves
"""


def log_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the price label before and after the log transform to show the reduction in skew."""
    priced_df = (
        DataFolder(spark, data_dir)
        .table("catalog_train")
        .filter(has_log_price(F.col("price")))
    )
    return distributions.describe(
        priced_df.withColumn("log_price", log_price(F.col("price"))),
        ["price", "log_price"],
    )


LOG_PRICE_PROFILE_SQL = """
SELECT measure, count(x) AS n_rows, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
    median(x) AS median_value, stddev_pop(x) AS std_value,
    CASE WHEN min(x) < max(x) THEN avg(pow(x - centre, 3)) / pow(stddev_pop(x), 3) END AS skew
FROM (SELECT unnest(['price', 'log_price']) AS measure)
LEFT JOIN (
    SELECT *, avg(x) OVER (PARTITION BY measure) AS centre
    FROM (
        SELECT unnest(['price', 'log_price']) AS measure, unnest([price, ln(1 + price)]) AS x
        FROM catalog_train WHERE isfinite(price) AND price > -1
    )
) USING (measure)
GROUP BY measure
"""


def brand_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's product count, mean and median price, and median price per item in a pack."""
    text = F.col("catalog_content")
    price = F.col("price")
    priced_df = (
        DataFolder(spark, data_dir)
        .table("catalog_train")
        .filter(price.between(0, OutlierLimits().max_price))
    )
    derived_columns = {
        "brand": brand(text),
        "item_price": F.try_divide(price, extract_ranked_pack_quantity(text)),
    }
    products_df = (
        repartition_if_small(priced_df)
        .withColumns(derived_columns)
        .select("sample_id", "price", *derived_columns)
        .distinct()
    )
    averages_df = distributions.group_averages(
        products_df, ["brand"], ["price", "item_price"]
    )
    output_columns = {
        "n_products": ("price", "n_rows"),
        "mean_price": ("price", "mean"),
        "median_price": ("price", "median"),
        "median_item_price": ("item_price", "median"),
    }
    return averages_df.groupBy("brand").agg(
        *(
            F.max(F.when(F.col("measure") == measure, F.col(statistic))).alias(name)
            for name, (measure, statistic) in output_columns.items()
        )
    )


BRAND_PRICE_SUMMARY_SQL = f"""
SELECT {sql.BRAND} AS brand, count(*) AS n_products, avg(price) AS mean_price, median(price) AS median_price,
    median(price / nullif({sql.PRIORITY_PACK_QTY}, 0)) AS median_item_price
FROM {sql.products("catalog_train")} WHERE price BETWEEN 0 AND 437.578 GROUP BY 1
"""


def approx_outlier_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of unfiltered values and prices to help choose outlier thresholds."""
    catalog_df = repartition_if_small(
        DataFolder(spark, data_dir).table("catalog_train")
    )
    measures_df = with_columns_once(
        catalog_df, value=line_value(F.col("catalog_content"))
    )
    return sketches.approximate_quantiles(
        measures_df, MEASURE_COLUMNS, CUTOFF_PROBABILITIES
    )


def approx_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of products, links, brands, unigrams and bigrams for storage sizing."""
    data = DataFolder(spark, data_dir)
    text = F.col("catalog_content")
    words = tokens(clean_text(text), collect_stop_words(data.table("stop_words")))
    arrays_to_count = {
        "product": F.array("sample_id"),
        "image_link": F.array("image_link"),
        "brand": F.array(brand(text)),
        "word": F.col("words"),
        "word_pair": build_bigrams(F.col("words")),
    }
    return sketches.approximate_cardinalities(
        repartition_if_small(data.table("catalog_train")).withColumn("words", words),
        arrays_to_count,
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vocabulary candidates: unigrams and bigrams estimated to make up at least 0.01% of term occurrences."""
    data = DataFolder(spark, data_dir)
    text = clean_text(F.col("catalog_content"))
    stop_words = collect_stop_words(data.table("stop_words"))
    documents_df = with_terms(
        repartition_if_small(data.table("catalog_train")), text, stop_words, pairs=True
    )
    return sketches.approximate_frequent_terms(documents_df)
