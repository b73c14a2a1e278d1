"""Image link, download and storage queries. The ``image_responses`` table supplies recorded HTTP responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.links import download_name, is_http, last_segment
from pricewright.operators import pictures
from pricewright.plans import download
from pricewright.plans.download import (
    LENIENT_POLICY,
    STRICT_POLICY,
    DownloadPolicy,
    download_images,
    download_summary_aggregates,
)
from pricewright.queries import sql_parts as sql
from pricewright.runtime.layout import repartition_if_small
from pricewright.runtime.storage import join_path, create_scratch_folder
from pricewright.sources.stores import open_image_store
from pricewright.sources.tables import FILE_KEY, DataFolder
from pricewright.sources.transports import RecordedTransport

_PRODUCT_FILE_NAMES_SQL = f"(SELECT split, sample_id, image_link, {sql.DOWNLOAD_FILE_NAME} AS file_name FROM {sql.PRODUCTS})"


def image_link_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each image link and derive the file names used by the downloader and the encoder."""
    link = F.col("image_link")
    link_columns = {
        "is_valid": is_http(link),
        "fetch_name": download_name(link),
        "embed_name": last_segment(link),
    }
    return (
        DataFolder(spark, data_dir)
        .catalogs()
        .withColumns(link_columns)
        .select("split", "sample_id", *link_columns)
    )


IMAGE_LINK_NAMES_SQL = f"""
SELECT split, sample_id, coalesce(image_link LIKE 'http%', false) AS is_valid, {sql.DOWNLOAD_FILE_NAME} AS fetch_name,
    string_split(image_link, '/')[-1] AS embed_name
FROM {sql.CATALOGS}
"""


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per file not yet downloaded, with the number of products that reference it."""
    data = DataFolder(spark, data_dir)
    return pictures.pending_downloads(data.catalogs(), data.table("image_files"))


PENDING_DOWNLOADS_SQL = f"""
SELECT split, file_name, count(*) AS n_products, min(sample_id) AS first_sample_id,
    arg_min(image_link, sample_id) AS image_link
FROM {_PRODUCT_FILE_NAMES_SQL} ANTI JOIN image_files USING (split, file_name)
WHERE image_link LIKE 'http%' GROUP BY split, file_name
"""


def _run_download(
    spark: SparkSession, data_dir: str, policy: DownloadPolicy
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "download")
    store = open_image_store(
        spark, join_path(scratch_dir, "pictures"), data.table("image_files")
    )
    return download_images(
        data.catalogs(),
        store,
        RecordedTransport(data.table("image_responses")),
        scratch_dir,
        policy,
    )


def _statuses_sql(attempt_condition: str, status_expr: str) -> str:
    return f"""
SELECT split, sample_id, file_name,
    CASE WHEN answer = 'skip' THEN answer
        WHEN is_stored OR sample_id > min(sample_id) FILTER (answer = 'ok') OVER (PARTITION BY split, file_name)
        THEN 'exists' ELSE answer END AS status,
    CASE WHEN status = 'ok' THEN coalesce(octet_length(body), 0) END AS stored_bytes
FROM (
    SELECT split, sample_id, file_name, body, content IS NOT NULL AS is_stored,
        CASE WHEN {attempt_condition} THEN {status_expr} ELSE 'skip' END AS answer
    FROM {_PRODUCT_FILE_NAMES_SQL} LEFT JOIN image_files USING (split, file_name) LEFT JOIN image_responses ON image_link = url
)
"""


def fetch_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download images missing from the store and return each product's download status."""
    return _run_download(spark, data_dir, STRICT_POLICY)


FETCH_IMAGES_SQL = _statuses_sql(
    "image_link LIKE 'http%'",
    """CASE WHEN status_code IS NULL OR delay_ms > 10000 THEN 'error'
        WHEN status_code = 200 THEN 'ok' ELSE 'fail_' || status_code END""",
)


def fetch_images_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download missing images with any URL scheme and no timeout, reporting failures as warnings."""
    return _run_download(spark, data_dir, LENIENT_POLICY)


FETCH_IMAGES_LENIENT_SQL = _statuses_sql(
    "file_name IS NOT NULL", "CASE WHEN status_code = 200 THEN 'ok' ELSE 'warning' END"
)


def fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download images and summarise successes, existing files, failures and stored bytes per split."""
    return (
        fetch_images(spark, data_dir)
        .groupBy("split")
        .agg(*download_summary_aggregates())
    )


FETCH_SUMMARY_SQL = f"""
SELECT split, count(*) AS n_products, count(*) FILTER (status = 'ok') AS n_success,
    count(*) FILTER (status = 'exists') AS n_skipped, n_products - n_success - n_skipped AS n_failed,
    coalesce(sum(stored_bytes), 0)::BIGINT AS bytes_stored
FROM ({FETCH_IMAGES_SQL}) GROUP BY split
"""


def repair_picture_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and re-download corrupt images, returning the check result and action taken for every file."""
    data = DataFolder(spark, data_dir)
    store = open_image_store(
        spark, create_scratch_folder(spark, "pictures"), data.table("image_files")
    )
    return download.repair_images(
        data.catalogs(), store, RecordedTransport(data.table("image_responses"))
    )


def file_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file names shared by distinct links, which could give a product another product's image."""
    data = DataFolder(spark, data_dir)
    return pictures.name_collisions(data.catalogs(), data.table("image_responses"))


FILE_NAME_COLLISIONS_SQL = f"""
SELECT split, file_name, count(DISTINCT image_link) AS n_links, count(*) AS n_products,
    count(DISTINCT coalesce(body, ''::BLOB)) FILTER (status_code = 200) AS n_bodies
FROM {_PRODUCT_FILE_NAMES_SQL} LEFT JOIN image_responses ON image_link = url
WHERE image_link LIKE 'http%' GROUP BY split, file_name HAVING n_links > 1
"""


def attach_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each product to its stored image's byte size and MD5 hash, computed once per file before the join."""
    data = DataFolder(spark, data_dir)
    metadata_columns = {
        "n_bytes": F.length("content").cast("long"),
        "content_md5": F.md5("content"),
    }
    files_df = (
        data.table("image_files")
        .withColumns(metadata_columns)
        .select(*FILE_KEY, *metadata_columns)
    )
    joined_df = pictures.attach_pictures(data.catalogs(), files_df)
    return joined_df.select(
        "split", "sample_id", "file_name", "has_file", *metadata_columns
    )


ATTACH_IMAGES_SQL = f"""
SELECT split, sample_id, file_name, content IS NOT NULL AS has_file, octet_length(content) AS n_bytes,
    md5(content) AS content_md5
FROM (SELECT split, sample_id, string_split(image_link, '/')[-1] AS file_name FROM {sql.PRODUCTS})
LEFT JOIN image_files USING (split, file_name)
"""


def image_decode_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored image's size and mean colour, flagging corrupt files the downloader treats as complete."""
    return pictures.measure_pictures(
        repartition_if_small(DataFolder(spark, data_dir).table("image_files"))
    )
