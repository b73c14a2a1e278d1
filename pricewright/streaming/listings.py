"""Streaming jobs that download images, encode text and predict prices for incoming listings.

Each batch is deduplicated against the stored results, which handles both duplicate listings and replayed batches.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.ml.stage import load_model
from pricewright.operators.encoders import Encoder
from pricewright.operators.pictures import product_links
from pricewright.plans.download import (
    STRICT_POLICY,
    DownloadPolicy,
    fetch_missing_images,
)
from pricewright.plans.encoding import encode_pending_texts, failed_ids_path
from pricewright.plans.multimodal import predict_prices
from pricewright.runtime.storage import join_path
from pricewright.sources.csv_files import PRICES_SCHEMA
from pricewright.sources.stores import (
    AppendOnlyTable,
    ResultStore,
    read_failed_ids,
    write_failed_ids,
)
from pricewright.sources.tables import PRODUCT_KEY, TEXT
from pricewright.sources.transports import Transport
from pricewright.streaming.runner import StreamJob, foreach_batch


def build_image_download_job(
    listings: DataFrame,
    split: str,
    store: ResultStore,
    transport: Transport,
    folder: str,
    policy: DownloadPolicy = STRICT_POLICY,
) -> StreamJob:
    """Build a job that downloads linked images missing from the store. Its results are the files added to the store."""

    def download_batch(batch_df: DataFrame) -> None:
        fetch_missing_images(product_links(batch_df), store, transport, policy)

    links = listings.select(F.lit(split).alias("split"), "sample_id", "image_link")
    return StreamJob(
        listings.sparkSession, foreach_batch(links, download_batch), folder, store.added
    )


def text_vectors(
    listings: DataFrame, split: str, store: ResultStore, encoder: Encoder, folder: str
) -> StreamJob:
    """Build a job that encodes listings without a vector and tracks failed IDs. Its results are the added vectors.

    The failed ID list is rebuilt from the store after every start, since the job may have stopped between storing a
    batch and updating the list. After that, it is rewritten only when a batch adds or removes an ID.
    """
    spark, failures_path = listings.sparkSession, failed_ids_path(
        folder, TEXT, encoder.name
    )
    matches_encoder = (F.col("model") == TEXT) & (F.col("encoder") == encoder.name)
    failed_ids_synced = False

    def has_failed_id_changes(outcomes: DataFrame) -> bool:
        failed_ids = read_failed_ids(spark, failures_path).withColumn(
            "is_listed", F.lit(True)
        )
        joined = outcomes.select(*PRODUCT_KEY, "error").join(
            failed_ids, PRODUCT_KEY, "left"
        )
        return not joined.filter(
            F.col("error").isNull() != F.col("is_listed").isNull()
        ).isEmpty()

    def encode_batch(batch_df: DataFrame) -> None:
        nonlocal failed_ids_synced
        was_synced, failed_ids_synced = failed_ids_synced, False
        outcomes = store.outcomes(encode_pending_texts(batch_df, store, encoder))
        if not was_synced or has_failed_id_changes(outcomes):
            write_failed_ids(
                store.unresolved_failures().filter(matches_encoder), failures_path
            )
        failed_ids_synced = True

    texts = listings.select(F.lit(split).alias("split"), "sample_id", "catalog_content")
    return StreamJob(
        spark,
        foreach_batch(texts, encode_batch),
        folder,
        lambda: store.added().filter(matches_encoder),
    )


def prices(
    listings: DataFrame,
    model_path: str,
    vector_stores: Mapping[str, DataFrame],
    folder: str,
) -> StreamJob:
    """Build a job that appends a predicted price for each new unlabelled product, using a saved multimodal model."""
    spark = listings.sparkSession
    model = load_model(model_path)
    table = AppendOnlyTable(
        spark, join_path(folder, "prices"), PRICES_SCHEMA, ("sample_id",)
    )

    def predict_batch(batch_df: DataFrame) -> None:
        table.insert_missing(predict_prices(model, batch_df, vector_stores))

    return StreamJob(
        spark,
        foreach_batch(listings.select("sample_id", "catalog_content"), predict_batch),
        folder,
        table.read,
    )
