"""End-to-end pipeline from raw catalogs to predicted prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.ml.boosting import BoostingSettings
from pricewright.operators.encoders import Encoder
from pricewright.plans.download import download_images
from pricewright.plans.encoding import embed_pictures, embed_texts
from pricewright.plans.multimodal import (
    MULTIMODAL_SETTINGS,
    model_path,
    score_catalog,
    train_multimodal,
)
from pricewright.plans.work_folder import WorkFolder
from pricewright.sources.deliveries import REQUIRED_COLUMNS
from pricewright.sources.stores import vectors_by_model
from pricewright.sources.tables import IMAGE, TEST, TEXT, require_columns, union_splits
from pricewright.sources.transports import Transport


def price_catalog(
    labelled: DataFrame,
    unlabelled: DataFrame,
    work_dir: str,
    transport: Transport,
    text_encoder: Encoder,
    image_encoder: Encoder,
    settings: BoostingSettings = MULTIMODAL_SETTINGS,
    existing_images: DataFrame | None = None,
) -> DataFrame:
    """Download, encode, train and score; return each unlabelled product's price, fetch status and embedding flags.

    Writes ``pictures``, ``vectors``, ``reports``, ``features``, ``model`` and the ``prices`` CSV to ``work_dir``. A
    restart reuses the stored images, embeddings and features, and retries failures. No failure drops a product.
    """
    require_columns(labelled, [*REQUIRED_COLUMNS, "price"], "the labelled catalog")
    require_columns(unlabelled, REQUIRED_COLUMNS, "the unlabelled catalog")
    work_folder = WorkFolder(labelled.sparkSession, work_dir)
    catalogs = union_splits(labelled, unlabelled)
    image_store = work_folder.pictures(existing_images)
    vector_store = work_folder.vectors()
    reports_dir = work_folder.reports

    download_statuses = download_images(catalogs, image_store, transport, reports_dir)
    text_statuses = embed_texts(catalogs, vector_store, text_encoder, reports_dir)
    image_statuses = embed_pictures(
        catalogs, image_store.finished(), vector_store, image_encoder, reports_dir
    )
    encoder_names = {TEXT: text_encoder.name, IMAGE: image_encoder.name}
    stores = vectors_by_model(vector_store, encoder_names)
    train_multimodal(labelled, stores, work_dir, settings, keep_rows=False)
    work_folder.note_model_encoders(encoder_names)
    prices = score_catalog(model_path(work_dir), unlabelled, stores, work_dir)

    is_encoded = F.col("status") != "error"
    status_sources = [(download_statuses, F.col("status").alias("fetch_status"))]
    status_sources += [
        (text_statuses, is_encoded.alias("has_text")),
        (image_statuses, is_encoded.alias("has_image")),
    ]
    for statuses, status_col in status_sources:
        prices = prices.join(
            statuses.filter(F.col("split") == TEST).select("sample_id", status_col),
            "sample_id",
        )
    return prices.select("sample_id", "fetch_status", "has_text", "has_image", "price")
