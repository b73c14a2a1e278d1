"""Queries that populate, audit and read the vector stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.vectors import sanitize_vector
from pricewright.operators import embeddings
from pricewright.operators.encoders import (
    Encoder,
    TokenMeanEncoder,
    colour_histogram_encoder,
)
from pricewright.plans import encoding
from pricewright.queries import sql_parts as sql
from pricewright.runtime.storage import join_path, create_scratch_folder
from pricewright.sources.deliveries import good_records
from pricewright.sources.stores import ResultStore, read_failed_ids, open_vector_store
from pricewright.sources.tables import (
    IMAGE,
    PRODUCT_KEY,
    TEXT,
    DataFolder,
    embedding_dim,
    union_with_label,
)


def prepare_store_and_encoders(
    data: DataFolder, scratch_dir: str
) -> tuple[ResultStore, dict[str, Encoder]]:
    """Return a writable copy of the vector stores and the two built-in encoders, attributing existing vectors to them."""
    encoders = {
        TEXT: TokenMeanEncoder(data.table("token_vectors")),
        IMAGE: colour_histogram_encoder(),
    }
    encoder_names = {model: encoder.name for model, encoder in encoders.items()}
    return (
        open_vector_store(
            data.spark,
            join_path(scratch_dir, "vectors"),
            data.vector_stores(),
            encoder_names,
        ),
        encoders,
    )


def _embed_texts(data: DataFolder, scratch_dir: str) -> DataFrame:
    store, encoders = prepare_store_and_encoders(data, scratch_dir)
    return encoding.embed_texts(data.catalogs(), store, encoders[TEXT], scratch_dir)


def embed_text_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing text embeddings by mean-pooling token vectors, and return every product's status."""
    statuses = _embed_texts(
        DataFolder(spark, data_dir), create_scratch_folder(spark, "encoding")
    )
    return statuses.select(
        "split",
        "sample_id",
        "status",
        F.col("source_length").alias("n_tokens"),
        "embedding",
    )


EMBED_TEXT_INCREMENTAL_SQL = f"""
WITH statuses AS (
    SELECT split, sample_id, regexp_extract_all(catalog_content, '[^{sql.WHITESPACE_CHARS}]+') AS tokens,
        CASE WHEN modified_at IS NOT NULL THEN 'exists' WHEN len(tokens) > 0 THEN 'ok' ELSE 'error' END AS status
    FROM {sql.PRODUCTS} LEFT JOIN text_vectors USING (split, sample_id)
),
counts AS (
    SELECT *, count(*) AS n FROM (SELECT split, sample_id, unnest(tokens) AS token FROM statuses WHERE status = 'ok')
    GROUP BY ALL
),
entries AS (
    SELECT token, unnest(range(1024)) AS place, unnest({sql.sound_vector("embedding", 1024)})::DOUBLE AS entry
    FROM token_vectors
),
sums AS (
    SELECT split, sample_id, list(total ORDER BY place) AS totals
    FROM (SELECT split, sample_id, place, sum(n * entry) AS total FROM counts JOIN entries USING (token) GROUP BY ALL)
    GROUP BY ALL
)
SELECT split, sample_id, status, CASE WHEN status = 'ok' THEN len(tokens)::INT END AS n_tokens,
    CASE WHEN status = 'ok' THEN [(coalesce(totals[i], 0) / len(tokens))::FLOAT FOR i IN range(1, 1025)]
    END AS embedding
FROM statuses LEFT JOIN sums USING (split, sample_id)
"""


def failed_text_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the text encoding job, and read back its failed IDs: the pending products with blank text."""
    scratch_dir = create_scratch_folder(spark, "encoding")
    _embed_texts(DataFolder(spark, data_dir), scratch_dir)
    return read_failed_ids(
        spark, encoding.failed_ids_path(scratch_dir, TEXT, TokenMeanEncoder.name)
    )


FAILED_TEXT_IDS_SQL = f"""
SELECT split, sample_id FROM {sql.PRODUCTS} ANTI JOIN text_vectors USING (split, sample_id)
WHERE {sql.is_blank("catalog_content")}
"""


def embed_images_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing image embeddings as colour histograms, and return every product's status."""
    data = DataFolder(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "encoding")
    store, encoders = prepare_store_and_encoders(data, scratch_dir)
    statuses = encoding.embed_pictures(
        data.catalogs(), data.table("image_files"), store, encoders[IMAGE], scratch_dir
    )
    return statuses.select("split", "sample_id", "status", "embedding")


def switch_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode every product with new encoder versions, and return the stored embeddings of both versions."""
    data = DataFolder(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "encoding")
    v1_encoder_names = {model: f"{model}_v1" for model in (TEXT, IMAGE)}
    store = open_vector_store(
        spark, join_path(scratch_dir, "vectors"), data.vector_stores(), v1_encoder_names
    )
    catalogs = data.catalogs()
    image_files = data.table("image_files")
    encoding.embed_texts(
        catalogs,
        store,
        TokenMeanEncoder(data.table("token_vectors"), "text_v2"),
        scratch_dir,
    )
    encoding.embed_pictures(
        catalogs, image_files, store, colour_histogram_encoder("image_v2"), scratch_dir
    )
    return store.finished().select(
        "split", "model", "encoder", "sample_id", "embedding"
    )


def refresh_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh embeddings from the catalog deliveries, and return each product's embeddings and refresh status."""
    data = DataFolder(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "encoding")
    records = good_records(data.table("catalog_deliveries"))
    image_files = data.table("image_files")
    return encoding.refresh_vectors(
        data.catalogs(),
        records,
        image_files,
        *prepare_store_and_encoders(data, scratch_dir),
        scratch_dir,
    )


def vector_files_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import standalone vector files into a fixed-dimension store, and return each vector with how it was resized."""
    store = open_vector_store(spark, create_scratch_folder(spark, "vectors"))
    return encoding.import_vector_files(
        DataFolder(spark, data_dir).table("vector_files"), store
    )


def embedding_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both stores and the standalone vector files into one store, without overwriting completed embeddings."""
    data = DataFolder(spark, data_dir)
    target = open_vector_store(spark, create_scratch_folder(spark, "vectors"))
    return encoding.merge_vector_stores(
        data.vector_stores(), data.table("vector_files"), target
    )


def resized_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored vectors with the wrong length, truncated or padded to their model's dimension."""
    vectors = union_with_label("model", DataFolder(spark, data_dir).vector_stores())
    actual_dim = F.array_size("embedding")
    expected_dim = embedding_dim(F.col("model"))
    resized = sanitize_vector(F.col("embedding"), expected_dim).alias("embedding")
    return vectors.filter(actual_dim != expected_dim).select(
        "split", "model", "sample_id", actual_dim.alias("source_length"), resized
    )


RESIZED_VECTORS_SQL = f"""
SELECT split, model, sample_id, len(embedding)::INT AS source_length,
    {sql.sound_vector("embedding", "width")} AS embedding
FROM {sql.VECTORS} WHERE len(embedding) <> width
"""


def pending_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that each encoder still has to process, including previous failures."""
    data = DataFolder(spark, data_dir)
    return embeddings.find_pending_embeddings(data.catalogs(), data.vector_stores())


PENDING_EMBEDDINGS_SQL = f"""
SELECT split, unnest(['text', 'image']) AS model, sample_id FROM {sql.CATALOGS}
EXCEPT SELECT split, model, sample_id FROM {sql.VECTORS}
"""


def attach_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each product to its fixed-dimension image and text embeddings, zero-filling missing ones."""
    data = DataFolder(spark, data_dir)
    joined = embeddings.attach_embeddings(
        data.catalogs().select(*PRODUCT_KEY), data.vector_stores()
    )
    return joined.select(
        "split",
        "sample_id",
        "has_image",
        "has_text",
        "image_embedding",
        "text_embedding",
    )


ATTACH_EMBEDDINGS_SQL = f"""
SELECT split, sample_id, i.embedding IS NOT NULL AS has_image, t.embedding IS NOT NULL AS has_text,
    {sql.sound_vector("i.embedding", 384)} AS image_embedding, {sql.sound_vector("t.embedding", 1024)} AS text_embedding
FROM {sql.PRODUCTS} LEFT JOIN image_vectors i USING (split, sample_id) LEFT JOIN text_vectors t USING (split, sample_id)
"""


def embedding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products with a valid embedding, and those whose embedding would be silently zero-filled or resized."""
    data = DataFolder(spark, data_dir)
    return embeddings.compute_embedding_coverage(data.catalogs(), data.vector_stores())


EMBEDDING_COVERAGE_SQL = f"""
SELECT split, model, count(*) FILTER (kind <> 'orphan') AS n_products, count(*) FILTER (kind = 'missing') AS n_missing,
    count(*) FILTER (kind = 'unreadable') AS n_unreadable, count(*) FILTER (kind = 'short') AS n_short,
    count(*) FILTER (kind = 'long') AS n_long, count(*) FILTER (kind = 'exact') AS n_exact,
    count(*) FILTER (kind = 'orphan') AS n_orphans
FROM (VALUES ('train', 'text'), ('train', 'image'), ('test', 'text'), ('test', 'image')) cells(split, model)
LEFT JOIN (
    SELECT split, model, CASE
        WHEN p.sample_id IS NULL THEN 'orphan' WHEN v.sample_id IS NULL THEN 'missing'
        WHEN embedding IS NULL THEN 'unreadable' WHEN len(embedding) < width THEN 'short'
        WHEN len(embedding) > width THEN 'long' ELSE 'exact' END AS kind
    FROM (SELECT split, unnest(['text', 'image']) AS model, sample_id FROM {sql.PRODUCTS}) p
    FULL JOIN {sql.VECTORS} v USING (split, model, sample_id)
) USING (split, model)
GROUP BY split, model
"""


def stale_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored embeddings that predate a change to their listing. The incremental jobs never recompute these."""
    data = DataFolder(spark, data_dir)
    records = good_records(data.table("catalog_deliveries"))
    return embeddings.find_stale_embeddings(
        data.catalogs(), records, data.vector_stores()
    )
