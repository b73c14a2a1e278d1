"""Tests for vector store compression and partition sizing in the embedding join."""

import pyarrow.parquet as pq

from pricewright.operators import embeddings
from pricewright.sources.stores import open_vector_store
from tests.compare import assert_rows


def test_join_partition_count_scales_with_vector_count(
    make_frame, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(embeddings, "VECTOR_BYTES_PER_TASK", 2 * 4 * 384)
    rows = [(sample_id, "train", [float(sample_id)] * 384) for sample_id in range(24)]
    vectors = make_frame(rows, "sample_id long, split string, embedding array<float>")
    joined = embeddings.attach_embeddings(vectors.drop("embedding"), {"image": vectors})
    assert joined.rdd.getNumPartitions() == 12
    assert_rows(joined.drop("has_image"), rows)


def test_vector_store_uses_zstd_compression(spark, make_frame, tmp_path):
    schema = "split string, model string, encoder string, sample_id long, embedding array<float>, error string"
    open_vector_store(spark, str(tmp_path)).record(
        make_frame([("train", "text", "mean", 1, [0.5], None)], schema)
    )
    (parquet_file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "ZSTD"
