"""Tests for encoders and the jobs that populate the vector store."""

import os
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers, processors
from pricewright.operators.pretrained import (
    build_image_network_encoder,
    build_text_network_encoder,
)
from pricewright.queries import embeddings
from pricewright.sources.stores import open_vector_store
from pricewright.sources.tables import EMBEDDING_DIMS
from tests.compare import assert_rows, collect_rows, read_table_rows
from tests.expected import fitted, merged_catalog, stored_vectors
from tests.files import random_png
from tests.shop import write_tables

TEXTS_SCHEMA = "split string, sample_id long, catalog_content string"


def _expected_image_results(shop) -> list[tuple]:
    files = {
        (file["split"], file["file_name"]): file["content"]
        for file in shop.tables["image_files"]
    }
    existing_vectors = stored_vectors(shop, "image")
    expected = []
    for (split, sample_id), product in shop.products.items():
        link = product["image_link"]
        pixels = (
            None
            if link is None
            else shop.pixels.get(files.get((split, link.rpartition("/")[2])))
        )
        if (split, sample_id) in existing_vectors or pixels is None:
            expected.append(
                (
                    split,
                    sample_id,
                    "exists" if (split, sample_id) in existing_vectors else "error",
                    None,
                )
            )
        else:
            histograms = [
                np.histogram(pixels[..., channel], 128, (0, 256))[0]
                for channel in range(3)
            ]
            expected.append(
                (
                    split,
                    sample_id,
                    "ok",
                    (np.concatenate(histograms) / pixels[..., 0].size).tolist(),
                )
            )
    return expected


def test_images_are_encoded_as_color_histograms(spark, shop, shop_dir):
    expected = _expected_image_results(shop)
    assert {status for _, _, status, _ in expected} == {"ok", "error", "exists"}
    assert_rows(embeddings.embed_images_incremental(spark, shop_dir), expected)


def test_switching_encoders_keeps_old_version_and_recomputes_all_embeddings(
    spark, shop, shop_dir, tmp_path
):
    expected = [
        (split, model, f"{model}_v1", sample_id, embedding)
        for model in EMBEDDING_DIMS
        for sample_id, split, embedding, _ in map(
            dict.values, read_table_rows(shop_dir, f"{model}_vectors")
        )
    ]
    empty_stores_dir = write_tables(
        tmp_path, shop.tables | {"text_vectors": [], "image_vectors": []}
    )
    for model, job in {
        "text": embeddings.embed_text_incremental,
        "image": embeddings.embed_images_incremental,
    }.items():
        encoded_rows = job(spark, empty_stores_dir).filter("status = 'ok'").collect()
        expected += [
            (row.split, model, f"{model}_v2", row.sample_id, row.embedding)
            for row in encoded_rows
        ]
    assert sorted(
        map(repr, collect_rows(embeddings.switch_encoders(spark, shop_dir)))
    ) == sorted(map(repr, expected))


def test_refresh_replaces_or_removes_exactly_the_stale_embeddings(
    spark, shop, shop_dir
):
    refreshed_df = embeddings.refresh_embeddings(spark, shop_dir)
    assert refreshed_df.count() == len(EMBEDDING_DIMS) * len(merged_catalog(shop))
    changed_df = refreshed_df.filter(
        F.col("outcome").isin("replaced", "removed")
    ).select("split", "model", "sample_id")
    assert_rows(
        changed_df,
        [row[:3] for row in collect_rows(embeddings.stale_embeddings(spark, shop_dir))],
    )


def test_failed_job_preserves_output_of_completed_tasks(spark, tmp_path):
    # Use more tasks than cores so that some complete before the last one starts and fails.
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    store = open_vector_store(spark, str(tmp_path))
    literal_cols = {
        "split": F.lit("train"),
        "model": F.lit("text"),
        "error": F.lit(None).cast("string"),
    }
    df = (
        spark.range(0, n_tasks, 1, n_tasks)
        .toDF("sample_id")
        .withColumns({**literal_cols, "encoder": F.lit("any")})
    )
    with pytest.raises(Exception, match="executor lost"):
        store.record(
            df.filter(
                F.assert_true(
                    F.col("sample_id") < n_tasks - 1, "executor lost"
                ).isNull()
            )
        )
    assert 0 < store.finished().count() < n_tasks
    store.record(store.pending(df))
    assert_rows(store.finished().select("sample_id"), zip(range(n_tasks)))


def test_text_encoder_pools_full_text_and_ignores_padding(make_frame):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a": 1, "b": 2, "<end>": 3}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = processors.TemplateProcessing(
        single="$A <end>", special_tokens=[("<end>", 3)]
    )

    def fake_run(_, input_feed):
        input_ids = input_feed["input_ids"]
        assert input_ids.shape[1] <= 4
        return [np.stack([input_ids + 10.0, input_feed["attention_mask"]], axis=-1)]

    model_inputs = [
        SimpleNamespace(name=name) for name in ("input_ids", "attention_mask")
    ]
    session = SimpleNamespace(run=fake_run, get_inputs=lambda: model_inputs)
    encoder = build_text_network_encoder("sums", lambda: session, tokenizer.to_str(), 4)
    texts_df = make_frame(
        [(1, "b"), (2, "a a a a a a b"), (3, " ")], "id int, text string"
    ).coalesce(1)
    assert_rows(
        encoder(texts_df, "text"),
        [
            (1, [12.5, 1.0], 2, None),
            (2, [11.7, 1.0], 10, None),
            (3, None, None, "ValueError: the text has no tokens"),
        ],
    )


def test_image_encoder_resizes_and_normalizes_inputs(make_frame):
    def fake_run(_, input_feed):
        assert input_feed["pixel_values"].shape[1:] == (3, 220, 220)
        return [input_feed["pixel_values"].mean(axis=(2, 3))]

    encoder = build_image_network_encoder(
        "means", lambda: SimpleNamespace(run=fake_run), 220, [0.5] * 3, [0.25] * 3
    )
    images = [random_png(np.random.default_rng(seed)) for seed in range(5)]
    files_df = make_frame(
        enumerate([*(content for content, _ in images), b"no picture"]),
        "id int, content binary",
    )
    *encoded_rows, failed_row = sorted(
        encoder(files_df.coalesce(1), "content").collect()
    )
    for row, (_, pixels) in zip(encoded_rows, images, strict=True):
        assert row.embedding == pytest.approx(
            list((pixels.mean(axis=(0, 1)) / 255 - 0.5) / 0.25), abs=0.01
        )
    assert failed_row.embedding is None and "not a complete picture" in failed_row.error


def test_imported_vectors_are_padded_or_truncated_to_embedding_dim(
    spark, shop, shop_dir
):
    expected = []
    for key, values in shop.file_values.items():
        dim = EMBEDDING_DIMS[key[1]]
        if values is None:
            expected.append((*key, "unreadable", None, None))
        else:
            status = (
                "exact"
                if len(values) == dim
                else "cut" if len(values) > dim else "padded"
            )
            expected.append((*key, status, len(values), fitted(values, dim)))
    assert_rows(embeddings.vector_files_import(spark, shop_dir), expected)


def test_embeddings_older_than_source_field_update_are_stale(spark, shop, shop_dir):
    expected = []
    for model, field, field_index in (
        ("text", "catalog_content", 2),
        ("image", "image_link", 3),
    ):
        existing_vectors = stored_vectors(shop, model)
        for row in merged_catalog(shop):
            key, delivered_at = row[:2], row[6]
            field_changed = (
                row[5] == "updated" and row[field_index] != shop.products[key][field]
            )
            if (
                field_changed
                and key in existing_vectors
                and existing_vectors[key]["modified_at"] < delivered_at
            ):
                expected.append(
                    (
                        key[0],
                        model,
                        key[1],
                        existing_vectors[key]["modified_at"],
                        delivered_at,
                    )
                )
    assert {model for _, model, *_ in expected} == {"text", "image"}
    assert_rows(embeddings.stale_embeddings(spark, shop_dir), expected)
