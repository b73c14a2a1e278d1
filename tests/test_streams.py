"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or replay after a restart."""

import random
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pricewright.operators.cleaning import clean_listings
from pricewright.plans.multimodal import predict_prices
from pricewright.queries import streams
from pricewright.queries import sql_parts as sql
from pricewright.sources.stores import open_image_store
from pricewright.sources.tables import DataFolder
from pricewright.sources.transports import RecordedTransport
from pricewright.streaming import catalog, listings, monitors
from pricewright.streaming.runner import StreamJob, deduplicate_stream
from tests.compare import assert_matches_sql, assert_rows, collect_rows, sql_rows
from tests.expected import merged_catalog
from tests.shop import write_table


@pytest.fixture
def interrupted(spark, shop, tmp_path: Path):
    """Stream a table through a job in two random halves, deleting the first micro-batch's commit to force a replay."""

    def run_with_replay(
        table: str, build_job: Callable[[DataFrame, str], StreamJob]
    ) -> DataFrame:
        rows = random.Random(10).sample(shop.tables[table], len(shop.tables[table]))
        source_dir = tmp_path / f"{table}.parquet"
        job_dir = tmp_path / "job"
        source_dir.mkdir()

        def run_batch(batch_id: int) -> DataFrame:
            write_table(source_dir / f"{batch_id}.parquet", table, rows[batch_id::2])
            return build_job(
                DataFolder(spark, str(tmp_path)).stream(table, files_per_batch=1),
                str(job_dir),
            ).drain()

        assert not run_batch(0).isEmpty()
        for commit_file in (job_dir / "checkpoint" / "commits").iterdir():
            commit_file.unlink()
        return run_batch(1)

    return run_with_replay


def test_unit_totals_match_batch_after_replay(interrupted, data):
    totals_df = interrupted(
        "catalog_train",
        lambda df, job_dir: monitors.build_unit_totals_job(
            df, data.table("unit_aliases"), job_dir
        ),
    )
    assert_matches_sql(totals_df, streams.STREAM_UNIT_COUNTS_SQL, data.path)


def test_daily_errors_match_batch_after_replay(interrupted, shop_dir):
    errors_df = interrupted("holdout_predictions", monitors.daily_errors)
    assert_matches_sql(errors_df, streams.STREAM_DAILY_SMAPE_SQL, shop_dir)


def test_download_progress_matches_batch_after_replay(interrupted, shop_dir):
    progress_df = interrupted("image_files", monitors.download_progress)
    assert_matches_sql(progress_df, streams.STREAM_DOWNLOAD_PROGRESS_SQL, shop_dir)


def test_catalog_upsert_matches_batch_after_replay(spark, interrupted, shop, data):
    expected = [(*row[:5], row[6]) for row in merged_catalog(shop)]
    upserted_df = interrupted(
        "catalog_deliveries",
        lambda df, job_dir: catalog.build_catalog_upsert_job(
            data.catalogs(), df, job_dir
        ),
    )
    assert_rows(upserted_df, expected)
    assert_rows(streams.stream_catalog_upsert(spark, data.path), expected)


def test_image_downloads_store_each_new_file_once(spark, interrupted, data, tmp_path):
    downloadable_sql = f"""
        SELECT {sql.DOWNLOAD_FILE_NAME} AS name, url, coalesce(octet_length(body), 0)
        FROM catalog_train JOIN image_responses ON url = image_link
        WHERE url LIKE 'http%' AND status_code = 200 AND coalesce(delay_ms, 0) <= 10000
            AND name NOT IN (SELECT file_name FROM image_files WHERE split = 'train')"""
    candidates = set(sql_rows(downloadable_sql, data.path))
    store = open_image_store(spark, str(tmp_path / "store"), data.table("image_files"))
    transport = RecordedTransport(data.table("image_responses"))
    downloaded_df = interrupted(
        "catalog_train",
        lambda df, job_dir: listings.build_image_download_job(
            df, "train", store, transport, job_dir
        ),
    ).select("file_name", "url", F.length("content"))
    for result_df in (downloaded_df, streams.stream_fetch_images(spark, data.path)):
        files = collect_rows(result_df)
        assert set(files) <= candidates
        assert sorted(name for name, _, _ in files) == sorted(
            {name for name, _, _ in candidates}
        )


def test_deduplicate_stream_uses_single_stateful_operator(spark, data, shop, tmp_path):
    products_df = deduplicate_stream(
        data.stream("catalog_test").select("sample_id"), ["sample_id"]
    )
    query = StreamJob(
        spark, products_df.writeStream.format("noop"), str(tmp_path), None
    ).start()
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numRowsUpdated == sum(
        split == "test" for split, _ in shop.products
    )
