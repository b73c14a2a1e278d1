"""Resumable image download job."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pricewright.functions.links import is_http
from pricewright.operators.pictures import BROKEN, NO_DECODER, examined, product_links
from pricewright.operators.ranking import with_row_number
from pricewright.runtime.joins import lookup_join, materialize_if_large
from pricewright.runtime.layout import repartition_if_small
from pricewright.runtime.storage import join_path, materialize, scratch_scope
from pricewright.sources.stores import ResultStore, write_report
from pricewright.sources.tables import FILE_KEY, PRODUCT_KEY, require_columns
from pricewright.sources.transports import HTTP_OK, Transport

logger = logging.getLogger(__name__)

_RETRY_BATCH_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class DownloadPolicy:
    """Controls which URLs are requested, the request timeout, and whether all failures are reported as warnings.

    With ``check_bodies``, a response containing a corrupt image also counts as a failure.
    """

    http_only: bool = True
    timeout_seconds: float | None = 10
    only_warn: bool = False
    check_bodies: bool = False

    def accepts(self, url: Column, file_name: Column) -> Column:
        return is_http(url) if self.http_only else file_name.isNotNull()

    def failure_status(self, status_code: Column) -> Column:
        if self.only_warn:
            return F.lit("warning")
        return F.coalesce(
            F.concat(F.lit("fail_"), status_code.cast("string")), F.lit("error")
        )


STRICT_POLICY = DownloadPolicy()
LENIENT_POLICY = DownloadPolicy(http_only=False, timeout_seconds=None, only_warn=True)


def _attempt_downloads(
    links: DataFrame, transport: Transport, policy: DownloadPolicy
) -> DataFrame:
    status_code = F.col("status_code")
    content = F.when(status_code == HTTP_OK, F.coalesce("body", F.lit(b"")))
    response_error = F.when(
        status_code != HTTP_OK, F.concat(F.lit("status "), status_code.cast("string"))
    )
    if policy.check_bodies:
        response_error = response_error.when(
            examined(content).finding == BROKEN, "the body is a broken picture"
        )
    return transport(links, policy.timeout_seconds).select(
        *links.columns,
        "status_code",
        content.alias("content"),
        F.length(content).cast("long").alias("n_bytes"),
        F.coalesce("problem", response_error).alias("error"),
    )


def _deduplicate_successes(attempts: DataFrame) -> DataFrame:
    failed_link = F.when(F.col("error").isNotNull(), F.col("url"))
    earliest = F.min_by(F.struct(*attempts.columns), "first_sample_id")
    return (
        attempts.groupBy(*FILE_KEY, failed_link)
        .agg(earliest.alias("attempt"))
        .select("attempt.*")
    )


def fetch_missing_images(
    products: DataFrame,
    store: ResultStore,
    transport: Transport,
    policy: DownloadPolicy,
) -> str:
    """Download the files in ``product_links`` output that are missing from the store, and return the run id.

    Each file is first requested from the URL with the smallest ``sample_id``. If that fails, its fallback URLs are
    tried in ``sample_id`` order, in exponentially growing batches, until one succeeds. Each batch is committed before
    the next starts, and no URL is requested twice for the same split.
    """
    accepted = products.filter(policy.accepts(F.col("url"), F.col("file_name")))
    links = accepted.groupBy(*FILE_KEY, "url").agg(
        F.min("sample_id").alias("first_sample_id")
    )
    with scratch_scope():
        missing = materialize(_exclude_stored_files(links, store.finished()), "links")
        first_links = missing.groupBy(*FILE_KEY).agg(
            F.min_by("url", "first_sample_id").alias("url"),
            F.min("first_sample_id").alias("first_sample_id"),
        )
        run_id = store.record(_attempt_downloads(first_links, transport, policy))

        failed = (
            store.outcomes(run_id)
            .filter(F.col("error").isNotNull())
            .select(*FILE_KEY, F.col("url").alias("tried"))
        )
        fallback_links = (
            lookup_join(missing, failed, FILE_KEY)
            .filter(F.col("url") != F.col("tried"))
            .drop("tried")
        )
        pending, batch_end = (
            _rank_links_per_file(materialize(fallback_links, "links")),
            _RETRY_BATCH_GROWTH_FACTOR,
        )
        while not pending.isEmpty():
            batch = pending.filter(F.col("turn") < batch_end).drop("turn")
            store.record(
                _deduplicate_successes(_attempt_downloads(batch, transport, policy)),
                run_id,
            )
            fetched = store.outcomes(run_id).filter(F.col("error").isNull())
            pending = materialize(
                _exclude_stored_files(
                    pending.filter(F.col("turn") >= batch_end), fetched
                ),
                "links",
            )
            batch_end *= _RETRY_BATCH_GROWTH_FACTOR
    return run_id


def _exclude_stored_files(links: DataFrame, files: DataFrame) -> DataFrame:
    stored = files.select(*FILE_KEY, F.lit(True).alias("stored"))
    return (
        lookup_join(links, stored, FILE_KEY)
        .filter(F.col("stored").isNull())
        .drop("stored")
    )


def _rank_links_per_file(links: DataFrame) -> DataFrame:
    """Rank each file's links from 1 in ``turn``. Avoids a window, which would sort a skewed key's links in one task."""
    numbered = with_row_number(links, [*FILE_KEY, "first_sample_id"], "turn")
    offsets = materialize(
        numbered.groupBy(*FILE_KEY).agg(F.min("turn").alias("first")), "names"
    )
    return (
        lookup_join(numbered, offsets, FILE_KEY)
        .withColumn("turn", F.col("turn") - F.col("first") + 1)
        .drop("first")
    )


def _build_download_statuses(
    products: DataFrame, outcomes: DataFrame, policy: DownloadPolicy
) -> DataFrame:
    """Derive each product's download status as if products had been processed sequentially in ``sample_id`` order."""
    succeeded = F.col("error").isNull()
    successes = outcomes.filter(succeeded).select(
        *FILE_KEY, "n_bytes", F.col("first_sample_id").alias("stored_for")
    )
    failure_status = policy.failure_status(F.col("status_code"))
    failures = outcomes.filter(~succeeded).select(
        "split", "url", failure_status.alias("failure")
    )
    is_download_source = F.col("sample_id") == F.col("stored_for")
    status = (
        F.when(~policy.accepts(F.col("url"), F.col("file_name")), "skip")
        .when(is_download_source, "ok")
        .when(
            F.col("failure").isNull() | (F.col("sample_id") > F.col("stored_for")),
            "exists",
        )
        .otherwise(F.col("failure"))
    )
    stored_bytes = F.when(is_download_source, F.col("n_bytes"))
    return lookup_join(
        lookup_join(products, successes, FILE_KEY), failures, ["url", "split"]
    ).select(
        "split",
        "sample_id",
        "file_name",
        status.alias("status"),
        stored_bytes.alias("stored_bytes"),
    )


def download_summary_aggregates() -> list[Column]:
    """Return aggregate expressions that summarise download statuses. Invalid links count as failed."""
    status = F.col("status")
    return [
        F.count("*").alias("n_products"),
        F.count_if(status == "ok").alias("n_success"),
        F.count_if(status == "exists").alias("n_skipped"),
        F.count_if(~status.isin("ok", "exists")).alias("n_failed"),
        F.coalesce(F.sum("stored_bytes"), F.lit(0)).alias("bytes_stored"),
    ]


def download_images(
    catalogs: DataFrame,
    store: ResultStore,
    transport: Transport,
    report_dir: str,
    policy: DownloadPolicy = STRICT_POLICY,
) -> DataFrame:
    """Download images missing from the store, then write and return the per-product ``download_statuses`` report.

    Every failed request is recorded in the store with its URL and error.
    """
    require_columns(catalogs, [*PRODUCT_KEY, "image_link"], "the catalog")
    products = materialize_if_large(product_links(catalogs))
    outcomes = store.outcomes(fetch_missing_images(products, store, transport, policy))
    observation = Observation()
    statuses = _build_download_statuses(products, outcomes, policy).observe(
        observation, *download_summary_aggregates()
    )
    report = write_report(statuses, join_path(report_dir, "download_statuses"))
    logger.info("Download finished: %s", observation.get)
    return report


def repair_images(
    catalogs: DataFrame, store: ResultStore, transport: Transport
) -> DataFrame:
    """Quarantine the store's corrupt files with their content and download them again, rejecting corrupt responses.

    Returns each file's ``finding`` and ``outcome`` (``kept``, ``replaced`` or ``removed``), with the ``source_link``
    of any replacement and the current ``content_md5``. Files with no available decoder are kept.
    """
    require_columns(catalogs, [*PRODUCT_KEY, "image_link"], "the catalog")
    inspection = examined(F.col("content"))
    digest = F.md5("content").alias("content_md5")
    findings = {"finding": inspection.finding, "problem": inspection.problem}
    files = materialize(
        repartition_if_small(store.finished())
        .withColumns(findings)
        .select(*FILE_KEY, *findings, digest),
        "findings",
    )
    for reason, n_files in (
        files.filter(F.col("finding") == NO_DECODER)
        .groupBy("problem")
        .count()
        .collect()
    ):
        logger.warning("%d files were not checked: %s", n_files, reason)
    is_corrupt = F.col("finding") == BROKEN
    store.retire(
        store.finished().join(
            materialize_if_large(files.filter(is_corrupt).select(*FILE_KEY)),
            FILE_KEY,
            "left_semi",
        )
    )

    # A file quarantined by an earlier run still counts as corrupt until a valid copy replaces it.
    retained = files.filter(~is_corrupt).withColumn("outcome", F.lit("kept"))
    corrupt = materialize(
        store.retired()
        .select(*FILE_KEY)
        .distinct()
        .join(retained, FILE_KEY, "left_anti"),
        "broken",
    )
    products = product_links(catalogs).join(corrupt, FILE_KEY, "left_semi")
    outcomes = store.outcomes(
        fetch_missing_images(
            products, store, transport, DownloadPolicy(check_bodies=True)
        )
    )
    fetched = outcomes.filter(F.col("error").isNull()).select(
        *FILE_KEY, F.col("url").alias("source_link"), digest
    )
    repaired = corrupt.join(fetched, FILE_KEY, "left").withColumns(
        {
            "finding": F.lit(BROKEN),
            "outcome": F.when(F.col("source_link").isNull(), "removed").otherwise(
                "replaced"
            ),
        }
    )
    report = retained.unionByName(repaired, allowMissingColumns=True)
    return report.select(
        "split", "file_name", "finding", "outcome", "source_link", "content_md5"
    )
