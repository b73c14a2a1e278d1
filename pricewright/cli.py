"""Command-line interface with one subcommand per job. All jobs share a working folder."""

import argparse
import inspect
import json
import logging
import zlib
from argparse import Namespace
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path
from pkgutil import resolve_name

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.metrics import Metric, mae, rmse, smape, smape_additive
from pricewright.ml.price_model import TrainedModel
from pricewright.ml.stage import save_model
from pricewright.operators.encoders import (
    Encoder,
    TokenMeanEncoder,
    colour_histogram_encoder,
)
from pricewright.operators.pretrained import (
    build_image_network_encoder,
    make_onnx_session_factory,
    build_text_network_encoder,
)
from pricewright.operators.sampling import SEED
from pricewright.operators.terms import collect_stop_words
from pricewright.plans import comparison, encoding, multimodal, sparse_text, tabular
from pricewright.plans.cleaning import clean_catalogs, cleaned_path, write_plot_data
from pricewright.plans.download import (
    LENIENT_POLICY,
    STRICT_POLICY,
    download_images,
    download_summary_aggregates,
    repair_images,
)
from pricewright.plans.ingest import DeliveryArchive, upsert_catalog
from pricewright.plans.pricing import price_catalog
from pricewright.plans.work_folder import WorkFolder
from pricewright.runtime.session import build_session
from pricewright.runtime.storage import join_path
from pricewright.sources.csv_files import read_catalog
from pricewright.sources.deliveries import read_delivery_folder
from pricewright.sources.pictures import read_picture_folder
from pricewright.sources.stores import resolve_encoders, vectors_by_model, write_report
from pricewright.sources.tables import IMAGE, TEST, TEXT, TRAIN, union_with_label
from pricewright.sources.transports import (
    NetworkTransport,
    RecordedTransport,
    Transport,
)
from pricewright.sources.vector_files import read_vector_folder


def _read_catalogs(spark: SparkSession, args: Namespace) -> DataFrame:
    paths = {
        split: path for split, path in ((TRAIN, args.train), (TEST, args.test)) if path
    }
    if not paths:
        raise SystemExit("Name a catalog with --train, --test or both.")
    return union_with_label(
        "split",
        {split: read_catalog(spark, path, split) for split, path in paths.items()},
    )


def _build_transport(spark: SparkSession, args: Namespace) -> Transport:
    return (
        RecordedTransport(spark.read.parquet(args.responses))
        if args.responses
        else NetworkTransport(args.threads)
    )


def _read_existing_images(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return read_picture_folder(spark, args.pictures) if args.pictures else None


def _encoder_name(weights_path: str) -> str:
    """Return the file stem plus a checksum of the path, since many models are named ``model.onnx``."""
    return f"{Path(weights_path).stem}-{zlib.crc32(weights_path.encode()):08x}"


def _build_text_encoder(spark: SparkSession, args: Namespace) -> Encoder:
    if args.text_network and args.tokenizer:
        name = args.text_encoder or _encoder_name(args.text_network)
        return build_text_network_encoder(
            name,
            make_onnx_session_factory(args.text_network),
            Path(args.tokenizer).read_text("utf-8"),
        )
    if args.token_vectors:
        name = args.text_encoder or _encoder_name(args.token_vectors)
        return TokenMeanEncoder(spark.read.parquet(args.token_vectors), name)
    raise SystemExit(
        "Name a text encoder with --token-vectors, or with --text-network and --tokenizer."
    )


def _build_image_encoder(args: Namespace) -> Encoder:
    if args.image_network:
        name = args.image_encoder or _encoder_name(args.image_network)
        return build_image_network_encoder(
            name, make_onnx_session_factory(args.image_network)
        )
    return (
        colour_histogram_encoder(args.image_encoder)
        if args.image_encoder
        else colour_histogram_encoder()
    )


def _get_encoder_names(args: Namespace) -> dict[str, str]:
    return {
        modality: name
        for modality, name in ((TEXT, args.text_encoder), (IMAGE, args.image_encoder))
        if name
    }


def _load_stop_words(spark: SparkSession, args: Namespace) -> list[str]:
    if args.stop_words:
        return collect_stop_words(spark.read.parquet(args.stop_words))
    return StopWordsRemover.loadDefaultStopWords("english")


def _show_status_counts(status_df: DataFrame) -> None:
    status_df.groupBy("split", "status").count().orderBy("split", "status").show()


def _log_run(
    work: WorkFolder, model_name: str, trained: TrainedModel, **metrics: Metric
) -> None:
    run_name = f"{model_name}-{datetime.now(UTC):%Y%m%d-%H%M%S}"
    work.holdout_log().append(trained.holdout_log(run_name))
    print(
        json.dumps(
            {
                "run_name": run_name,
                "rounds": trained.trees.rounds,
                **trained.holdout_errors(**metrics),
            }
        )
    )


def clean(work: WorkFolder, args: Namespace) -> None:
    """Parse both catalogs, filter and profile the labelled one, and write them as CSV."""
    aliases_df = work.spark.read.parquet(args.aliases) if args.aliases else None
    clean_catalogs(work.spark, args.train, args.test, work.path, aliases_df)


def profile(work: WorkFolder, args: Namespace) -> None:
    """Write the histograms and density curves of the cleaned values and prices."""
    write_plot_data(work.spark, work.path)


def ingest(work: WorkFolder, args: Namespace) -> None:
    """Ingest new CSV files from a delivery folder and list the rejected files."""
    archive = DeliveryArchive(work.spark, join_path(work.path, "deliveries"))
    archive.load(read_delivery_folder(work.spark, args.folder))
    archive.rejected_files().show(truncate=False)


def upsert(work: WorkFolder, args: Namespace) -> None:
    """Upsert all ingested deliveries into the catalogs, writing a new version of the "catalog" table."""
    updates_df = DeliveryArchive(
        work.spark, join_path(work.path, "deliveries")
    ).records()
    merged_df = upsert_catalog(
        _read_catalogs(work.spark, args), updates_df, join_path(work.path, "catalog")
    )
    _show_status_counts(merged_df.withColumnRenamed("outcome", "status"))


def fetch(work: WorkFolder, args: Namespace) -> None:
    """Download the linked images that are not stored yet."""
    spark = work.spark
    policy = LENIENT_POLICY if args.lenient else STRICT_POLICY
    store = work.pictures(_read_existing_images(spark, args))
    status_df = download_images(
        _read_catalogs(spark, args),
        store,
        _build_transport(spark, args),
        work.reports,
        policy,
    )
    status_df.groupBy("split").agg(*download_summary_aggregates()).show()


def repair(work: WorkFolder, args: Namespace) -> None:
    """Quarantine corrupt images and download them again."""
    spark = work.spark
    store = work.pictures(_read_existing_images(spark, args))
    report_df = repair_images(
        _read_catalogs(spark, args), store, _build_transport(spark, args)
    )
    write_report(report_df, join_path(work.reports, "repairs")).groupBy(
        "finding", "outcome"
    ).count().show()


def embed_text(work: WorkFolder, args: Namespace) -> None:
    """Compute text embeddings for listings that do not have one yet."""
    catalogs_df = _read_catalogs(work.spark, args)
    encoder = _build_text_encoder(work.spark, args)
    _show_status_counts(
        encoding.embed_texts(catalogs_df, work.vectors(), encoder, work.reports)
    )


def embed_images(work: WorkFolder, args: Namespace) -> None:
    """Compute image embeddings for products that do not have one yet."""
    catalogs_df = _read_catalogs(work.spark, args)
    images_df = work.pictures(_read_existing_images(work.spark, args)).finished()
    _show_status_counts(
        encoding.embed_pictures(
            catalogs_df,
            images_df,
            work.vectors(),
            _build_image_encoder(args),
            work.reports,
        )
    )


def refresh(work: WorkFolder, args: Namespace) -> None:
    """Refresh embeddings for listings and images that the ingested deliveries added or changed."""
    spark = work.spark
    updates_df = DeliveryArchive(spark, join_path(work.path, "deliveries")).records()
    images_df = work.pictures(_read_existing_images(spark, args)).finished()
    encoders = {
        TEXT: _build_text_encoder(spark, args),
        IMAGE: _build_image_encoder(args),
    }
    refreshed_df = encoding.refresh_vectors(
        _read_catalogs(spark, args),
        updates_df,
        images_df,
        work.vectors(),
        encoders,
        work.reports,
    )
    _show_status_counts(refreshed_df.withColumnRenamed("outcome", "status"))


def import_vectors(work: WorkFolder, args: Namespace) -> None:
    """Import a folder of SPLIT/MODEL/ID.npy files into the vector store."""
    files_df = read_vector_folder(work.spark, args.folder)
    _show_status_counts(
        encoding.import_vector_files(files_df, work.vectors(), _get_encoder_names(args))
    )


def train(work: WorkFolder, args: Namespace) -> None:
    """Train the multimodal model on listing fields and stored embeddings, and save it."""
    catalog_df = read_catalog(work.spark, args.train, TRAIN)
    settings = multimodal.MULTIMODAL_SETTINGS.with_rounds(args.rounds)
    encoders = resolve_encoders(work.vectors(), _get_encoder_names(args))
    stores = vectors_by_model(work.vectors(), encoders)
    trained = multimodal.train_multimodal(
        catalog_df, stores, work.path, settings, args.sample_size
    )
    work.note_model_encoders(encoders)
    _log_run(work, "multimodal", trained, smape=smape)


def cross_validate(work: WorkFolder, args: Namespace) -> None:
    """Cross-validate the multimodal model and write an out-of-fold prediction for each labelled product."""
    catalog_df = read_catalog(work.spark, args.train, TRAIN)
    settings = multimodal.MULTIMODAL_SETTINGS.with_rounds(args.rounds)
    stores = vectors_by_model(
        work.vectors(), resolve_encoders(work.vectors(), _get_encoder_names(args))
    )
    predictions_df = comparison.cross_validate(
        catalog_df,
        stores,
        join_path(work.path, "folds"),
        settings,
        args.folds,
        args.seed,
    )
    report_df = write_report(
        predictions_df, join_path(work.reports, "cross_validation")
    )
    report_df.groupBy("fold", "fold_smape", "overall_smape").count().orderBy(
        "fold"
    ).show()


def score(work: WorkFolder, args: Namespace) -> None:
    """Predict prices for an unlabelled catalog with the saved multimodal model."""
    catalog_df = read_catalog(work.spark, args.test, TEST)
    stores = vectors_by_model(work.vectors(), work.model_encoders())
    multimodal.score_catalog(
        multimodal.model_path(work.path), catalog_df, stores, work.path
    )


def train_tabular(work: WorkFolder, args: Namespace) -> None:
    """Train the tabular baseline on the cleaned catalog's text, value and unit, and save it."""
    settings = (tabular.DEPTHWISE if args.depthwise else tabular.LEAFWISE).with_rounds(
        args.rounds
    )
    train_path = cleaned_path(work.path, TRAIN)
    model_path = join_path(work.path, "tabular", "model")
    trained = tabular.train_tabular(
        work.spark, train_path, _load_stop_words(work.spark, args), model_path, settings
    )
    _log_run(work, "tabular", trained, mae=mae, rmse=rmse)


def score_tabular(work: WorkFolder, args: Namespace) -> None:
    """Predict prices for the cleaned unlabelled catalog with the saved tabular baseline."""
    output_dir = join_path(work.path, "tabular")
    tabular.score_cleaned_catalog(
        work.spark,
        join_path(output_dir, "model"),
        cleaned_path(work.path, TEST),
        output_dir,
    )


def train_text(work: WorkFolder, args: Namespace) -> None:
    """Train the text baseline on the raw listings, and save it."""
    config = (
        sparse_text.WORDS_AND_BRAND if args.brand else sparse_text.WORDS
    ).with_rounds(args.rounds)
    catalog_df = read_catalog(work.spark, args.train, TRAIN)
    trained = sparse_text.train_text_model(
        catalog_df, _load_stop_words(work.spark, args), config
    )
    save_model(work.spark, trained.model, join_path(work.path, "text", "model"))
    _log_run(work, "text", trained, smape=smape_additive)


def score_text(work: WorkFolder, args: Namespace) -> None:
    """Predict prices for an unlabelled catalog with the saved text baseline."""
    output_dir = join_path(work.path, "text")
    sparse_text.score_raw_catalog(
        join_path(output_dir, "model"),
        read_catalog(work.spark, args.test, TEST),
        output_dir,
    )


def run(work: WorkFolder, args: Namespace) -> None:
    """Download images, compute embeddings, train the multimodal model and score the unlabelled catalog."""
    spark = work.spark
    price_catalog(
        read_catalog(spark, args.train, TRAIN),
        read_catalog(spark, args.test, TEST),
        work.path,
        _build_transport(spark, args),
        _build_text_encoder(spark, args),
        _build_image_encoder(args),
        multimodal.MULTIMODAL_SETTINGS.with_rounds(args.rounds),
        _read_existing_images(spark, args),
    )


def query(work: WorkFolder, args: Namespace) -> None:
    """Run a predefined query on a folder of tables and write the result under "reports"."""
    query_fn = resolve_name(f"pricewright.queries.{args.name}")
    options = {} if args.rounds is None else {"rounds": args.rounds}
    if not options.keys() <= inspect.signature(query_fn).parameters.keys():
        raise SystemExit(f"{args.name} trains no model, so it takes no --rounds.")
    result_df = query_fn(work.spark, args.data or work.path, **options)
    write_report(result_df, join_path(work.reports, args.name)).show()


_OPTIONS = {
    "work": {"help": "working folder, on storage that all executors share"},
    "train": {"help": "labelled catalog, as CSV or Parquet"},
    "test": {"help": "unlabelled catalog, as CSV or Parquet"},
    "folder": {"help": "folder of input files"},
    "name": {
        "help": "module and function in pricewright.queries, such as profiling.histogram"
    },
    "data": {"help": "folder of tables as NAME.parquet (default: the working folder)"},
    "aliases": {
        "help": "Parquet table of spelling and unit (default: the built-in aliases)"
    },
    "stop-words": {"help": "Parquet table of word (default: Spark's English list)"},
    "pictures": {"help": "folder of pictures that exist already, at SPLIT/NAME"},
    "responses": {
        "help": "Parquet table of recorded responses, used instead of the network"
    },
    "threads": {
        "help": "connections per download task (default: 32)",
        "type": int,
        "default": 32,
    },
    "lenient": {
        "help": "try links of any scheme, with no time limit",
        "action": "store_true",
    },
    "token-vectors": {"help": "Parquet table of token and embedding"},
    "text-network": {
        "help": "ONNX language model, at a path that every executor can read"
    },
    "tokenizer": {"help": "the language model's tokenizer.json"},
    "image-network": {
        "help": "ONNX vision model, likewise (default: colour histograms)"
    },
    "text-encoder": {
        "help": "name under which text vectors are stored (default: from the weights, or the only one)"
    },
    "image-encoder": {"help": "name under which image vectors are stored, likewise"},
    "rounds": {
        "help": "limit of boosting rounds (default: the model's own)",
        "type": int,
    },
    "folds": {"help": "number of folds (default: 5)", "type": int, "default": 5},
    "seed": {
        "help": f"seed of the folds (default: {SEED})",
        "type": int,
        "default": SEED,
    },
    "sample-size": {
        "help": "train on a seeded sample of this many products",
        "type": int,
    },
    "depthwise": {
        "help": "limit trees to depth 6 instead of 32 leaves",
        "action": "store_true",
    },
    "brand": {"help": "add word pairs and the brand code", "action": "store_true"},
}

# (command handler, required options, optional options)
_COMMANDS = (
    (clean, "train test", "aliases"),
    (profile, "", ""),
    (ingest, "folder", ""),
    (upsert, "train test", ""),
    (fetch, "", "train test pictures responses threads lenient"),
    (repair, "", "train test pictures responses threads"),
    (embed_text, "", "train test token-vectors text-network tokenizer text-encoder"),
    (embed_images, "", "train test pictures image-network image-encoder"),
    (
        refresh,
        "train test",
        "pictures token-vectors text-network tokenizer text-encoder image-network image-encoder",
    ),
    (import_vectors, "folder", "text-encoder image-encoder"),
    (train, "train", "rounds sample-size text-encoder image-encoder"),
    (cross_validate, "train", "rounds folds seed text-encoder image-encoder"),
    (score, "test", ""),
    (train_tabular, "", "stop-words rounds depthwise"),
    (score_tabular, "", ""),
    (train_text, "train", "stop-words rounds brand"),
    (score_text, "test", ""),
    (
        run,
        "train test",
        "pictures responses threads token-vectors text-network tokenizer image-network rounds "
        "text-encoder image-encoder",
    ),
    (query, "name", "data rounds"),
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, required, optional in _COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in ["work", *required.split()]:
            subparser.add_argument(f"--{name}", required=True, **_OPTIONS[name])
        for name in optional.split():
            subparser.add_argument(f"--{name}", **_OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pricewright").setLevel(logging.INFO)
    args.job(WorkFolder(build_session(), args.work), args)
