"""Row-by-row reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import io
import math

import numpy as np

from pricewright.functions.text import MISSING_MARKERS
from pricewright.sources.tables import EMBEDDING_DIMS
from tests.shop import SyntheticCatalog

REQUIRED_COLUMNS = ["sample_id", "catalog_content", "image_link"]
_EOF_SENTINEL = "end of file"


def parse_csv(content: str) -> tuple[list[str], list[list[str] | None]]:
    """Parse the header and records with the standard library CSV reader. A record with an unclosed quote is None."""
    text = content.removeprefix("\N{BYTE ORDER MARK}").lstrip("\r\n")
    header_line, _, body = text.partition("\n")
    # An unclosed quote consumes the appended sentinel line.
    *records, last = filter(
        None, csv.reader(io.StringIO(f"{body}\n{_EOF_SENTINEL}", newline=""))
    )
    return next(csv.reader([header_line])), records + (
        [] if last == [_EOF_SENTINEL] else [None]
    )


def _parse_number(numeric_type: type, text: str | None):
    try:
        number = numeric_type(text)
    except (TypeError, ValueError):
        return None
    return (
        number
        if math.isfinite(number)
        and (numeric_type is float or -(2**63) <= number < 2**63)
        else None
    )


def parse_deliveries(deliveries: list[dict]) -> tuple[list[tuple], list[tuple]]:
    """Return valid records in the typed table's schema, and invalid ones as (file name, record number, reason)."""
    valid, invalid = [], []
    for file in deliveries:
        header, records = parse_csv(file["content"])
        for record_no, fields in enumerate(
            records if set(REQUIRED_COLUMNS) <= set(header) else [], 1
        ):
            if fields is None or len(fields) != len(header):
                invalid.append(
                    (
                        file["file_name"],
                        record_no,
                        "open_quote" if fields is None else "field_count",
                    )
                )
                continue
            row = {
                name: None if text in MISSING_MARKERS else text
                for name, text in zip(header[::-1], fields[::-1])
            }
            if (sample_id := _parse_number(int, row["sample_id"])) is None:
                invalid.append((file["file_name"], record_no, "bad_sample_id"))
                continue
            split = "train" if "price" in header else "test"
            price = _parse_number(float, row.get("price"))
            listing = sample_id, row["catalog_content"], row["image_link"], price
            valid.append(
                (file["file_name"], record_no, file["delivered_at"], split, *listing)
            )
    return valid, invalid


def merged_catalog(catalog: SyntheticCatalog) -> list[tuple]:
    """Return each product's latest listing, upsert outcome and delivery time."""
    stored = {
        key: (
            row["catalog_content"],
            row["image_link"],
            None if row["price"] != row["price"] else row["price"],
        )
        for key, row in catalog.products.items()
    }
    merged = {key: (*listing, "unchanged", None) for key, listing in stored.items()}
    records, _ = parse_deliveries(catalog.tables["catalog_deliveries"])
    for _, _, delivered_at, split, sample_id, *listing in sorted(
        records, key=lambda record: (record[2], *record[:2])
    ):
        existing = stored.get((split, sample_id))
        outcome = (
            "inserted"
            if existing is None
            else "unchanged" if existing == tuple(listing) else "updated"
        )
        merged[split, sample_id] = (*listing, outcome, delivered_at)
    return [(*key, *row) for key, row in merged.items()]


def fitted(values, dim: int) -> list[float]:
    return [
        math.nan if value is None else float(value)
        for value in [*values, *[0] * dim][:dim]
    ]


def sanitize_vector(values, dim: int) -> list[float]:
    return [
        value if math.isfinite(value) else 0.0
        for value in fitted([] if values is None else values, dim)
    ]


def stored_vectors(
    catalog: SyntheticCatalog, model: str
) -> dict[tuple[str, int], dict]:
    return {
        (row["split"], row["sample_id"]): row
        for row in catalog.tables[f"{model}_vectors"]
    }


def scaled_vectors(
    catalog: SyntheticCatalog, model: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return all standardised vectors in ``catalog.products`` order, and a boolean mask of the training rows."""
    stored = stored_vectors(catalog, model)
    matrix = np.array(
        [
            sanitize_vector(stored.get(key, {}).get("embedding"), EMBEDDING_DIMS[model])
            for key in catalog.products
        ]
    )
    train_mask = np.array([split == "train" for split, _ in catalog.products])
    stddevs = matrix[train_mask].std(axis=0)
    return (matrix - matrix[train_mask].mean(axis=0)) / np.where(
        stddevs > 0, stddevs, 1
    ), train_mask


def smape(actual, predicted, epsilon: float = 0.0) -> float:
    denominator = (np.abs(actual) + np.abs(predicted)) / 2
    return float(
        100
        * np.mean(np.abs(actual - predicted) / np.maximum(denominator + epsilon, 1e-9))
    )
