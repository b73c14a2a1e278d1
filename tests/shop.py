"""Generate a small product catalog with all input tables. All listings, URLs and corrupt files are synthetic.

Prices depend on the product category, which is encoded in both the text and the embeddings, so models have a signal to learn.
The data also includes edge cases: nulls, duplicates, hot keys, 64-bit IDs and text built from hard-to-parse fragments.
"""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright.sources.tables import SCHEMAS, EMBEDDING_DIMS
from tests.files import npy_bytes, random_png

BASE_PRICES = {"salt": 2.0, "tea": 9.0, "coffee": 35.0, "saffron": 140.0}
PLACEHOLDER_IMAGE_URL = "https://shop.example/none.png"

# A few boosting rounds are enough to fit the synthetic prices.
TRAINING_ROUNDS = 3

_BRANDS = ["Hill Farm"] * 3 + [
    "hill farm",
    "Café Süd",
    "Solo",
    "Blue\N{NO-BREAK SPACE}Bay",
    "抹茶 屋",
    "Oak Mill",
]
_WORDS = 'fresh whole leaf dry rich the and with naïve b12 ready-to-eat 1.5 x ÉCLAIR "real" a\\b 🌿'.split()
_UNITS = [
    "Ounce",
    "oz",
    "Ounce",
    "Fl. Oz",
    "Count",
    "N/A",
    "Kg",
    "Sachet",
    "unità",
    "missing",
    "🌿",
    "ｇ",
]
_TEXT_FRAGMENTS = [
    *["\n"] * 12,
    *[" "] * 8,
    "\r\n",
    "\r",
    "\t",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{LINE SEPARATOR}",
    "\x85",
    ",",
    ":",
    '"',
    "\\",
    ".",
    "-",
    "_",
    "Item Name:",
    "\nItem Name: ",
    "item name:",
    "\nBullet Point 2:",
    "\nBullet Point",
    "\nValue:",
    "\nValue: ",
    "value:",
    "\nUnit:",
    "\nUnit: ",
    "UNIT:",
    "None",
    "N/A",
    "nan",
    "inf",
    "-Infinity",
    "0",
    "7",
    "12",
    "007",
    "1e3",
    "1_0",
    "1,000",
    "1d",
    "99999999999999999999",
    "(Pack of ",
    "pack of ",
    ")",
    "-pack",
    " packs",
    "Case of ",
    "set of ",
    " count",
    "CT",
    " x ",
    "includes ",
    " boxes",
    " cans",
    " Bottles",
    " per case",
    "PK- ",
    "oz",
    " Pounds",
    "Fl Oz",
    "e\N{COMBINING ACUTE ACCENT}",
    "½",
    "ЧАЙ",
    "the",
    "tea",
    "<b>",
]
_EDGE_CASE_PRICES = [
    None,
    math.nan,
    math.inf,
    0.0,
    -0.5,
    -1.0,
    -4.99,
    437.578,
    437.58,
    1299.0,
]
_EDGE_CASE_IDS = [0, -7, 2**63 - 1, -(2**63), 2**53 + 1]
_START_TIME = datetime(2024, 3, 1, tzinfo=UTC)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))),
        path,
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def generate_edge_case_text(rng: random.Random) -> str:
    return "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(30)))


class SyntheticCatalog:
    """Synthetic input rows (``tables``) and the decoded contents of valid images (``pixels``) and vector files (``file_values``)."""

    def __init__(self, n_labelled: int = 500, n_unlabelled: int = 120, seed: int = 1):
        self._chance = random.Random(seed)
        self._numbers = np.random.default_rng(seed)
        self.pixels = {}
        self.file_values = {}
        self._goods = {}
        self.products = {
            (split, sample_id): self._listing(split, sample_id)
            for split, size in (("train", n_labelled), ("test", n_unlabelled))
            for sample_id in _EDGE_CASE_IDS
            + self._chance.sample(range(1, 3 * n_labelled), size - len(_EDGE_CASE_IDS))
        }
        aliases = {
            "Ounce": "ounce",
            "oz": "ounce",
            "Fl. Oz": "fluid_ounce",
            "Count": "count",
            "N/A": "other",
        }
        self.tables = {
            "catalog_train": self._with_copies(
                [row for (split, _), row in self.products.items() if split == "train"]
            ),
            "catalog_test": self._with_copies(
                [row for (split, _), row in self.products.items() if split == "test"]
            ),
            "catalog_deliveries": [self._delivery(i) for i in range(80)],
            **self._picture_tables(),
            **{
                f"{model}_vectors": self._vector_store(dim)
                for model, dim in EMBEDDING_DIMS.items()
            },
            "vector_files": self._vector_files(),
            "holdout_predictions": self._with_copies(self._predictions()),
            "unit_aliases": [
                {"spelling": alias, "unit": unit} for alias, unit in aliases.items()
            ],
            "stop_words": [{"word": word} for word in ("the", "and", "with", "it's")],
            "token_vectors": [
                {"token": token, "embedding": self._damaged(self._eighths(1024)) or []}
                for token in [*BASE_PRICES, *_WORDS, "Item", "Value:"]
            ],
        }

    def usual_price(self, split: str, sample_id: int) -> float:
        return BASE_PRICES[self._goods.get((split, sample_id), "tea")]

    def _rarely(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _moment(self) -> datetime:
        return _START_TIME + timedelta(minutes=97 * self._chance.randrange(40))

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._chance.sample(rows, 10) + [rows[20]] * (len(rows) // 2)
        return self._chance.sample(rows, len(rows))

    def _listing(self, split: str, sample_id: int) -> dict:
        choice = self._chance.choice
        category = self._goods.setdefault((split, sample_id), choice(list(BASE_PRICES)))
        size = choice(["", "12 oz", "1.5 Pounds", "8 Fl Oz"])
        pack = choice(["", "", "(Pack of 6)", "0 ct", "PK- 4"])
        lines = [f"Item Name: {choice(_BRANDS)} {category} , {size} {pack}"]
        for i in range(choice([0, 3])):
            lines.append(
                f"Bullet Point {i}: {' '.join(self._chance.choices(_WORDS, k=choice([0, 6])))}"
            )
        lines += [
            f"Value: {choice([0, 561.4, 561.41, *range(1, 60)])}",
            f"Unit: {choice(_UNITS + [split])}",
        ]
        text = choice(["\n", "\n", "\r\n"]).join(lines)
        if self._rarely(0.3):
            text = choice(
                [
                    None,
                    "",
                    " \N{NO-BREAK SPACE}\n",
                    "NULL",
                    *(generate_edge_case_text(self._chance) for _ in range(20)),
                ]
            )
        price = round(BASE_PRICES[category] * self._chance.lognormvariate(0, 0.15), 1)
        row = {
            "sample_id": sample_id,
            "catalog_content": text,
            "image_link": self._link(),
        }
        return row | {
            "price": (
                (choice(_EDGE_CASE_PRICES) if self._rarely(0.06) else price)
                if split == "train"
                else None
            )
        }

    def _link(self) -> str | None:
        name = f"p{self._chance.randrange(150)}.png"
        host = f"https://img{self._chance.randrange(3)}.example"
        edge_case_urls = [
            None,
            "",
            "/",
            "NA",
            name,
            f"ftp://depot.example/{name}",
            f"HTTPS://a.example/{name}",
            f" {host}/{name}",
        ]
        edge_case_urls += [f"{host}/{name}/", f"{host}/{name}?w=1", "http"]
        shared_basename_url = f"{host}/{self._chance.randrange(20)}/main.png"
        candidates = [
            PLACEHOLDER_IMAGE_URL,
            f"{host}/{name}",
            shared_basename_url,
            self._chance.choice(edge_case_urls),
        ]
        return self._chance.choices(candidates, [7, 8, 2, 4])[0]

    def _picture(self) -> bytes:
        content, pixels = random_png(self._numbers)
        self.pixels[content] = pixels
        corrupted = content[:45] + b"?" + content[45:]
        invalid_images = [
            b"",
            b"<html>gone</html>",
            content[:-1],
            content[: len(content) // 2],
            corrupted,
        ]
        return self._chance.choice(invalid_images) if self._rarely(0.15) else content

    def _picture_tables(self) -> dict[str, list[dict]]:
        choice = self._chance.choice
        urls = sorted(
            {row["image_link"] for row in self.products.values()}
            - {None, PLACEHOLDER_IMAGE_URL}
        )
        responses = [
            {
                "url": PLACEHOLDER_IMAGE_URL,
                "status_code": 200,
                "delay_ms": 5,
                "body": self._picture(),
            }
        ]
        for url in self._chance.sample(urls, len(urls) * 9 // 10):
            status_code = choice([200, 200, 200, 404, 503, None])
            delay_ms = choice([20, 20, 10_000, 10_001, None])
            body = choice([None, b"", *[self._picture()] * 8])
            responses.append(
                {
                    "url": url,
                    "status_code": status_code,
                    "delay_ms": delay_ms,
                    "body": body,
                }
            )
        file_keys = [
            (split, f"p{n}.png")
            for split in ("train", "test", "spare")
            for n in range(160)
            if self._rarely(0.5)
        ]
        files = [
            {
                "file_name": name,
                "split": split,
                "content": self._picture(),
                "modified_at": self._moment(),
            }
            for split, name in [("train", "none.png"), ("test", ""), *file_keys]
        ]
        return {"image_responses": responses, "image_files": files}

    def _eighths(self, size: int) -> np.ndarray:
        return self._numbers.integers(-8, 9, size) / 8

    def _damaged(self, vector: np.ndarray) -> list | None:
        values = vector.tolist()
        non_finite_vectors = [
            [values[0], bad_value, *values[2:]]
            for bad_value in (None, math.nan, math.inf, -math.inf)
        ]
        invalid_vectors = [None, [], values[:100], [*values, 1.0], *non_finite_vectors]
        return self._chance.choice(invalid_vectors) if self._rarely(0.12) else values

    def _vector_store(self, dim: int) -> list[dict]:
        centroids = {category: self._eighths(dim) for category in BASE_PRICES}
        zero_first_dim_mask = np.arange(dim) > 0
        keys = [key for key in self.products if self._rarely(0.8)] + [
            ("train", 10**6),
            ("spare", 0),
            ("", 0),
        ]
        vectors = [
            (centroids[self._goods.get(key, "tea")] + self._eighths(dim))
            * zero_first_dim_mask
            for key in keys
        ]
        return [
            {
                "split": split,
                "sample_id": sample_id,
                "embedding": self._damaged(vector),
                "modified_at": self._moment(),
            }
            for (split, sample_id), vector in zip(keys, vectors)
        ]

    def _vector_files(self) -> list[dict]:
        choice = self._chance.choice
        valid_content = npy_bytes(np.ones((1, 384), "<f4"))
        invalid_paths = [
            "train/text/7.npy.tmp",
            "train/text/07.npy",
            "train/text/+7.npy",
            "train/text/-0.npy",
            "text/7.npy",
        ]
        invalid_paths += [
            "spare/text/7.npy",
            "test/audio/7.npy",
            f"test/image/{2**63}.npy",
        ]
        invalid_paths += ["a/test/image/7.npy", "test/image/7.npy\n"]
        contents = dict.fromkeys(invalid_paths, valid_content)
        keys = list(self.products)
        for split, sample_id in dict.fromkeys(
            [*keys[: len(_EDGE_CASE_IDS)], *self._chance.sample(keys, 150)]
        ):
            model, dim = choice(list(EMBEDDING_DIMS.items()))
            shape = choice(
                [(1, dim), (1, dim), (dim,), (8, dim // 8), (3, 5), (2, dim), (0,), ()]
            )
            values = self._eighths(math.prod(shape))
            values[1:2] = choice([0.5, math.nan, math.inf])
            content = npy_bytes(
                values.reshape(shape).astype(
                    choice(["<f4", "<f2", ">f4", ">f8"]), order=choice("CF")
                )
            )
            if self._rarely(0.2):
                content, values = (
                    choice(
                        [
                            b"",
                            content[:-1],
                            bytes(len(content)),
                            npy_bytes(np.arange(4)),
                        ]
                    ),
                    None,
                )
            (
                contents[f"{split}/{model}/{sample_id}.npy"],
                self.file_values[split, model, sample_id],
            ) = (content, values)
        return [
            {"file_path": path, "content": content, "modified_at": _START_TIME}
            for path, content in contents.items()
        ]

    def _delivery(self, file_index: int) -> dict:
        choice = self._chance.choice
        columns = ["sample_id", "catalog_content", "image_link", "price"]
        header = choice(
            [columns] * 5
            + [
                columns[:3],
                columns[::-1],
                ["note, quoted", *columns, "price"],
                columns[1:],
            ]
        )
        split = "train" if "price" in header else "test"
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=choice(["\n", "\r\n"]),
            quoting=choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        writer.writerow(
            [name.upper() for name in header] if self._rarely(0.05) else header
        )
        for _ in range(choice([0, 1, 4, 12])):
            sample_id = choice(_EDGE_CASE_IDS + list(range(1, 120)))
            base_row = self.products.get((split, sample_id)) or self._listing(
                split, sample_id
            )
            row = base_row | {
                name: self._listing(split, sample_id)[name]
                for name in columns
                if self._rarely(0.4)
            }
            if self._rarely(0.2):
                row |= choice(
                    [
                        {"sample_id": "SKU-1"},
                        {"sample_id": ""},
                        {"sample_id": 2**63},
                        {"price": "12,50"},
                    ]
                )
            fields = [row.get(name, "extra") for name in header]
            writer.writerow(
                choice([fields[:-1], [*fields, "more"], []])
                if self._rarely(0.12)
                else fields
            )
        content = (
            choice(["", "", "", "\N{BYTE ORDER MARK}", "\n\r\n"]) + buffer.getvalue()
        )
        if self._rarely(0.25):
            content = content[: self._chance.randrange(len(content))]
        file_name = f"{choice('aZé')}{file_index}.csv"
        return {
            "file_name": file_name,
            "delivered_at": self._moment(),
            "content": content if file_index else "",
        }

    def _predictions(self) -> list[dict]:
        choice, rows = self._chance.choice, []
        labelled_rows = [
            row for (split, _), row in self.products.items() if split == "train"
        ]
        for run_name, n_rounds, drift in (
            ("steady", 60, 0.0),
            ("overfit", 170, 0.02),
            ("plain", 0, 0.0),
        ):
            for product in [
                *self._chance.sample(labelled_rows, 70),
                {"sample_id": 10**6, "price": 5.0},
            ]:
                residual = (
                    math.log1p(self.usual_price("train", product["sample_id"])) - 3
                )
                tree_outputs = [3.0] + [
                    0.1 * residual * 0.9**n + drift for n in range(n_rounds - 1)
                ]
                invalid_outputs = [
                    None,
                    [],
                    tree_outputs[:9],
                    [*tree_outputs[:5], None, math.nan, math.inf, *tree_outputs[8:]],
                ]
                rows.append(
                    {
                        "sample_id": product["sample_id"],
                        "run_name": run_name,
                        "price": product["price"],
                        "log_prediction": (
                            choice([None, math.nan, 0.0, -0.3, 900.0])
                            if self._rarely(0.2)
                            else sum(tree_outputs)
                        ),
                        "tree_outputs": (
                            (
                                choice(invalid_outputs)
                                if self._rarely(0.2)
                                else tree_outputs
                            )
                            if n_rounds
                            else None
                        ),
                        "scored_at": self._moment(),
                    }
                )
        return rows
