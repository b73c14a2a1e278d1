"""Tests for catalog CSV reads and writes, the cleaning job and snapshots."""

import csv
import gzip
import json
import random
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pricewright.plans.cleaning import audit_cleaning, clean_catalogs
from pricewright.queries import sql_parts as sql
from pricewright.sources.csv_files import (
    read_catalog,
    read_cleaned_catalog,
    read_csv,
    write_csv,
)
from pricewright.sources.stores import read_latest_snapshot, write_snapshot
from pricewright.sources.tables import MissingColumnsError
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.shop import generate_edge_case_text

CLEANED_HEADER = "sample_id,item_name,bullet_points,value,unit,image_link,price\n"


def _read_csv_rows(directory: Path) -> list[dict]:
    rows = []
    for path in directory.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_csv_round_trip_preserves_text_in_spark_and_stdlib_readers(
    spark, make_frame, tmp_path
):
    rng = random.Random(4)
    schema = "sample_id long, text string, bullets array<string>"
    characters = [
        '"',
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "a",
        "é",
        "🌿",
        "\N{BYTE ORDER MARK}",
    ]
    texts = [
        "".join(rng.choices(characters, k=rng.randint(1, 6))) for _ in range(5_000)
    ]
    rows = [(sample_id, text, [text, "", "NA"]) for sample_id, text in enumerate(texts)]
    write_csv(make_frame(rows, schema).repartition(3), str(tmp_path))
    assert_rows(read_csv(spark, str(tmp_path), schema), rows)
    stdlib_rows = [
        (int(row["sample_id"]), row["text"], json.loads(row["bullets"]))
        for row in _read_csv_rows(tmp_path)
    ]
    assert sorted(stdlib_rows) == rows


def test_read_csv_preserves_text_across_dialects(spark, tmp_path):
    rng = random.Random(11)
    texts = ["." + generate_edge_case_text(rng) for _ in range(400)] + [
        'a "long"\n\n' * 500,
        "one line " * 500,
    ]
    rows = list(
        enumerate(rng.sample(texts, len(texts)) + ["a\r\nb", "a\nb", "ends\r"] * 4)
    )
    dialects = product(["\n", "\r\n"], [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    for part, (ending, quoting) in enumerate(dialects):
        opener, name = (
            (gzip.open, "packed.csv.gz") if part == 2 else (open, f"part {part}.csv")
        )
        with opener(tmp_path / name, "wt", newline="", encoding="utf-8-sig") as file:
            writer = csv.writer(file, lineterminator=ending, quoting=quoting)
            writer.writerows([("sample_id", "text"), (), *rows[part::4], ()])
    assert_rows(read_csv(spark, str(tmp_path), "sample_id long, text string"), rows)


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_embedded_newlines_and_unescaped_quotes_match_stdlib_reader(
    spark, tmp_path, ending
):
    lines = [
        "sample_id,catalog_content,image_link",
        '1,"a\r\nb",x',
        '2,12" pizza,14" pie',
        '3,c,"d\r\n"',
        "",
    ]
    (tmp_path / "a.csv").write_bytes(ending.join(lines).encode())
    stdlib_rows = [
        (int(sample_id), *texts)
        for sample_id, *texts in map(dict.values, _read_csv_rows(tmp_path))
    ]
    assert stdlib_rows[:2] == [(1, "a\r\nb", "x"), (2, '12" pizza', '14" pie')]
    assert_rows(read_catalog(spark, str(tmp_path / "a.csv"), "test"), stdlib_rows)


def test_read_catalog_rejects_files_spark_would_ignore(spark, tmp_path):
    for name in ("a.csv", "_b.csv"):
        (tmp_path / name).write_text("sample_id,catalog_content,image_link\n1,a,b\n")
    with pytest.raises(ValueError, match="_b.csv"):
        read_catalog(spark, str(tmp_path), "test")


def test_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'price,shelf,image_link,catalog_content,sample_id\nN/A,3,NULL,"a\n""b""",7\n'
    )
    assert_rows(
        read_catalog(spark, str(tmp_path / "a.csv"), "train"),
        [(7, 'a\n"b"', None, None)],
    )


def test_missing_columns_error_lists_missing_and_found_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("sample_id,catalog_content,picture\n1,a,b\n")
    with pytest.raises(MissingColumnsError, match=r"\['image_link'\].*'picture'"):
        read_catalog(spark, str(tmp_path), "test")


def test_missing_cleaned_catalog_raises_actionable_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Run the cleaning job first"):
        read_cleaned_catalog(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize(
    "record, complaint",
    [
        ('1,a,"[""cut off",1,can,,2', "MALFORMED_RECORD"),
        ("1,a,['single'],1,can,,2", "MALFORMED_RECORD"),
        ("1,a,[],1,can,,2,surplus", "MALFORMED_RECORD"),
        ("SKU-1,a,[],1,can,,2", "not a 64-bit integer: SKU-1"),
    ],
)
def test_read_cleaned_catalog_raises_on_malformed_records(
    spark, tmp_path, record, complaint
):
    # The malformed records are synthetic.
    (tmp_path / "a.csv").write_text(CLEANED_HEADER + record)
    with pytest.raises(Exception, match=complaint):
        read_cleaned_catalog(spark, str(tmp_path)).collect()


def test_cleaning_job_reads_csv_writes_reports_and_is_idempotent(spark, tmp_path):
    listing_template = '"Item Name: Tea\nBullet Point 1: ""dry""\nValue: {}\nUnit: {}"'
    quantities = {1: (2, "OZ"), 2: (600, "oz"), 3: (1, "None")}
    train_lines = [
        f"{sample_id},{listing_template.format(*quantity)},a,5"
        for sample_id, quantity in quantities.items()
    ]
    (tmp_path / "train.csv").write_text(
        "\n".join(["sample_id,catalog_content,image_link,price", *train_lines])
    )
    (tmp_path / "test.csv").write_text(
        "sample_id,catalog_content,image_link\n9,no labels,\n"
    )
    for _ in range(2):
        cleaned_df = clean_catalogs(
            spark, *(str(tmp_path / name) for name in ("train.csv", "test.csv", "out"))
        )
        assert_rows(cleaned_df, [(1, "Tea", ['"dry"'], 2.0, "ounce", "a", 5.0)])
    assert_rows(
        read_cleaned_catalog(spark, str(tmp_path / "out/test_cleaned")),
        [(9, None, [], *[None] * 4)],
    )
    assert _read_csv_rows(tmp_path / "out/unit_counts") == [
        {"unit": "ounce", "n_rows": "1", "place": "1"}
    ]
    assert len(_read_csv_rows(tmp_path / "out/frequencies")) == 20


def test_audit_writes_exactly_the_raw_rows_removed_by_cleaning(spark, data, tmp_path):
    audit_cleaning(
        data.table("catalog_train"), data.table("unit_aliases"), str(tmp_path)
    )
    removed_sql = (
        f"SELECT * FROM catalog_train ANTI JOIN {sql.CLEANED} USING (sample_id)"
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "removed_rows")).drop("outcome"),
        removed_sql,
        data.path,
    )


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_latest_snapshot(spark, str(tmp_path))
    write_snapshot(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="executor lost"):
        write_snapshot(
            spark.range(9).filter(
                F.assert_true(F.col("id") < 8, "executor lost").isNull()
            ),
            str(tmp_path),
        )
    assert sorted(collect_rows(read_latest_snapshot(spark, str(tmp_path)))) == [
        (0,),
        (1,),
    ]
    write_snapshot(spark.range(1), str(tmp_path))
    assert collect_rows(read_latest_snapshot(spark, str(tmp_path))) == [(0,)]
