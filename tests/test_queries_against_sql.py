"""Tests that every query with reference SQL returns the same columns and rows as DuckDB and uses scalable plans."""

from collections.abc import Iterator
from concurrent.futures import Future
from importlib import import_module
from pkgutil import iter_modules

import pytest
from pyspark.sql import SparkSession

from pricewright import queries
from tests.compare import assert_matches_sql
from tests.plans import assert_scalable, watching_actions
from tests.shop import write_tables

_QUERY_MODULES = [
    import_module(f"{queries.__name__}.{module.name}")
    for module in iter_modules(queries.__path__)
]
QUERIES_WITH_SQL = {
    name.removesuffix("_SQL").lower(): (
        getattr(module, name.removesuffix("_SQL").lower()),
        reference_sql,
    )
    for module in _QUERY_MODULES
    for name, reference_sql in vars(module).items()
    if name.endswith("_SQL") and hasattr(module, name.removesuffix("_SQL").lower())
}

_SUMMARY_QUERIES = [
    "binned_frequency",
    "histogram",
    "kernel_density",
    "log_price_profile",
]
_FITTED_FEATURE_QUERIES = [
    "impute_scale_value",
    "one_hot_unit",
    "tabular_text_features",
    "sparse_features",
]
CASES = [
    *(
        (tables, name)
        for tables in ("odd rows", "samples with shuffled joins", "no rows")
        for name in QUERIES_WITH_SQL
    ),
    *(("a single value", name) for name in _SUMMARY_QUERIES + _FITTED_FEATURE_QUERIES),
    *(("nothing to fit on", name) for name in _FITTED_FEATURE_QUERIES),
]


def check(name: str, spark: SparkSession, data_dir: str) -> None:
    query, reference_sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, data_dir), reference_sql, data_dir)


@pytest.fixture(scope="module")
def checks(
    request, spark, pool, shop_dir, sample_dir, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    def write_catalogs(rows: list[dict]) -> str:
        return write_tables(
            tmp_path_factory.mktemp("tables"),
            {"catalog_train": rows, "catalog_test": rows},
        )

    # Disable automatic broadcasts in this session so joins shuffle, as they do for large tables on a cluster.
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    listing = {"catalog_content": "Item Name: Tea\nValue: 0\nUnit: can", "price": 0.1}
    inputs = {
        "odd rows": (spark, shop_dir),
        "samples with shuffled joins": (no_broadcast_spark, sample_dir),
        "no rows": (spark, write_catalogs([])),
        "a single value": (
            spark,
            write_catalogs(
                [listing | {"sample_id": sample_id} for sample_id in range(3)]
            ),
        ),
        "nothing to fit on": (
            spark,
            write_catalogs([{"sample_id": 1, "catalog_content": "?"}]),
        ),
    }
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["tables"], params["name"]) for params in selected_params]
    with watching_actions(assert_scalable):
        yield {
            (tables, name): pool.submit(check, name, *inputs[tables])
            for tables, name in cases
        }


@pytest.mark.parametrize("tables, name", CASES)
def test_query_matches_reference_sql(checks, tables, name):
    checks[tables, name].result()
