"""Tests for checkpoint storage, skew-safe joins and physical plans."""

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pricewright.operators.cleaning import clean_listings
from pricewright.queries import evaluation, pictures, tabular_features
from pricewright.runtime.joins import (
    anti_join,
    lookup_join,
    prefilter_by_keys,
    anti_join_wide,
)
from pricewright.runtime.layout import (
    collect_bounded,
    deduplicate_by_key,
    repartition_if_small,
)
from pricewright.runtime.storage import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_steps,
    get_checkpoint_dir,
    temporary_table,
)
from pricewright.sources.csv_files import write_csv
from tests.compare import assert_rows
from tests.plans import (
    get_physical_plan,
    recorded_plans,
    shuffled_columns,
    count_shuffles,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(5), "numbers").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_temporary_table_deletes_only_its_own_directory(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    initial_paths = set(checkpoint_dir.iterdir())
    with temporary_table(spark.range(5), "numbers") as df:
        assert (
            df.count() == 5 and len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
        )
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_materialize_steps_deletes_intermediate_tables(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    initial_paths = set(checkpoint_dir.iterdir())
    result_df = materialize_steps(
        spark, "result", lambda: materialize(spark.range(5), "step").where("id > 2")
    )
    assert_rows(result_df, [(3,), (4,)])
    assert [
        path.name.partition("-")[0]
        for path in set(checkpoint_dir.iterdir()) - initial_paths
    ] == ["result"]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_checkpoint_dir_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    configured_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=configured_dirs.append,
    )
    checkpoint_dir = get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    assert (
        configured_dirs == [checkpoint_dir] and Path(checkpoint_dir).parent == tmp_path
    )


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path: Path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("n_partitions", [1, 30])
def test_lookup_join_distributes_hot_and_null_keys_without_dropping_rows(
    spark, no_broadcasts, n_partitions
):
    key_group = F.col("id") % 3
    skewed_df = spark.range(0, 9_000, 1, n_partitions).withColumn(
        "key", F.when(key_group == 0, 0).when(key_group == 1, F.col("id"))
    )
    lookup_df = spark.range(0, 5_000).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("found")
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = (
            lookup_join(skewed_df, lookup_df, ["key"], rows_per_task=100)
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sorted(joined.id) == list(range(9_000))
    assert joined.found.equals((joined.key + 1).where(joined.key < 5_000))
    for hot_key_rows in (joined[joined.key == 0], joined[joined.key.isna()]):
        assert hot_key_rows.task.value_counts().max() <= len(hot_key_rows) / 3


def test_joins_broadcast_only_when_size_check_passes(spark):
    small_df = spark.range(10)
    large_df = spark.range(5_000_000).withColumn("found", F.col("id"))
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(large_df, small_df, ["id"])
    )
    assert "Broadcast" not in get_physical_plan(lookup_join(small_df, large_df, ["id"]))
    assert "LeftSemi" in get_physical_plan(
        prefilter_by_keys(large_df, small_df, ["id"])
    )
    assert prefilter_by_keys(large_df, large_df, ["id"]) is large_df
    assert_rows(anti_join(spark.range(-2, 3), large_df, ["id"]), [(-2,), (-1,)])


def test_anti_join_wide_filters_before_shuffle_when_few_rows_are_new(spark):
    processed_df = spark.range(3, 3_000_000).withColumn("model", F.lit("text"))
    with_duplicates_df = spark.range(3_000_000).union(spark.range(10))
    texts_df = with_duplicates_df.withColumn(
        "text", F.col("id").cast("string")
    ).dropDuplicates(["id"])
    new_df = anti_join_wide(
        texts_df.withColumn("model", F.lit("text")), processed_df, ["id", "model"]
    )
    plan = get_physical_plan(new_df)
    assert count_shuffles(new_df) == 1 and plan.index(
        "Exchange hashpartitioning"
    ) < plan.index("BroadcastHashJoin")
    assert_rows(new_df.select("id", "text"), [(0, "0"), (1, "1"), (2, "2")])


def test_only_small_inputs_are_repartitioned(spark):
    assert count_shuffles(repartition_if_small(spark.range(100_000))) == (
        spark.sparkContext.defaultParallelism > 1
    )
    assert count_shuffles(repartition_if_small(spark.range(10**12))) == 0


def test_deduplication_partially_aggregates_large_input_before_shuffle(spark):
    df = spark.range(10**12).select((F.col("id") % 7).alias("key"), "id")
    plan = get_physical_plan(deduplicate_by_key(df, ["key"]))
    assert plan.index("Exchange") < plan.index("partial_first")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "words")) == 3
    with pytest.raises(ValueError, match="more than 3 words"):
        collect_bounded(spark.range(4), 3, "words")


def test_cleaning_parses_once_in_jvm_without_shuffle(data):
    units_df = clean_listings(
        data.table("catalog_train"), data.table("unit_aliases")
    ).select("unit")
    plan = get_physical_plan(units_df)
    assert count_shuffles(units_df) == 0
    assert plan.count("Value:(") == 1
    assert not any(
        fragment in plan for fragment in ("Python", "Bullet Point", "image_link")
    )


@pytest.mark.parametrize(
    "query", [tabular_features.one_hot_unit, tabular_features.impute_scale_value]
)
def test_single_field_queries_parse_and_filter_before_shuffle(spark, shop_dir, query):
    with recorded_plans() as recorded_dfs:
        query(spark, shop_dir).collect()
    assert "catalog_content" not in set().union(*map(shuffled_columns, recorded_dfs))
    assert any("sample_id" in shuffled_columns(df) for df in recorded_dfs)
    scans = [
        line
        for df in recorded_dfs
        for line in get_physical_plan(df).splitlines()
        if "price:double" in line
    ]
    assert scans and all("GreaterThanOrEqual(price,0.0)" in line for line in scans)


def test_pending_downloads_prunes_text_and_image_content_columns(spark, shop_dir):
    assert "content" not in get_physical_plan(
        pictures.pending_downloads(spark, shop_dir)
    )


def test_worst_predictions_applies_limit_before_shuffle(spark, shop_dir):
    assert "20, Partial" in get_physical_plan(
        evaluation.worst_predictions(spark, shop_dir)
    )
