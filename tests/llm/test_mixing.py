from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pricewright.llm.mixing import mix_sources, assign_cyclic_weights, select_mixture
from tests.llm.prose import DOCS_SCHEMA, EDGE_CASE_DOCS, words_of

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def sized(spark):
    """Create 40,000 documents of sizes 1 to 10. Total sizes per source are 165,000, 44,000, 8,250 and 2,750."""
    doc_id = F.col("id")
    source = (
        F.when(doc_id < 30_000, "hot")
        .when(doc_id < 38_000, "mid")
        .when(doc_id < 39_500, "small")
    )
    return spark.range(40_000).select(
        doc_id.alias("doc_id"), source.alias("source"), (doc_id % 10 + 1).alias("size")
    )


@pytest.fixture(scope="module")
def weights(make_frame):
    return make_frame([("hot", 1), ("mid", 2), ("small", 1), (None, 6)], WEIGHTS_SCHEMA)


@pytest.fixture(scope="module")
def mixed(sized, weights):
    return sorted(
        mix_sources(sized, weights, (0.05, 0.5, 1.0, 4.0), size=F.col("size")).collect()
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap(mixed):
    assert {row.source: row.targets for row in mixed} == {
        "hot": pytest.approx([1_100, 77_000 / 3, 187_000 / 3, 495_000]),
        "mid": pytest.approx([2_200, 154_000 / 3, 374_000 / 3, 132_000]),
        "small": pytest.approx([1_100, 24_750, 24_750, 24_750]),
        None: pytest.approx([6_600, 8_250, 8_250, 8_250]),
    }


def test_each_source_is_within_half_a_document_of_its_target(mixed):
    sampled_sizes = Counter()
    for row in mixed:
        for budget_index, (target, copies) in enumerate(
            zip(row.targets, row.copies, strict=True)
        ):
            sampled_sizes[row.source, budget_index, target] += copies * row.size
    assert all(
        abs(total - target) <= 5.5 for (_, _, target), total in sampled_sizes.items()
    )


def test_mixtures_are_nested_and_evenly_sampled(mixed):
    assert all(
        row.copies == sorted(row.copies) and row.copies[-1] == 3 for row in mixed
    )
    copies_by_source = defaultdict(set)
    for row in mixed:
        copies_by_source[row.source].add(row.copies[2])
    assert copies_by_source == {"hot": {0, 1}, "mid": {2, 3}, "small": {3}, None: {3}}


def test_mixing_is_independent_of_partitioning_and_uses_no_python_udfs(
    sized, weights, mixed, no_broadcasts
):
    result = mix_sources(sized.repartition(7), weights, size=F.col("size"))
    assert [row.copies[0] for row in sorted(result.collect())] == [
        row.copies[2] for row in mixed
    ]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert (
        "Python" not in plan and "Arrow" not in plan and "rangepartitioning" not in plan
    )


def test_weights_cycle_in_code_point_order(make_frame):
    sources = ["", "Z", "a", "a10", "a2", "｡", "😀", None]
    docs = make_frame(
        [(1, "", source) for source in sources[::-1] * 2], DOCS_WITH_SOURCE_SCHEMA
    )
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == dict(
        zip(sources, [5, 2, 1] * 3)
    )


def test_handles_edge_case_rows_and_column_name_collisions(make_frame):
    rows = [(*row, None) for row in [*EDGE_CASE_DOCS, (1, "word " * 100_000)]] + [
        (2, "a b", "unweighted"),
        (3, "", "empty"),
    ]
    colliding_cols = {
        name: F.lit("mine")
        for name in ("key", "_key", "_plan", "draw", "weight", "_copy")
    }
    docs = make_frame(rows, DOCS_WITH_SOURCE_SCHEMA).withColumns(
        {**colliding_cols, "size": F.lit("mine"), "copy": F.lit("mine")}
    )
    mixed = mix_sources(
        docs,
        make_frame([(None, 1), ("empty", 1), ("unweighted", None)], WEIGHTS_SCHEMA),
        [9.0],
    )
    assert all(row.size == len(words_of(row.text)) for row in mixed.collect())
    sampled_rows = select_mixture(mixed).collect()
    assert Counter((row.doc_id, row.copy) for row in sampled_rows) == Counter(
        (doc_id, copy)
        for doc_id, _, source in rows
        if source is None
        for copy in range(3)
    )
    assert {row[name] for row in sampled_rows for name in colliding_cols} == {"mine"}


def test_empty_table(make_frame):
    docs = make_frame([], DOCS_WITH_SOURCE_SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1))).collect() == []
