"""Each stage removes the bad records injected for it and leaves clean documents unchanged."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from pricewright.runtime.storage import materialize, get_checkpoint_dir
from tests.llm.prose import EDGE_CASE_DOCS, TextGenerator, words_of
from tests.plans import watching_actions

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = range(200)
TOXIC = range(200, 240)
COPIES = (240, 241)
WITH_PASSAGE = (242, 243)
ONLY_PASSAGE = 244
LEAKS = (245, 246)


def make_document_row(doc_id, text):
    return doc_id, text, "xx", f"source{(doc_id or 0) % 4}", text and len(text)


@pytest.fixture(scope="module")
def planted():
    generator = TextGenerator(13)
    passage = generator.text(51)
    benchmark_words = generator.words(30)
    texts = [f"{generator.text(60)}\n{generator.text(60)}" for _ in CLEAN]
    # "grok" is a synthetic toxic word.
    texts += [f"{generator.text(20)} grok {generator.text(20)}" for _ in TOXIC]
    texts += [texts[0], f"{texts[1]} end"]
    texts += [
        f"{generator.text(70)}\n{passage} {generator.text(70)}" for _ in WITH_PASSAGE
    ] + [passage]
    texts += [
        f"{generator.text(50)} {' '.join(words)}"
        for words in (benchmark_words, generator.edited(benchmark_words, 3))
    ]
    return (
        [make_document_row(*row) for row in enumerate(texts)],
        passage,
        " ".join(benchmark_words),
    )


@pytest.fixture(scope="module")
def folder(make_frame, planted, tmp_path_factory):
    path, (documents, _, benchmark_text) = tmp_path_factory.mktemp("corpus"), planted
    tables = {
        "documents": make_frame(documents, DOCUMENTS_SCHEMA),
        "labels": make_frame(
            [(doc_id, int(doc_id in TOXIC)) for doc_id in range(0, 240, 2)],
            "doc_id long, toxic int",
        ),
        "benchmark": make_frame([(1, benchmark_text)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def lose_executor_state(frame):
    """Simulate the loss of all executors by dropping every cached block and shuffle output."""
    context = frame.sparkSession.sparkContext._jsc
    for rdd_id in context.getPersistentRDDs():
        context.env().blockManager().master().removeRdd(rdd_id, True)
    context.env().mapOutputTracker().removeOutputsOnExecutor(context.env().executorId())


def test_stages_consume_previous_output_and_survive_executor_loss(
    spark, planted, folder, monkeypatch
):
    stage_inputs = []

    def record_input(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append({row.doc_id: tuple(row) for row in docs.collect()})
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_input(stage)) for name, stage in STAGES],
    )
    with watching_actions(lose_executor_state):
        mixed_rows = corpus_pipeline.run(spark, folder).collect()
    dropped_ids = [
        set(before) - set(after)
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    assert dropped_ids == [set(TOXIC), set(COPIES), {ONLY_PASSAGE}, set(LEAKS)]

    documents, passage, _ = planted
    trimmed_rows = [
        make_document_row(doc_id, documents[doc_id][1].replace(f"{passage} ", ""))
        for doc_id in WITH_PASSAGE
    ]
    assert sorted(stage_inputs[-1].values()) == documents[: len(CLEAN)] + trimmed_rows

    words_per_source = Counter()
    for row in mixed_rows:
        assert tuple(row)[:-1] == stage_inputs[-1][row.doc_id]
        words_per_source[row.source] += len(words_of(row.text))
    total_words = sum(len(words_of(row[1])) for row in stage_inputs[-1].values())
    assert [words_per_source[f"source{n}"] for n in range(4)] == pytest.approx(
        [total_words * w / 13 for w in (5, 2, 1, 5)], abs=71
    )


@pytest.fixture
def new_tables(spark):
    """Return a function listing the name prefixes of checkpoint tables written by this test that still exist."""
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    return lambda: sorted(
        path.name.split("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
        if any(path.iterdir())
    )


def drop_first_with_scratch(spark, docs, sf_dir):
    return docs.join(
        materialize(docs.agg(F.min("doc_id").alias("doc_id")), "ids"),
        "doc_id",
        "left_anti",
    )


def test_checkpoint_is_deleted_after_next_is_written(
    spark, planted, folder, new_tables, monkeypatch
):
    checkpoints_by_stage = []

    def stage(*args):
        checkpoints_by_stage.append(new_tables())
        return drop_first_with_scratch(*args)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, stage) for name in ("first", "second", "third")],
    )
    result = corpus_pipeline.run(spark, folder)
    assert [*checkpoints_by_stage, new_tables()] == [
        [],
        ["first"],
        ["second"],
        ["third"],
    ]
    assert sorted(map(tuple, result.collect())) == planted[0][3:]


def test_failed_stage_preserves_input_and_cleans_up_checkpoints(
    spark, planted, folder, new_tables, monkeypatch
):
    def failing_stage(*args):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", drop_first_with_scratch), ("second", failing_stage)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, folder)
    assert new_tables() == []
    assert spark.read.parquet(f"{folder}/documents.parquet").count() == len(planted[0])


@pytest.mark.parametrize("name, stage", STAGES, ids=[name for name, _ in STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, make_frame, folder, name, stage
):
    rows = [
        (*row, None, None, None)
        for row in [*EDGE_CASE_DOCS, (1, TextGenerator(14).text(60_000))]
    ]
    docs = make_frame(rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(["score", "kept", "size", "copy"], F.lit("mine"))
    )
    result = stage(spark, docs, folder)
    assert result.columns == [*DOCUMENT_COLUMNS, *["copy"] * (name == "source_mix")]
    row_counts = Counter(
        tuple(row)[: len(DOCUMENT_COLUMNS)] for row in result.collect()
    )
    assert row_counts == Counter(set(rows) if name == "minhash_near_dedup" else rows)
    assert stage(spark, make_frame([], DOCUMENTS_SCHEMA), folder).collect() == []
