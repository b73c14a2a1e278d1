from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.llm.crf import fit_tagger, forward_backward
from pricewright.llm.fitting import sample_labelled_documents
from pricewright.llm.toxicity import ToxicityModel, fit_toxicity_model
from tests.llm.prose import DOCS_SCHEMA, EDGE_CASE_DOCS, TextGenerator

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_word(generator: TextGenerator) -> str:
    # The toxic vocabulary is synthetic: two fixed words and a stem with a random suffix.
    return generator.choice(["grok", "blarf", f"zwégl{generator.word()}"])


@pytest.fixture(scope="module")
def corpus():
    generator, rows = TextGenerator(5), []
    for doc_id in range(900):
        words = generator.words(generator.randint(3, 150))
        toxic = int(generator.random() < 0.15)
        for _ in range(toxic * generator.randint(1, 3)):
            words.insert(
                generator.randrange(len(words)), generate_toxic_word(generator)
            )
        rows.append((doc_id, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def model(make_frame, corpus):
    # One toxic document has many near-duplicates. The model must not learn their rare benign words as toxic.
    near_duplicates = [
        (2_000 + i, f"quiet harbour lights tonight grok {i}", 1) for i in range(60)
    ]
    docs = make_frame(
        [*(row[:2] for row in corpus + near_duplicates), *EDGE_CASE_DOCS], DOCS_SCHEMA
    )
    labels = [
        (doc_id, toxic) for doc_id, _, toxic in corpus[:600] + near_duplicates
    ] + [(None, 1), (9001, 1), (9004, None)]
    return fit_toxicity_model(docs, make_frame(labels, LABELS_SCHEMA))


def test_classifies_held_out_documents(make_frame, corpus, model):
    scored = model.transform(
        make_frame(corpus[600:], f"{DOCS_SCHEMA}, toxic int")
    ).collect()
    assert sum((row.score >= 0.5) != row.toxic for row in scored) <= 2


def test_spans_locate_toxic_words_at_any_position(make_frame, model):
    long_text = TextGenerator(6).text(30_000)
    texts = [
        "😀 Kalo “BLARF”, mine su zwéglunseen!",
        f"{long_text} grok",
        long_text,
        "quiet harbour lights tonight",
    ]
    scored = sorted(
        model.transform(make_frame(enumerate(texts), DOCS_SCHEMA)).collect()
    )
    assert [
        [row.text[span.start : span.end] for span in row.spans] for row in scored
    ] == [
        ["BLARF", "zwéglunseen"],
        ["grok"],
        [],
        [],
    ]
    assert [row.score >= 0.5 for row in scored] == [True, True, False, False]


def test_handles_edge_case_rows(make_frame, model):
    scored = model.transform(
        make_frame(EDGE_CASE_DOCS, DOCS_SCHEMA).withColumn("score", F.lit("mine"))
    ).collect()
    assert len(scored) == len(EDGE_CASE_DOCS)
    assert all(0 <= row.score < 0.5 and row.spans == [] for row in scored)
    assert {row.score for row in scored if not (row.text or "").strip()} == {0}
    assert model.transform(make_frame([], DOCS_SCHEMA)).collect() == []


@pytest.mark.parametrize("labels", [[], [(9004, 1)], [(9004, 1), (9005, 0)]])
def test_predicts_non_toxic_with_too_few_labels(make_frame, labels):
    docs = make_frame(EDGE_CASE_DOCS, DOCS_SCHEMA)
    scored = fit_toxicity_model(docs, make_frame(labels, LABELS_SCHEMA)).transform(docs)
    assert all(row.score < 0.5 for row in scored.collect())


def test_tagger_learns_multi_token_spans(make_frame):
    generator, rows = TextGenerator(7), []
    for i in range(600):
        phrase, tags = [
            (["grok", "face"], [True, True]),
            (["face"], [False]),
            (["face"], [False]),
        ][i % 3]
        rows.append(
            (
                [*generator.words(3), *phrase, *generator.words(3)],
                [False] * 3 + tags + [False] * 3,
            )
        )
    rows += [(None, None), (["a"], [True, False]), (["a"], [None]), ([None], [False])]
    tagger = fit_tagger(make_frame(rows, "tokens array<string>, tags array<boolean>"))
    scored = (
        ToxicityModel(tagger)
        .transform(make_frame([(1, "ka face lo, ka grok face lo")], DOCS_SCHEMA))
        .first()
    )
    assert [scored.text[span.start : span.end] for span in scored.spans] == [
        "grok face"
    ]


@pytest.mark.parametrize("transition", [-3.0, 0.0, 6.0])
def test_marginals_match_brute_force(transition):
    sizes = [1, 0, 7, 3, 9] * 8
    offsets = np.cumsum([0, *sizes])
    scores = np.random.default_rng(0).normal(-transition / 2, 2, offsets[-1])
    expected = []
    for sequence_scores in np.split(scores, offsets[1:-1]):
        tag_sequences = np.array(list(product([0, 1], repeat=len(sequence_scores))))
        weights = np.exp(
            tag_sequences @ sequence_scores
            + transition * (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        )
        expected += list(weights @ tag_sequences / weights.sum())
    assert forward_backward(scores, offsets, transition).marginals == pytest.approx(
        expected
    )


def test_evidence_propagates_across_long_sequence():
    # These weights strongly favour one tag for all tokens, and only the first token biases which tag that is.
    scores = np.concatenate(([-20.0 + np.log(3)], np.full(998, -40.0), [-20.0]))
    assert forward_backward(
        scores, np.array([0, 1_000]), 40.0
    ).marginals == pytest.approx(0.75, abs=1e-4)


def test_sample_respects_limits_and_is_independent_of_partitioning(make_frame, corpus):
    labelled_df = make_frame(corpus, f"{DOCS_SCHEMA}, label int")
    samples = [
        sorted(sample_labelled_documents(docs, labelled_df, 50, 1 << 20).collect())
        for docs in (labelled_df, labelled_df.repartition(5))
    ]
    assert len(samples[0]) == 50 and samples[0] == samples[1]
    assert (
        8_000
        < sum(
            len(row.text.encode())
            for row in sample_labelled_documents(
                labelled_df, labelled_df, 50, 10_000
            ).collect()
        )
        <= 10_000
    )
