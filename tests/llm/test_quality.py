import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.llm.quality import fit_quality_model
from tests.llm.prose import DOCS_SCHEMA, EDGE_CASE_DOCS, TextGenerator

RATINGS_SCHEMA = "doc_id long, grade double"


@pytest.fixture(scope="module")
def corpus():
    """Generate documents graded 1 to 5, where lower grades have a higher fraction of noise words."""
    generator, rows = TextGenerator(8), []
    for doc_id in range(1_000):
        grade = generator.randint(1, 5)
        words = [
            f"{word.upper()}!!" if generator.random() < (5 - grade) / 5 else word
            for word in generator.words(200)
        ]
        rows.append((doc_id, " ".join(words), float(grade)))
    return rows


@pytest.fixture(scope="module")
def model(make_frame, corpus):
    ratings = [(doc_id, grade) for doc_id, _, grade in corpus[:700]] + [
        (None, 9),
        (9004, None),
        (9005, float("nan")),
    ]
    return fit_quality_model(
        make_frame([*(row[:2] for row in corpus), *EDGE_CASE_DOCS], DOCS_SCHEMA),
        make_frame(ratings, RATINGS_SCHEMA),
    )


def test_thresholds_are_ordered(model):
    assert model.grades.tolist() == [1, 2, 3, 4, 5]
    assert (np.diff(model.thresholds) > 0).all()


def test_predicts_held_out_grades_and_tail_probabilities(make_frame, corpus, model):
    held_out = make_frame(corpus[700:], f"{DOCS_SCHEMA}, grade double")
    rows_by_min_grade = [
        sorted(model.transform(held_out, min_grade).collect())
        for min_grade in (1, 2, 3, 4, 5, 6)
    ]
    grades, predictions = np.array(
        [(row.grade, row.expected_grade) for row in rows_by_min_grade[0]]
    ).T
    tail_probs = np.array(
        [[row.tail_probability for row in rows] for rows in rows_by_min_grade]
    )
    assert np.abs(predictions - grades).mean() < 0.25
    assert ((tail_probs[3] >= 0.5) == (grades >= 4)).mean() > 0.95
    assert (
        tail_probs[0] == pytest.approx(1)
        and not tail_probs[5].any()
        and (np.diff(tail_probs, axis=0) <= 1e-12).all()
    )
    assert tail_probs.sum(axis=0) == pytest.approx(predictions)


def test_handles_edge_case_rows(make_frame, model):
    docs = make_frame(
        [*EDGE_CASE_DOCS, (1, TextGenerator(9).text(50_000))], DOCS_SCHEMA
    ).withColumn("expected_grade", F.lit("mine"))
    graded = model.transform(docs, 3).collect()
    assert len(graded) == len(EDGE_CASE_DOCS) + 1
    assert all(1 <= row.expected_grade <= 5 + 1e-9 for row in graded)
    assert {
        (row.expected_grade, row.tail_probability)
        for row in graded
        if not (row.text or "").strip()
    } == {(1, 0)}
    assert model.transform(make_frame([], DOCS_SCHEMA), 3).collect() == []


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [([], (None, None)), ([(9004, 2), (9005, 2), (9002, 2)], (2, 1))],
)
def test_handles_fewer_than_two_distinct_grades(make_frame, ratings, expected):
    docs = make_frame(EDGE_CASE_DOCS, DOCS_SCHEMA)
    graded = fit_quality_model(docs, make_frame(ratings, RATINGS_SCHEMA)).transform(
        docs, 2
    )
    assert {(row.expected_grade, row.tail_probability) for row in graded.collect()} == {
        expected
    }
