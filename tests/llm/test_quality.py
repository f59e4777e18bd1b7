import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_words
from tests.samples import make_df, listed, collect_sorted
from tillworks.llm.examples import sample_labelled_documents
from tillworks.llm.quality import fit_quality_model, score_quality

GRADES = (1, 2, 3, 5)


def make_ratings_df(rows):
    return make_df(rows, "doc_id bigint, grade int")


@pytest.fixture(scope="module")
def rated():
    """Return synthetic documents, ratings and a fitted model. Higher grades have less noise."""
    rng = random.Random(1)

    def generate_text(grade_idx):
        noise_rate = 0.6 - 0.2 * grade_idx
        return " ".join(
            "$$$" if rng.random() < noise_rate else w for w in random_words(rng, 200)
        )

    docs = documents([(n, generate_text(n % 4)) for n in range(500)] + EDGE_CASE_ROWS)
    edge_case_ratings = [(None, 5), (-6, None), (-9, 1), (0, 1), (9999, 2)]
    ratings = make_ratings_df(
        [(n, GRADES[n % 4]) for n in range(400)] + edge_case_ratings
    )
    return docs, ratings, fit_quality_model(docs, ratings)


def test_predicts_grades_for_held_out_documents(rated):
    docs, _, model = rated
    rows = score_quality(docs.filter("doc_id >= 400"), model, min_grade=3).collect()
    assert (
        model.grades.tolist() == list(GRADES) and (np.diff(model.thresholds) > 0).all()
    )
    assert (
        np.mean([np.argmax(row.grade_probabilities) == row.doc_id % 4 for row in rows])
        > 0.9
    )
    assert np.mean([row.keep == (row.doc_id % 4 >= 2) for row in rows]) > 0.95
    for row in rows:
        assert sum(row.grade_probabilities) == pytest.approx(1)
        assert row.tail_probability == pytest.approx(sum(row.grade_probabilities[2:]))
        assert row.expected_grade == pytest.approx(
            np.dot(row.grade_probabilities, GRADES)
        )


def test_probabilities_match_grade_frequencies_for_identical_texts():
    grades = {
        "plain": [0] * 60 + [1] * 30 + [2] * 10,
        "Fancy!": [0] * 10 + [1] * 30 + [2] * 60,
    }
    rows = list(enumerate((text, grade) for text in grades for grade in grades[text]))
    docs = documents((n, text) for n, (text, _) in rows)
    model = fit_quality_model(
        docs, make_ratings_df((n, grade) for n, (_, grade) in rows)
    )
    [(probabilities,)] = listed(
        score_quality(docs.limit(1), model, min_grade=1), "grade_probabilities"
    )
    assert probabilities == pytest.approx([0.6, 0.3, 0.1], abs=0.005)


def test_edge_case_rows_are_scored_and_blank_texts_get_lowest_grade(rated):
    scores = score_quality(documents(EDGE_CASE_ROWS), rated[2], min_grade=2)
    assert scores.filter(col("expected_grade").between(1, 5)).count() == len(
        EDGE_CASE_ROWS
    )
    assert (
        listed(scores.filter("doc_id < -6"), "expected_grade", "keep")
        == [(1, False)] * 3
    )


def test_grade_defaults_to_zero_without_training_examples(rated):
    docs, ratings, _ = rated
    for inputs in ((docs.limit(0), ratings), (docs, make_ratings_df([]))):
        model = fit_quality_model(*inputs)
        assert listed(score_quality(docs.limit(1), model, min_grade=1)) == [
            (0, 0, 0, [1], False)
        ]
    assert score_quality(documents([]), model, min_grade=1).collect() == []


def test_sample_respects_size_limit_and_deduplicates_ids(rated):
    docs, ratings, _ = rated
    assert sample_labelled_documents(docs, ratings, "grade", 7).count() == 7
    duplicate_inputs = documents([(1, "b"), (1, "a"), (2, None)]), make_ratings_df(
        [(1, 0), (1, 4), (2, 1)]
    )
    sample = sample_labelled_documents(*duplicate_inputs, "grade", 7)
    assert collect_sorted(sample, "text", "label") == [("", 1), ("a", 4)]
