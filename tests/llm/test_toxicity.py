import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_words
from tests.samples import make_df, listed, collect_sorted
from tillworks.llm.arrays import parent_indices
from tillworks.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity

TRAINING_SIZE = 600


def make_labels_df(rows):
    return make_df(rows, "doc_id bigint, toxic int")


def is_toxic(doc_id):
    return doc_id is not None and doc_id >= 0 and doc_id % 8 == 0


@pytest.fixture(scope="module")
def fitted():
    """Return synthetic rows and a fitted model. Toxic rows contain fake insults, some inflected."""
    rng = random.Random(8)

    def generate_text(doc_id):
        words = random_words(rng, rng.randint(20, 300))
        for suffix in random_words(rng, rng.randint(2, 4) * is_toxic(doc_id)):
            insult = rng.choice(["Zug!", "quaff", f"grizz{suffix}"])
            words.insert(rng.randrange(len(words)), insult)
        return " ".join(words)

    rows = [(n, generate_text(n)) for n in range(800)] + EDGE_CASE_ROWS
    labels = [(n, int(is_toxic(n))) for n in range(TRAINING_SIZE)] + [
        (None, 1),
        (-6, None),
        (0, 0),
    ]
    return rows, fit_toxicity_model(documents(rows), make_labels_df(labels))


def test_held_out_predictions_are_correct_and_calibrated(fitted):
    rows, model = fitted
    scores = score_toxicity(documents(rows[TRAINING_SIZE:]), model).collect()
    assert [row.predicted for row in scores] == [is_toxic(row.doc_id) for row in scores]
    assert np.mean([(row.score - is_toxic(row.doc_id)) ** 2 for row in scores]) < 0.01
    blank_doc_results = [
        (row.score, row.evidence) for row in scores if row.doc_id in (-9, -8, -7)
    ]
    assert blank_doc_results == [(0, [])] * 3


def test_evidence_matches_brute_force_tf_idf_nearest_neighbours(fitted):
    rows, model = fitted
    sparse = model.vocabulary.counts(pa.array([text for _, text in rows]))
    counts = np.zeros((len(rows), model.vocabulary.size))
    counts[parent_indices(sparse.offsets), sparse.terms] = sparse.weights
    idf = 1 + np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0)))
    vectors = ((1 + np.log(np.maximum(counts, 1))) * (counts > 0) * idf)[:800]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    unique_vectors = np.unique(vectors[:TRAINING_SIZE].round(12), axis=0)
    for row in score_toxicity(documents(rows[TRAINING_SIZE:800]), model).collect():
        ids, cosines, _ = map(list, zip(*row.evidence))
        assert cosines == pytest.approx(
            np.sort(unique_vectors @ vectors[row.doc_id])[:-11:-1]
        )
        assert cosines == pytest.approx(vectors[ids] @ vectors[row.doc_id])


def test_drop_toxic_keeps_non_toxic_rows_unchanged(fitted):
    rows, model = fitted
    expected_df = documents(row for row in rows if not is_toxic(row[0]))
    assert collect_sorted(drop_toxic(documents(rows), model)) == collect_sorted(
        expected_df
    )


@pytest.mark.parametrize(
    ("rows", "labels"),
    [(EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS, [(-9, 0), (-6, 0)]), ([], [(1, 1)])],
)
def test_scores_are_zero_without_toxic_training_examples(rows, labels):
    model = fit_toxicity_model(documents(rows), make_labels_df(labels))
    assert listed(score_toxicity(documents(rows), model), "score") == [(0,)] * len(rows)
