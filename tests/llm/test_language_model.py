import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, tokenize
from tests.samples import make_df, listed, collect_sorted
from tillworks.llm import corpus_counts, language_model
from tillworks.llm.language_model import learn_weights, score_documents

START, END = object(), object()


def generate_markov_text(rng):
    """Generate synthetic text in which most words are determined by the previous two."""
    word_ids = [rng.randrange(12), rng.randrange(12)]
    for _ in range(rng.randint(0, 80)):
        word_ids.append(
            sum(word_ids[-2:]) % 12 if rng.random() < 0.8 else rng.randrange(400)
        )
    return " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids)


def trigrams(text):
    tokens = [START, START, *tokenize(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def expected_scores(rows, is_training, weights):
    train_grams = [
        gram for doc_id, text in rows if is_training(doc_id) for gram in trigrams(text)
    ]
    counts = Counter(gram[-n:] for gram in train_grams for n in (1, 2, 3))
    context_counts = Counter(gram[-n:-1] for gram in train_grams for n in (1, 2, 3))
    vocab_size = len({gram[-1] for gram in train_grams})

    def probability(gram):
        interpolated = 1 / (vocab_size + 1)
        for n in (1, 2, 3):
            if context_count := context_counts[gram[-n:-1]]:
                weight = weights[n - 1][context_count.bit_length()]
                interpolated = (
                    weight * counts[gram[-n:]] / context_count
                    + (1 - weight) * interpolated
                )
        return interpolated

    all_tokens = [*{gram[-1] for gram in train_grams}, "never seen"]
    assert sum(
        probability(("w1", "w2", token)) for token in all_tokens
    ) == pytest.approx(1)
    for doc_id, text in rows:
        token_counts = [counts[gram[-1:]] for gram in trigrams(text)]
        base_score = sum(
            math.log10((c + 0.1) / (len(train_grams) + 0.1 * (vocab_size + 1)))
            for c in token_counts
        )
        score = sum(math.log10(probability(gram)) for gram in trigrams(text))
        yield doc_id, not is_training(doc_id), len(token_counts), sum(
            map(bool, token_counts)
        ), len(train_grams), base_score, score


def test_scores_match_reference_and_beat_unigram_baseline(monkeypatch):
    rng, learned_weights = random.Random(3), []
    rows = [(n, generate_markov_text(rng)) for n in range(600)] + EDGE_CASE_ROWS

    def capture_weights(*args):
        learned_weights.extend(learn_weights(*args))
        return learned_weights

    monkeypatch.setattr(language_model, "learn_weights", capture_weights)
    monkeypatch.setattr(corpus_counts, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(corpus_counts, "WORDS_PER_SHARD", 3_000)
    actual = collect_sorted(score_documents(documents(rows), col("doc_id") % 4 != 0))
    expected = sort_rows(
        expected_scores(
            rows, lambda doc_id: bool(doc_id and doc_id % 4), learned_weights
        )
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert np.allclose(
        [row[5:7] for row in actual], [row[5:] for row in expected], rtol=1e-9
    )
    base_score, score = np.sum(
        [row[5:7] for row in actual if row[1] and (row[0] or 0) > 0], axis=0
    )
    assert score > 0.9 * base_score


def test_learns_maximum_likelihood_weight_per_bucket():
    # With lower-order probability 1/4 and hit rate s, the maximum-likelihood weight is (4s - 1) / 3.
    events = [(2, float(n < 400)) for n in range(1000)] + [
        (4, float(n < 850)) for n in range(1000)
    ]
    [weights] = learn_weights(
        make_df(events, "bucket_1 int, estimate_1 double"), 1, vocabulary=3
    )
    assert weights[:6] == pytest.approx([0, 0.2, 0.2, 0.5, 0.8, 0.8], abs=0.002)


def test_all_tokens_are_out_of_vocabulary_without_training_rows():
    scores = score_documents(documents([(1, "a b")]), lit(False), order=2)
    assert listed(scores) == [(1, True, 3, 0, 0, 0, 0, 1)]


def test_empty_input_returns_no_scores():
    assert listed(score_documents(documents([]), lit(True), order=1)) == []
