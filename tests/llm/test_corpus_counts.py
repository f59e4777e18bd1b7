import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text, tokenize
from tests.samples import collect_sorted
from tillworks.llm import arrays, corpus_counts
from tillworks.llm.batches import limit_arrow_batch_bytes
from tillworks.llm.corpus_counts import (
    compute_corpus_totals,
    map_with_totals,
    build_word_chunks,
)
from tillworks.llm.language_model import score_documents
from tillworks.runtime import store

ROWS = [(n, random_text(random.Random(n), 30)) for n in range(120)] + EDGE_CASE_ROWS


def expected_word_totals(rows):
    """Return each document's id with the corpus-wide count of each of its words."""

    def count_words(chunk):
        return np.unique(chunk.words, return_counts=True)

    def lookup_totals(chunk, totals):
        counts = totals[0][np.unique(chunk.words, return_inverse=True)[1]]
        return {
            "doc_id": chunk.doc_ids,
            "totals": arrays.to_lists(counts, chunk.offsets),
        }

    chunks = store(
        build_word_chunks(
            documents(rows).select("doc_id", "text", lit(0).alias("part"))
        )
    )
    totals = compute_corpus_totals(
        chunks, count_words, sum(len(tokenize(text)) for _, text in rows), store
    )
    return collect_sorted(
        map_with_totals(
            chunks, [totals], lookup_totals, "doc_id long, totals array<long>"
        )
    )


@pytest.mark.parametrize(("fan_out", "hops"), [(8, 1), (3, 2), (2, 3)])
def test_totals_match_reference_for_any_hop_count(monkeypatch, fan_out, hops):
    monkeypatch.setattr(corpus_counts, "CHUNK_BYTES", 1000)
    monkeypatch.setattr(corpus_counts, "FAN_OUT", fan_out)
    assert len(corpus_counts._plan_hop_ranges(8)) == hops
    counts = Counter(word for _, text in ROWS for word in tokenize(text))
    expected = [
        (doc_id, [counts[word] for word in tokenize(text)]) for doc_id, text in ROWS
    ]
    assert expected_word_totals(ROWS) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_relays_handle_empty_input(monkeypatch, rows):
    monkeypatch.setattr(corpus_counts, "FAN_OUT", 3)
    assert expected_word_totals(rows) == [(doc_id, []) for doc_id, _ in rows]


def test_hot_key_sends_one_shard_request_per_relay(monkeypatch):
    monkeypatch.setattr(corpus_counts, "CHUNK_BYTES", 1)
    monkeypatch.setattr(corpus_counts, "FAN_OUT", 3)
    request_counts = []
    original_lookup = corpus_counts._answers_of_shards
    monkeypatch.setattr(
        corpus_counts,
        "_answers_of_shards",
        lambda requests: request_counts.append(requests.count())
        or original_lookup(requests),
    )
    assert expected_word_totals([(n, "the") for n in range(300)]) == [
        (n, [300]) for n in range(300)
    ]
    assert request_counts == [3]


def test_relays_do_not_change_language_model_scores(monkeypatch):
    def compute_scores():
        return collect_sorted(
            score_documents(documents(ROWS), col("doc_id") % 5 != 0, order=2)
        )

    monkeypatch.setattr(corpus_counts, "CHUNK_BYTES", 2000)
    single_hop_scores = compute_scores()
    monkeypatch.setattr(corpus_counts, "FAN_OUT", 3)
    for actual, expected in zip(compute_scores(), single_hop_scores, strict=True):
        assert actual[:5] == expected[:5]
        assert actual[5:] == pytest.approx(expected[5:], rel=1e-12)


def test_100_tb_corpus_needs_one_relay_stage():
    assert corpus_counts._plan_hop_ranges(16_000_000) == [4000, 16_000_000]


def test_scoring_limits_arrow_batch_size_for_long_texts(spark):
    def check_batch_size(batches):
        for batch in batches:
            assert batch.nbytes < 1.1 * corpus_counts.CHUNK_BYTES
            yield batch

    docs = spark.range(160, numPartitions=1)
    docs = docs.selectExpr(
        "id as doc_id", "repeat(repeat('x', 49) || ' ', 2000) as text"
    )
    scored = score_documents(
        docs.mapInArrow(check_batch_size, docs.schema), lit(True), order=1
    )
    assert collect_sorted(scored, "doc_id", "n_known") == [
        (n, 2001) for n in range(160)
    ]


def test_totals_are_unchanged_when_group_spans_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr(corpus_counts, "CHUNK_BYTES", 1000)
    monkeypatch.setattr(corpus_counts, "FAN_OUT", 3)
    counts = Counter(word for _, text in ROWS for word in tokenize(text))
    expected = [
        (doc_id, [counts[word] for word in tokenize(text)]) for doc_id, text in ROWS
    ]
    with limit_arrow_batch_bytes(spark, 100):
        assert expected_word_totals(ROWS) == sort_rows(expected)
