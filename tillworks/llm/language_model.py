"""Score documents with an n-gram model smoothed by deleted interpolation.

The model follows Jelinek and Mercer (1980). Each order interpolates its maximum-likelihood estimate
with the next lower order, down to a uniform distribution over the vocabulary and one unknown word:

    P(w | h) = weight * count(h w) / count(h) + (1 - weight) * P(w | h without its first word)

The weight depends on the order and on a bucket of count(h). It is learned by expectation-
maximisation, lowest order first, on a "deleted" split of the training documents that is excluded
from the counts. The final estimates use the counts of all training documents. No n-gram is pruned.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    length,
    lit,
    log2,
    pmod,
    when,
    xxhash64,
)

from tillworks.llm.arrays import segment_sums
from tillworks.llm.batches import Columns, limit_arrow_batch_bytes, valid_text
from tillworks.llm.corpus_counts import (
    CHUNK_BYTES,
    CorpusChunk,
    compute_corpus_totals,
    map_with_totals,
    build_word_chunks,
)
from tillworks.llm.words import ngram_hashes, lag_within_lists
from tillworks.runtime import staging, store

# Bucket b holds the contexts whose count has bit length b; bucket 0 holds unseen contexts.
BUCKETS = 64
# Additive smoothing constant for the unigram baseline.
BASE_PSEUDO_COUNT = 0.1

_RETAINED, _DELETED, _NOT_TRAINING = range(3)
_END_OF_TEXT = np.uint64(1)
_RATIO_STEPS_PER_OCTAVE = 16
_EM_STEPS, _EM_TOLERANCE = 500, 1e-9

_SCORE_FIELDS = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class _CorpusStats:
    docs: int
    tokens: int


def score_documents(
    docs: DataFrame, is_training: Column, *, order: int = 3, delete_one_in: int = 10
) -> DataFrame:
    """Train on the rows where `is_training` is true, and score every row.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended.
    N-grams are identified by 64-bit hashes. One training document in `delete_one_in`, chosen by a
    hash of its id, is used to fit the interpolation weights. Returns per input row:

    - `doc_id`, and `held_out`: whether the row was excluded from training;
    - `n_tokens`, `n_known` (in-vocabulary tokens) and `train_tokens` (total training tokens);
    - `base_score`: log10 probability under an additively smoothed unigram baseline;
    - `score`: log10 probability under the interpolated model, and its `perplexity` per token.

    Null or blank text yields only the end-of-text token. A null `is_training` counts as false, and
    null ids are passed through. Duplicate rows are each counted and scored. Without training rows,
    every token is unknown and all scores are 0; if the deleted split is empty, all weights are 0.5.
    """
    is_deleted = pmod(xxhash64(col("doc_id").cast("long")), lit(delete_one_in)) == 0
    split = when(is_training & is_deleted, _DELETED).when(is_training, _RETAINED)
    split_docs = docs.select(
        "doc_id",
        valid_text().alias("text"),
        split.otherwise(_NOT_TRAINING).alias("part"),
    )
    spark = docs.sparkSession
    with limit_arrow_batch_bytes(spark, CHUNK_BYTES), staging(
        spark, release_shuffles=True
    ) as materialise:
        chunks = materialise(build_word_chunks(split_docs))
        split_counts = (
            chunks.groupBy("part").agg(F.sum("n_docs"), F.sum("n_words")).collect()
        )

        def get_stats(*splits: int) -> _CorpusStats:
            n_docs = sum(row[1] for row in split_counts if row.part in splits)
            return _CorpusStats(
                n_docs,
                n_docs + sum(row[2] for row in split_counts if row.part in splits),
            )

        n_tokens = get_stats(_RETAINED, _DELETED, _NOT_TRAINING).tokens
        # Run the largest shuffle first, while storage usage is lowest.
        totals = [
            compute_corpus_totals(
                chunks,
                partial(_count_ngrams, order=n),
                n_tokens,
                materialise,
                set_apart=_DELETED,
            )
            for n in range(order, 0, -1)
        ][::-1]
        vocabulary = totals[0].agg(F.sum("n_distinct")).first()[0] or 0
        events = materialise(_held_out_events(chunks, totals, get_stats(_RETAINED)))
        score_chunk = partial(
            _score,
            weights=learn_weights(events, order, vocabulary),
            training=get_stats(_RETAINED, _DELETED),
            vocabulary=vocabulary,
        )
        return store(map_with_totals(chunks, totals, score_chunk, _SCORE_FIELDS))


def learn_weights(events: DataFrame, order: int, vocabulary: int) -> list[np.ndarray]:
    """Fit the per-bucket weights that maximise held-out likelihood, for each order from 1.

    `events` has one row per token, with `bucket_n` and `estimate_n` for each order n. A token
    affects a weight only through the ratio of the two interpolated probabilities, so Spark
    aggregates the tokens into a histogram of that ratio, whose size is independent of token count.
    """
    lower_order_prob = lit(1 / (vocabulary + 1))
    weights = []
    for n in range(1, order + 1):
        bucket = col(f"bucket_{n}")
        estimate = col(f"estimate_{n}")
        histogram = (
            events.filter(bucket > 0)
            .select(
                bucket.alias("bucket"), (estimate / lower_order_prob).alias("ratio")
            )
            .groupBy("bucket", floor(log2("ratio") * _RATIO_STEPS_PER_OCTAVE))
            .agg(avg("ratio").alias("ratio"), F.count("*").alias("tokens"))
            .select("bucket", "ratio", "tokens")
            .collect()
        )
        buckets, ratios, token_counts = (
            np.array(sorted(histogram), float).reshape(-1, 3).T
        )
        weights.append(
            _expectation_maximisation(buckets.astype(int), ratios, token_counts)
        )
        weight = lit(weights[-1].tolist())[bucket]
        lower_order_prob = weight * estimate + (1 - weight) * lower_order_prob
    return weights


def _expectation_maximisation(
    buckets: np.ndarray, ratios: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    weights = np.full(BUCKETS, 0.5)
    bucket_totals = np.bincount(buckets, token_counts, BUCKETS)
    for _ in range(_EM_STEPS):
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            token_counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            BUCKETS,
        )
        # A pseudo-count of 0.5 per mixture component keeps every probability above zero.
        prev_weights = weights
        weights = (expected_counts + 0.5) / (bucket_totals + 1)
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    if len(observed_buckets := np.flatnonzero(bucket_totals)):
        weights = np.interp(
            np.arange(BUCKETS), observed_buckets, weights[observed_buckets]
        )
    weights[0] = 0
    return weights


def _held_out_events(
    chunks: DataFrame, totals: Sequence[DataFrame], retained_stats: _CorpusStats
) -> DataFrame:
    """Compute per-token buckets and estimates for the deleted split from the retained counts."""
    deleted_chunks = chunks.filter(col("part") == _DELETED)
    retained_counts = col("elsewhere")
    retained_totals = [
        table.filter(length(retained_counts) > 0).withColumn("totals", retained_counts)
        for table in totals
    ]

    def build_events(chunk: CorpusChunk, tallies: list[np.ndarray]) -> Columns:
        counts, offsets = _counts_per_token(chunk, tallies)
        columns = {}
        for n, (bucket, estimate) in enumerate(
            _estimate_probabilities(counts, offsets, retained_stats), 1
        ):
            columns |= {f"bucket_{n}": bucket, f"estimate_{n}": estimate}
        return columns

    fields = [f"bucket_{n} int, estimate_{n} double" for n in range(1, len(totals) + 1)]
    return map_with_totals(
        deleted_chunks, retained_totals, build_events, ", ".join(fields)
    )


def _score(
    chunk: CorpusChunk,
    tallies: list[np.ndarray],
    weights: list[np.ndarray],
    training: _CorpusStats,
    vocabulary: int,
) -> Columns:
    counts, offsets = _counts_per_token(chunk, tallies)
    probability = 1 / (vocabulary + 1)
    for weight, (bucket, estimate) in zip(
        weights, _estimate_probabilities(counts, offsets, training)
    ):
        probability = weight[bucket] * estimate + (1 - weight[bucket]) * probability
    smoothed_total = training.tokens + BASE_PSEUDO_COUNT * (vocabulary + 1)
    n_tokens = np.diff(offsets)
    score = segment_sums(np.log10(probability), offsets)
    return {
        "doc_id": chunk.doc_ids,
        "held_out": np.full(len(n_tokens), chunk.part == _NOT_TRAINING),
        "n_tokens": n_tokens,
        "n_known": segment_sums(np.sign(counts[0]), offsets),
        "train_tokens": np.full(len(n_tokens), training.tokens),
        "base_score": segment_sums(
            np.log10((counts[0] + BASE_PSEUDO_COUNT) / smoothed_total), offsets
        ),
        "score": score,
        "perplexity": 10 ** (-score / n_tokens),
    }


def _tokens(chunk: CorpusChunk) -> tuple[np.ndarray, np.ndarray]:
    tokens = np.insert(chunk.words, chunk.offsets[1:], _END_OF_TEXT)
    return tokens, chunk.offsets + np.arange(len(chunk.offsets))


def _count_ngrams(chunk: CorpusChunk, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes and their counts, which are 0 for non-training chunks."""
    keys, counts = np.unique(ngram_hashes(*_tokens(chunk), order), return_counts=True)
    return keys, counts * (chunk.part != _NOT_TRAINING)


def _counts_per_token(
    chunk: CorpusChunk, totals: list[np.ndarray]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Look up the count of the n-gram ending at each token, for each order."""
    tokens, offsets = _tokens(chunk)
    counts = [
        total[np.unique(ngram_hashes(tokens, offsets, n), return_inverse=True)[1]]
        for n, total in enumerate(totals, 1)
    ]
    return counts, offsets


def _estimate_probabilities(
    counts: list[np.ndarray], offsets: np.ndarray, stats: _CorpusStats
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each token's context bucket and maximum-likelihood estimate, for each order."""
    # Every word is followed by a token, so a context's count equals its own n-gram count.
    context_counts = [np.full(offsets[-1], stats.tokens)]
    context_counts += [
        lag_within_lists(count, offsets, stats.docs) for count in counts[:-1]
    ]
    return [
        (np.frexp(context_count)[1], count / np.maximum(context_count, 1))
        for count, context_count in zip(counts, context_counts)
    ]
