"""Score toxicity with k-nearest neighbours over labelled examples, by exact TF-IDF cosine.

Toxicity depends on a few words, but similarity over all words would match texts by topic. The
vocabulary is therefore limited to words and stems associated with the toxic examples, plus one
out-of-vocabulary (OOV) term that makes the cosine similarity sensitive to their density.

Neighbour votes are weighted by inverse distance. Platt scaling (Platt 1999), fitted to the
examples' leave-one-out votes, converts the vote to a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    count_if,
    desc,
    explode,
    log,
    when,
)

from tillworks.llm import arrays
from tillworks.llm.batches import Columns, flat_map_slices, sliced_udf, valid_text
from tillworks.llm.block_max import BlockMaxIndex, Vectors
from tillworks.llm.examples import sample_labelled_documents
from tillworks.llm.optimise import log_sigmoid, minimise, sigmoid
from tillworks.llm.words import split_normalised_words, ngram_hashes
from tillworks.runtime import Materialiser, staging

THRESHOLD = 0.3

# A word's stems are its prefixes of four to eight bytes.
_STEM_MASKS = [(1 << 8 * n_bytes) - 1 for n_bytes in range(4, 8)] + [-1]
# Minimum ratio of a term's frequency in toxic texts to its frequency in non-toxic texts.
_MIN_LIFT = 10
# Added to distances so that an exact match has a large but finite weight.
_NEAREST_DISTANCE = 0.01
_QUERY_BATCH_SIZE = 1000

_SCORE_FIELDS = "score double, evidence array<struct<example_id long, cosine double, toxic_share double>>"


class Vocabulary:
    """Terms in descending order of association with toxicity, followed by the OOV term."""

    def __init__(self, keys: np.ndarray):
        self.size = len(keys) + 1
        self._ranks = np.argsort(keys)
        self._keys = arrays.KeyIndex(keys[self._ranks])

    def counts(self, texts: pa.Array) -> Vectors:
        """Return term counts per text. Each word counts towards its strongest matching term."""
        words = split_normalised_words(texts)
        prefixes = words.heads(8).view(np.int64)
        term_ids = np.full(len(words.starts), self.size - 1)
        for keys in (words.hashes(), *[prefixes & mask for mask in _STEM_MASKS]):
            matched, key_indices = self._keys.find(keys.view(np.uint64))
            term_ids[matched] = np.minimum(term_ids[matched], self._ranks[key_indices])
        flat_indices = arrays.parent_indices(words.offsets) * self.size + term_ids
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        offsets = np.searchsorted(flat_indices, self.size * np.arange(len(texts) + 1))
        return Vectors(flat_indices % self.size, counts, offsets)


class LabelledExamples:
    """A k-NN index of labelled vectors. Examples with identical vectors form one neighbour."""

    def __init__(
        self,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: Vectors,
        n_terms: int,
        k: int,
    ):
        unique_vectors, inverse = vectors.distinct()
        self._k = k
        self._index = BlockMaxIndex(unique_vectors, n_terms)
        # Missing neighbours (index -1) point to a trailing sentinel entry with no examples.
        self._counts = np.bincount(inverse, minlength=len(unique_vectors) + 1)
        self._toxic = np.bincount(inverse, labels, len(unique_vectors) + 1)
        self._ids = np.full(len(unique_vectors), np.iinfo(np.int64).max)
        np.minimum.at(self._ids, inverse, ids)

        neighbours, cosines = (
            result[inverse] for result in self._search(unique_vectors, k + 1)
        )
        is_self_match = neighbours == inverse[:, None]
        counts = self._counts[neighbours] - is_self_match
        toxic_counts = self._toxic[neighbours] - is_self_match * labels[:, None]
        is_top_k = np.cumsum(counts > 0, axis=1) <= k
        votes = _vote(cosines, counts * is_top_k, toxic_counts * is_top_k)
        self._slope, self._intercept = _calibrate(votes, labels)

    def score(self, vectors: Vectors) -> Columns:
        unique_vectors, inverse = vectors.distinct()
        neighbours, cosines = self._search(unique_vectors, self._k)
        counts = self._counts[neighbours]
        toxic_counts = self._toxic[neighbours]
        has_neighbour = neighbours >= 0
        score = sigmoid(
            self._slope * _vote(cosines, counts, toxic_counts) + self._intercept
        )
        evidence = arrays.to_structs(
            example_id=self._ids[neighbours[has_neighbour]],
            cosine=cosines[has_neighbour],
            toxic_share=toxic_counts[has_neighbour] / counts[has_neighbour],
        )
        offsets = arrays.lengths_to_offsets(has_neighbour.sum(axis=1))
        return {
            "score": (score * toxic_counts.any(axis=1))[inverse],
            "evidence": arrays.to_lists(evidence, offsets).take(inverse),
        }

    def _search(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        batches = np.array_split(
            np.arange(len(queries)), len(queries) // _QUERY_BATCH_SIZE + 1
        )
        neighbours, cosines = zip(
            *[self._index.search(queries.take(indices), k) for indices in batches]
        )
        return np.vstack(neighbours), np.minimum(np.vstack(cosines), 1)


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    idf: np.ndarray
    examples: LabelledExamples

    def vectors(self, texts: pa.Array) -> Vectors:
        return _tf_idf(self.vocabulary.counts(texts), self.idf)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    n_neighbours: int = 10,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a k-NN model on labelled documents. `labels` has `doc_id` and `toxic` (0 or 1).

    Samples at most `max_examples` documents; see `sample_labelled_documents` for edge cases. At
    most `max_terms` terms are selected from the sample, and the two limits bound the model size.
    Document frequencies are computed over all `docs`.
    """
    with staging(docs.sparkSession, release_shuffles=True) as materialise:
        sample = materialise(
            sample_labelled_documents(docs, labels, "toxic", max_examples)
        )
        vocabulary = _select_vocabulary(sample, max_terms, materialise)

        def count_terms(texts: pa.Array) -> Columns:
            counts = vocabulary.counts(texts)
            return {
                "terms": arrays.to_lists(counts.terms, counts.offsets),
                "counts": arrays.to_lists(counts.weights, counts.offsets),
            }

        term_counts = sliced_udf(count_terms, "terms array<int>, counts array<int>")(
            valid_text()
        )
        idf = _compute_idf(
            docs.select(term_counts["terms"].alias("terms")), vocabulary.size
        )
        sample = sample.select("doc_id", "label", term_counts.alias("counted"))
        sample_table = (
            sample.select("doc_id", "label", "counted.*").toArrow().sort_by("doc_id")
        )

    ids, sample_labels, terms, counts = (
        column.combine_chunks() for column in sample_table.columns
    )
    offsets = arrays.lengths_to_offsets(terms.value_lengths().to_numpy())
    vectors = Vectors(terms.flatten().to_numpy(), counts.flatten().to_numpy(), offsets)
    examples = LabelledExamples(
        ids.to_numpy(),
        sample_labels.to_numpy() > 0,
        _tf_idf(vectors, idf),
        vocabulary.size,
        n_neighbours,
    )
    return ToxicityModel(vocabulary, idf, examples)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `predicted` (1 if score >= `threshold`) and `evidence`.

    The evidence lists each row's neighbours, nearest first: the lowest `example_id` with that
    vector, its `cosine` and the `toxic_share` of those examples. The score depends only on the
    text. It is 0 if no neighbour is toxic, including for null or wordless text, which has no
    neighbours. Ids are passed through unchanged, even if null or duplicated.
    """
    scored = docs.select("doc_id", _toxicity_column(docs, model).alias("toxicity"))
    predicted = (col("toxicity.score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "toxicity.score", predicted, "toxicity.evidence")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that `score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(_toxicity_column(docs, model)["score"] < threshold)


def _toxicity_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        return broadcast_model.value.examples.score(
            broadcast_model.value.vectors(texts)
        )

    return sliced_udf(score_batch, _SCORE_FIELDS)(valid_text())


def _uses(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = split_normalised_words(batch["text"])
    hashes = words.hashes()
    is_toxic = (batch["label"].to_numpy() > 0)[arrays.parent_indices(words.offsets)]
    bigram_hashes = ngram_hashes(hashes, words.offsets, 2)
    _, first_indices = np.unique(bigram_hashes + is_toxic, return_index=True)
    yield {
        "word": hashes[first_indices].view(np.int64),
        "head": words.heads(8)[first_indices].view(np.int64),
        "context": bigram_hashes[first_indices].astype(np.int32),
        "is_toxic": is_toxic[first_indices],
    }


def _select_vocabulary(
    sample: DataFrame, max_terms: int, materialise: Materialiser
) -> Vocabulary:
    """Select words and stems significantly associated with toxicity, allowing for multiple testing.

    A word counts once per distinct preceding word, so duplicated passages add no evidence.
    """
    schema = "word long, head long, context int, is_toxic boolean"
    toxic_count = col("toxic")
    other_count = col("other")
    word_counts = materialise(
        flat_map_slices(sample.select("text", "label"), _uses, schema)
        .distinct()
        .groupBy("word", "head")
        .agg(
            count_if("is_toxic").alias("toxic"),
            count_if(~col("is_toxic")).alias("other"),
        )
    )
    n_words, total_toxic, total_other = word_counts.agg(
        F.count("*"), F.sum(toxic_count), F.sum(other_count)
    ).first()
    if not total_toxic or not total_other:
        return Vocabulary(np.zeros(0, np.uint64))

    def log_likelihood_term(observed: Column, class_total: int) -> Column:
        expected = (toxic_count + other_count) * (
            class_total / (total_toxic + total_other)
        )
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    keys = array("word", *[col("head").bitwiseAND(mask) for mask in _STEM_MASKS])
    top_terms = (
        word_counts.select(
            explode(array_distinct(keys)).alias("key"), toxic_count, other_count
        )
        .groupBy("key")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(other_count).alias("other"))
        .filter(toxic_count / total_toxic >= _MIN_LIFT * other_count / total_other)
        .withColumn(
            "strength",
            log_likelihood_term(toxic_count, total_toxic)
            + log_likelihood_term(other_count, total_other),
        )
        .filter(col("strength") >= math.log(n_words))
        .orderBy(desc("strength"), "key")
        .limit(max_terms)
    )
    return Vocabulary(
        np.array([row.key for row in top_terms.collect()], np.int64).view(np.uint64)
    )


def _compute_idf(doc_terms: DataFrame, n_terms: int) -> np.ndarray:
    # Append a sentinel term to every row to get the document count in the same pass.
    term = explode(array_append("terms", n_terms)).alias("term")
    doc_frequencies = np.zeros(n_terms + 1)
    for term_id, count in doc_terms.select(term).groupBy("term").count().collect():
        doc_frequencies[term_id] = count
    return 1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies[:-1]))


def _tf_idf(counts: Vectors, idf: np.ndarray) -> Vectors:
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    norms = np.sqrt(arrays.segment_sums(weights**2, counts.offsets))
    return Vectors(
        counts.terms,
        weights / norms[arrays.parent_indices(counts.offsets)],
        counts.offsets,
    )


def _vote(
    cosines: np.ndarray, counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Return the weighted toxic vote share. Weights grow sublinearly with examples per neighbour."""
    weights = np.log1p(counts) / (1 - cosines + _NEAREST_DISTANCE)
    toxic_weight = (weights * toxic_counts / np.maximum(counts, 1)).sum(axis=1)
    total_weight = weights.sum(axis=1)
    return np.divide(
        toxic_weight,
        total_weight,
        out=np.zeros_like(total_weight),
        where=total_weight > 0,
    )


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept, smoothing the labels by class count."""
    n_toxic = labels.sum()
    n_other = len(labels) - labels.sum()
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_other + 2))
    features = np.stack([votes, np.ones_like(votes)])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params @ features
        loss = -targets @ log_sigmoid(logits) - (1 - targets) @ log_sigmoid(-logits)
        return loss, features @ (sigmoid(logits) - targets)

    return minimise(objective, np.zeros(2), max_steps=100)
