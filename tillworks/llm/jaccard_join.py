"""Exact Jaccard self-join on word shingles, using vertical partitioning.

As in FS-Join (Rong et al., ICDE 2017), the global shingle ordering (here, by 64-bit hash) is split
into fragments, and every set into one segment per fragment. The overlap of two sets is counted per
fragment, in separate tasks, and summed per pair.

Candidate pairs are pruned only by lossless prefix and positional filters. With shingles sorted
rarest first, two similar sets must share one in their prefixes, early enough for the remainder to
reach the threshold. A widely quoted passage therefore generates no candidates, and most documents
are never compared with any other.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    bit_count,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    size,
    struct,
    xxhash64,
)

from tillworks.llm import arrays
from tillworks.llm.batches import Columns, valid_text
from tillworks.llm.corpus_counts import (
    CorpusChunk,
    compute_corpus_totals,
    map_with_totals,
    build_word_chunks,
)
from tillworks.llm.selection import filter_kept_rows
from tillworks.llm.tiles import join_in_tiles, tile_counts
from tillworks.llm.words import shingles
from tillworks.operators.components import connected_components
from tillworks.operators.joins import lookup
from tillworks.runtime import Materialiser, shuffle_partitions, staging, store

_SKETCH_WORDS = 16
_TILE_SIDE = 2048
_LINKS_PER_TASK = 500_000

_PROFILE_FIELDS = (
    "doc_id long, size long, n_unique long, digest binary, "
    "segments array<array<long>>, prefix array<long>, sketch array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose `width`-word shingle sets reach a Jaccard `threshold`.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than `width` words is
    a single shingle. A null or blank text has no shingles and matches nothing. The threshold check
    uses integer arithmetic, so a pair exactly at the threshold matches. `fragments` does not affect
    the result.
    """

    width: int = 5
    threshold: float = 0.8
    fragments: int = 4

    def __post_init__(self):
        if self.width < 1 or self.fragments < 1 or not 0 < self.threshold <= 1:
            raise ValueError(f"Not a similarity: {self}")

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def is_reached(self, overlap: Column, total_size: Column) -> Column:
        numerator, denominator = self.ratio
        return denominator * overlap >= numerator * (total_size - overlap)


def similarity_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a connected component of the similarity graph.

    Returns `doc_id`, `n_shingles` and `component_id`, the lowest id in the component.

    Cost is linear in the size of a near-duplicate cluster: sets are first compared with the hub,
    the most representative set sharing a rare shingle, and then only with sets in other components.

    Duplicate rows each get a result. A row with a null id matches like any other, but never
    supplies the component id; `component_id` is null if every member's id is null.
    """
    with staging(docs.sparkSession, release_shuffles=True) as materialise:
        profiles, sets, postings = _index(docs, similarity, materialise)
        edges = materialise(
            _verify_pairs(
                materialise(_hub_candidate_pairs(postings, similarity)),
                sets,
                similarity,
            )
        )
        components = _find_components(edges)
        candidates = materialise(
            _cross_component_pairs(
                postings, _with_components(sets, components), similarity, materialise
            )
        )
        if not candidates.isEmpty():
            components = _find_components(
                edges.union(materialise(_verify_pairs(candidates, sets, similarity)))
            )

        members = materialise(
            _with_components(sets, components).select("digest", "first_id", "component")
        )
        component_ids = materialise(
            members.groupBy("component").agg(F.min("first_id").alias("component_id"))
        )
        labelled_sets = lookup(members, component_ids, "component", spread_by="digest")
        return store(
            _assign_document_components(
                profiles, materialise(labelled_sets.select("digest", "component_id"))
            )
        )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    A set is identified by its lowest document id. Pairs have `left_id` <= `right_id` and `jaccard`;
    the mapping has `doc_id`, `n_shingles` and `set_id` for each input row. The number of pairs is
    quadratic in the size of a near-duplicate cluster, so prefer `similarity_components` for
    clustering.
    """
    with staging(docs.sparkSession, release_shuffles=True) as materialise:
        profiles, sets, postings = _index(docs, similarity, materialise)
        singletons = sets.withColumn("component", col("node"))
        non_hub_pairs = _cross_component_pairs(
            postings, singletons, similarity, materialise
        )
        candidates = materialise(
            _hub_candidate_pairs(postings, similarity).union(non_hub_pairs).distinct()
        )
        edges = _verify_pairs(candidates, sets, similarity).select(
            "left_id", "right_id", "jaccard"
        )
        set_ids = sets.select("digest", col("first_id").alias("set_id"))
        return store(edges), store(_assign_document_components(profiles, set_ids))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each component.

    Rows are selected by id, with all nulls treated as one id: a row is kept if its id is any
    component's id. Rows with the same id and text are deduplicated. Null and blank texts match
    nothing, so they are kept.
    """
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return filter_kept_rows(
        docs, similarity_components(docs, similarity).withColumn("kept", is_canonical)
    )


def _index(
    docs: DataFrame, similarity: SimilarityConfig, materialise: Materialiser
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build per-row profiles, distinct matchable sets, and postings for shared prefix shingles."""
    rows = docs.select("doc_id", valid_text().alias("text"), lit(0).alias("part"))
    with staging(docs.sparkSession) as materialise_temp:
        chunks = materialise_temp(build_word_chunks(rows))
        n_words = chunks.agg(F.sum("n_words")).first()[0] or 0
        counter = partial(_document_frequencies, width=similarity.width)
        frequencies = compute_corpus_totals(chunks, counter, n_words, materialise_temp)
        profile_chunk = partial(_profile_shingle_sets, similarity=similarity)
        profiles = map_with_totals(
            chunks, [frequencies], profile_chunk, _PROFILE_FIELDS
        )
        profiles = materialise(
            profiles.withColumn("node", monotonically_increasing_id())
        )

    matchable = profiles.filter(length("digest") > 0)
    representatives = matchable.groupBy("digest").agg(
        F.min("node").alias("node"), F.min("doc_id").alias("first_id")
    )
    sets = materialise(
        matchable.drop("doc_id").join(representatives.drop("digest"), "node")
    )

    position = col("n_unique") + col("pos")
    postings = sets.select("*", posexplode("prefix").alias("pos", "shingle")).select(
        "shingle", "node", "size", position.alias("place")
    )
    # A shingle's hub is its most representative set: the one with the fewest rarer shingles.
    hub = F.min(struct("place", "node", "size")).alias("hub")
    shared_shingles = postings.groupBy("shingle").agg(hub, count("*").alias("sharers"))
    shared_shingles = materialise(shared_shingles.filter("sharers > 1"))
    postings = lookup(
        postings, shared_shingles, "shingle", spread_by="node", how="inner"
    )
    return profiles, sets, materialise(postings.filter("node != hub.node"))


def _shingle_sets(chunk: CorpusChunk, width: int) -> tuple[np.ndarray, np.ndarray]:
    return arrays.sort_unique_lists(*shingles(chunk.words, chunk.offsets, width))


def _document_frequencies(
    chunk: CorpusChunk, width: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_shingle_sets(chunk, width)[0], return_counts=True)


def _profile_shingle_sets(
    chunk: CorpusChunk, totals: list[np.ndarray], similarity: SimilarityConfig
) -> Columns:
    """Compute the size, digest, segments, prefix and sketch of each shingle set.

    A set that cannot match, because too many of its shingles occur in no other document, gets an
    empty digest.
    """
    values, offsets = _shingle_sets(chunk, similarity.width)
    frequency = totals[0][np.unique(values, return_inverse=True)[1]]
    sizes = np.diff(offsets)
    n_unique = arrays.segment_sums((frequency == 1).astype(np.int64), offsets)
    numerator, denominator = similarity.ratio
    prefix_sizes = np.maximum(
        np.minimum(sizes * (denominator - numerator) // denominator + 1, sizes)
        - n_unique,
        0,
    )
    is_matchable = prefix_sizes > 0

    shingle_mask = np.repeat(is_matchable, sizes)
    values, frequency = values[shingle_mask], frequency[shingle_mask]
    offsets, row_offsets = arrays.lengths_to_offsets(
        sizes * is_matchable
    ), arrays.lengths_to_offsets(is_matchable)
    set_indices = row_offsets[arrays.parent_indices(offsets)]
    rarest_first = values[np.lexsort((frequency, set_indices))]
    prefix = rarest_first[arrays.concat_ranges(offsets[:-1] + n_unique, prefix_sizes)]

    n_fragments = similarity.fragments
    fragment_ids = ((values >> 32) * np.uint64(n_fragments) >> 32).view(np.int64)
    segment_sizes = np.bincount(
        set_indices * n_fragments + fragment_ids,
        minlength=row_offsets[-1] * n_fragments,
    )
    segments = arrays.to_lists(
        values.view(np.int64), arrays.lengths_to_offsets(segment_sizes)
    )

    # Each shingle flips one bit, so the Hamming distance between two sketches is a lower bound on
    # the size of the sets' symmetric difference.
    sketch = np.zeros((row_offsets[-1], _SKETCH_WORDS), np.uint64)
    np.bitwise_xor.at(
        sketch,
        (set_indices, (values >> 6) % _SKETCH_WORDS),
        np.uint64(1) << (values & 63),
    )
    digest_halves = [
        arrays.segment_sums(hashes, offsets)[is_matchable]
        for hashes in (values, arrays.mix64(values))
    ]
    return {
        "doc_id": chunk.doc_ids,
        "size": sizes,
        "n_unique": n_unique,
        "digest": arrays.to_binary(np.stack(digest_halves, 1).ravel(), 2 * row_offsets),
        "segments": arrays.to_lists(segments, n_fragments * row_offsets),
        "prefix": arrays.to_lists(
            prefix.view(np.int64), arrays.lengths_to_offsets(prefix_sizes)
        ),
        "sketch": arrays.to_lists(
            sketch.view(np.int64).ravel(), _SKETCH_WORDS * row_offsets
        ),
    }


def _passes_positional_filter(
    a: Column, b: Column, similarity: SimilarityConfig
) -> Column:
    """Check whether two sets can reach the threshold if this is their first shared shingle."""
    max_overlap = least(a["size"] - a["place"], b["size"] - b["place"])
    return similarity.is_reached(max_overlap, a["size"] + b["size"])


def _distinct_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return pairs.select(
        least(left_col, right_col).alias("a"), greatest(left_col, right_col).alias("b")
    ).distinct()


def _hub_candidate_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    candidates = postings.filter(
        _passes_positional_filter(struct("size", "place"), col("hub"), similarity)
    )
    return _distinct_pairs(candidates, "node", "hub.node")


def _cross_component_pairs(
    postings: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    materialise: Materialiser,
) -> DataFrame:
    """Generate non-hub candidate pairs whose sets have different `component` values."""
    entries = postings.filter("sharers > 2").select("shingle", "node", "size", "place")
    entries = materialise(entries.join(sets.select("node", "component"), "node"))
    n_total = F.sum("count")
    n_outside_largest = F.sum("count") - F.max("count")
    spanning_shingles = (
        entries.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            *tile_counts(n_outside_largest, n_total, _TILE_SIDE),
        )
        .filter("tile_rows > 0")
    )
    entries = materialise(
        entries.join(materialise(spanning_shingles), "shingle").join(
            sets.select("node", "sketch"), "node"
        )
    )

    a, b = (struct(f"{side}.size", f"{side}.place") for side in "ab")
    sketches = col("a.sketch"), col("b.sketch")
    xor_words = [
        sketches[0][word].bitwiseXOR(sketches[1][word]) for word in range(_SKETCH_WORDS)
    ]
    hamming_distance = sum(map(bit_count, xor_words))
    total_size = a["size"] + b["size"]
    is_candidate = (
        expr("b.component = b.largest or a.component < b.component")
        & _passes_positional_filter(a, b, similarity)
        & similarity.is_reached(
            shiftright(total_size - hamming_distance, 1), total_size
        )
    )
    candidates = join_in_tiles(
        entries.filter("component != largest"), entries, "shingle", "node", is_candidate
    )
    return _distinct_pairs(candidates, "a.node", "b.node")


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Sum each pair's overlap across fragments and keep the pairs that reach the threshold."""
    # Salt the join to avoid skew: a set that appears in many pairs is replicated across tasks.
    n_salts = 8 * shuffle_partitions(pairs.sparkSession)
    pairs = pairs.withColumn("salt", pmod(xxhash64("a", "b"), lit(n_salts)))

    def explode_segments(side: str) -> DataFrame:
        salted_nodes = pairs.select(col(side).alias("node"), "salt").distinct()
        return salted_nodes.join(sets, "node").select(
            col("node").alias(side),
            "salt",
            col("size").alias(f"size_{side}"),
            col("first_id").alias(f"id_{side}"),
            posexplode("segments").alias("fragment", f"segment_{side}"),
        )

    overlap = col("overlap")
    total_size = col("size_a") + col("size_b")
    return (
        pairs.join(explode_segments("a"), ["a", "salt"])
        .join(explode_segments("b"), ["b", "salt", "fragment"])
        .groupBy("a", "b", "size_a", "size_b", "id_a", "id_b")
        .agg(F.sum(size(array_intersect("segment_a", "segment_b"))).alias("overlap"))
        .filter(similarity.is_reached(overlap, total_size))
        .select(
            "a",
            "b",
            least("id_a", "id_b").alias("left_id"),
            array_sort(array("id_a", "id_b"))[1].alias("right_id"),
            (overlap / (total_size - overlap)).alias("jaccard"),
        )
    )


def _find_components(edges: DataFrame) -> DataFrame:
    # Larger partitions merge more components locally, which reduces the number of iterations.
    n_partitions = edges.count() // _LINKS_PER_TASK + 1
    return connected_components(edges.select("a", "b").coalesce(n_partitions))


def _with_components(sets: DataFrame, components: DataFrame) -> DataFrame:
    return sets.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _assign_document_components(profiles: DataFrame, group_ids: DataFrame) -> DataFrame:
    """Look up each row's group id by digest. Rows that cannot match use their own `doc_id`."""
    id_col = group_ids.columns[1]
    rows = profiles.select("doc_id", col("size").alias("n_shingles"), "digest", "node")
    is_matchable = length("digest") > 0
    matchable = lookup(rows.filter(is_matchable), group_ids, "digest", spread_by="node")
    singletons = rows.filter(~is_matchable).withColumn(id_col, col("doc_id"))
    return matchable.unionByName(singletons).select("doc_id", "n_shingles", id_col)
