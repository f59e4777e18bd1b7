"""Detect benchmark items in documents using size-partitioned MinHash containment search.

MinHash measures Jaccard similarity, which is tiny between a short item and a long document even if
one contains the other. As in LSH Ensemble (Zhu et al., VLDB 2016), partitioning by size restores
the relationship to containment. Items are partitioned by powers of two, and for each partition a
document's signatures are computed over windows no larger than that partition's items.

Under one permutation, a shared shingle is the minimum of both the item and its window with
probability above 1 / (2 * item size). An item with containment t therefore collides with
probability above t / 2, regardless of document length or how scattered the shingles are. This bound
determines the number of permutations. Every collision is then verified by computing the exact
containment in the whole document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
)

from tillworks.llm import arrays
from tillworks.llm.batches import Columns, sliced_udf, valid_text
from tillworks.llm.selection import unique_column_name
from tillworks.llm.words import split_normalised_words, shingles
from tillworks.operators.joins import lookup
from tillworks.operators.ordering import with_running_sums
from tillworks.runtime import store

# Index overhead of one item's signature, in equivalent bytes of item text.
_SIGNATURE_BYTES = 256
_MATCH_FIELDS = "matches array<struct<item_id long, containment double>>"


@dataclass(frozen=True)
class ContainmentRule:
    """Settings for matching benchmark items to documents by containment.

    A document matches if it contains at least a `threshold` fraction of the item's distinct
    `width`-word shingles. Case, punctuation and spacing are ignored. A text shorter than `width`
    words is a single shingle, so such an item matches only a document of exactly those words. Null
    and blank texts match nothing. The false negative probability at the threshold is below
    `miss_rate`. To bound the broadcast index, the benchmark is searched in blocks of `block_bytes`,
    with one pass over the documents per block.
    """

    width: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1 or not 0 < self.miss_rate < 1:
            raise ValueError(f"Not a containment rule: {self}")

    @property
    def permutations(self) -> int:
        return math.ceil(math.log(self.miss_rate) / math.log(1 - self.threshold / 2))


def detect_contamination(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Search every row of `docs` for the benchmark `items`, a table of `item_id` and `text`.

    Returns, per row, `doc_id`, `contaminated`, the highest verified `containment` (0 if no match)
    and `matches`: each matched `item_id` with its containment, sorted by id. Ids are passed
    through, even if null or duplicated, and a duplicate item is listed once. If `items` is empty,
    no document is contaminated.
    """
    with_matches = _with_matches(docs.select("doc_id", "text"), items, rule, "matches")
    return with_matches.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        sort_array(array_distinct("matches")).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the rows flagged by `detect_contamination`, leaving the rest unchanged."""
    matches_col = unique_column_name(docs, "matches")
    return (
        _with_matches(docs, items, rule, matches_col)
        .filter(size(matches_col) == 0)
        .drop(matches_col)
    )


class ItemIndex:
    """Index of one block of items, holding shingle sets and MinHash values by size partition."""

    def __init__(self, ids: pa.Array, texts: pa.Array, rule: ContainmentRule):
        self._ids, self._rule = ids, rule
        self._shingles, self._offsets = arrays.sort_unique_lists(
            *self._shingles_of(texts)
        )
        sizes = np.diff(self._offsets)
        item_indices = np.flatnonzero(sizes)
        window_sizes = np.int64(1) << np.frexp(sizes[item_indices])[1] - 1
        self._windows = np.unique(window_sizes).tolist()

        # Add the window size to each key to keep the partitions separate within one table.
        keys = np.concatenate(
            [
                np.minimum.reduceat(permuted, self._offsets[item_indices])
                + window_sizes.view(np.uint64)
                for permuted in self._permuted(self._shingles)
            ]
        )
        order = np.argsort(keys)
        is_bucket_start = arrays.run_starts(keys[order])
        self._keys = arrays.KeyIndex(keys[order[is_bucket_start]])
        self._bucket_offsets = np.append(np.flatnonzero(is_bucket_start), len(keys))
        self._bucket_items = np.tile(item_indices.astype(np.int32), rule.permutations)[
            order
        ]

    def search(self, texts: pa.Array) -> pa.ListArray:
        hashes, offsets = self._shingles_of(texts)
        counts = np.zeros(len(texts), np.int64)
        item_indices = []
        scores = []
        for doc, candidates in self._candidates(hashes, offsets):
            containment = self._containment(
                candidates, hashes[offsets[doc] : offsets[doc + 1]]
            )
            is_match = containment >= self._rule.threshold
            counts[doc] = is_match.sum()
            item_indices += candidates[is_match].tolist()
            scores += containment[is_match].tolist()
        matches = arrays.to_structs(
            item_id=self._ids.take(np.array(item_indices, np.int64)),
            containment=np.array(scores),
        )
        return arrays.to_lists(matches, arrays.lengths_to_offsets(counts))

    def _shingles_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_normalised_words(texts)
        return shingles(words.hashes(), words.offsets, self._rule.width)

    def _permuted(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        seeds = np.arange(1, self._rule.permutations + 1, dtype=np.uint64)
        return (
            hashes * multiplier for multiplier in arrays.mix64(seeds) | np.uint64(1)
        )

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each document with a MinHash collision, and its candidate items."""
        partitions = []
        for window_size in self._windows:
            window_counts = -(-np.diff(offsets) // window_size)
            doc = arrays.parent_indices(arrays.lengths_to_offsets(window_counts))
            partitions.append(
                (
                    window_size,
                    doc,
                    offsets[doc] + window_size * arrays.concat_ranges(0, window_counts),
                )
            )

        collisions = [np.zeros(0, np.int64)]
        for permuted in self._permuted(hashes):
            for window_size, doc, starts in partitions:
                hit, bucket = self._keys.find(
                    np.minimum.reduceat(permuted, starts) + window_size
                )
                collisions.append(doc[hit] << 32 | bucket)
        collisions = np.unique(np.concatenate(collisions))
        docs, doc_starts = np.unique(collisions >> 32, return_index=True)
        for doc, buckets in zip(
            docs.tolist(), np.split(collisions & 0xFFFFFFFF, doc_starts[1:])
        ):
            starts = self._bucket_offsets[buckets]
            positions = arrays.concat_ranges(
                starts, self._bucket_offsets[buckets + 1] - starts
            )
            yield doc, np.unique(self._bucket_items[positions])

    def _containment(
        self, item_indices: np.ndarray, doc_shingles: np.ndarray
    ) -> np.ndarray:
        starts = self._offsets[item_indices]
        sizes = self._offsets[item_indices + 1] - starts
        item_shingles = self._shingles[arrays.concat_ranges(starts, sizes)]
        doc_shingles = np.sort(doc_shingles)
        is_present = (
            doc_shingles[np.searchsorted(doc_shingles[:-1], item_shingles)]
            == item_shingles
        )
        return (
            arrays.segment_sums(
                is_present.astype(np.int64), arrays.lengths_to_offsets(sizes)
            )
            / sizes
        )


def _with_matches(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule, matches_col: str
) -> DataFrame:
    blocks = _split_into_blocks(items, rule.block_bytes)
    if len(blocks) == 1:
        return docs.withColumn(
            matches_col, _find_matches(_broadcast_index(blocks[0], rule))
        )

    digest = sha2("text", 256).alias("digest")
    block_results = []
    for block in blocks:
        index = _broadcast_index(block, rule)
        block_matches = docs.select(
            digest, explode(_find_matches(index)).alias(matches_col)
        )
        block_results.append(store(block_matches.distinct()))
        index.destroy()
    matches = (
        reduce(DataFrame.union, block_results)
        .groupBy("digest")
        .agg(collect_list(matches_col).alias(matches_col))
    )
    rows = docs.select("doc_id", digest, struct("*").alias("row"))
    joined = lookup(rows, store(matches), "digest", spread_by="doc_id")
    return joined.select("row.*", coalesce(matches_col, array()).alias(matches_col))


def _split_into_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = items.select(col("item_id").cast("long"), valid_text().alias("text"))
    items = items.filter("text is not null")
    item_bytes = octet_length("text") + _SIGNATURE_BYTES
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        return [items]
    cumulative = with_running_sums(
        items.distinct(), ["item_id", "text"], size=item_bytes
    )
    with_blocks = store(
        cumulative.withColumn("block", floor((col("running_size") - 1) / block_bytes))
    )
    block_ids = sorted(
        row.block for row in with_blocks.select("block").distinct().collect()
    )
    return [with_blocks.filter(col("block") == block_id) for block_id in block_ids]


def _broadcast_index(block: DataFrame, rule: ContainmentRule) -> Broadcast:
    ids, texts = (
        column.combine_chunks() for column in block["item_id", "text"].toArrow().columns
    )
    return block.sparkSession.sparkContext.broadcast(ItemIndex(ids, texts, rule))


def _find_matches(index: Broadcast) -> Column:
    def search(texts: pa.Array) -> Columns:
        return {"matches": index.value.search(texts)}

    return sliced_udf(search, _MATCH_FIELDS)(valid_text())["matches"]
