"""Compute corpus-wide occurrence counts for each document's n-grams.

The count table is as large as the corpus, so it is neither broadcast nor joined per word.
Documents are stored in chunks of a few megabytes. Each chunk pre-aggregates its n-grams and sends
each distinct one to the shard that owns its hash. Each shard sums the partial counts and returns
the totals to each chunk in request order. The number of shards scales with the corpus.

With millions of chunks each writing to millions of shards, each row would hold a single n-gram, and
a shard with a hot key would receive a request from every chunk. Above `FAN_OUT` shards, requests
are therefore routed through relays. A relay merges the requests from a group of senders for one
hash range, issues requests for narrower ranges just as a chunk would, and splits the responses
among its senders. At any scale, rows stay well batched and a task receives the same n-gram at most
a few thousand times.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from tillworks.llm import arrays
from tillworks.llm.batches import Columns, arrow_schema, flat_map_slices, record_batch
from tillworks.llm.words import split_lowercase_words
from tillworks.runtime import Materialiser, shuffle_partitions, staging

CHUNK_BYTES = 4 << 20
WORDS_PER_SHARD = 1_000_000
# A chunk split into this many requests still has about 80 n-grams per request.
FAN_OUT = 8192

_CHUNK_FIELDS = (
    "part int, n_docs long, n_words long, doc_ids array<long>, "
    "lengths binary, vocabulary binary, words binary"
)
_REQUEST_FIELDS = "chunk long, shard int, is_apart boolean, keys binary, counts binary"
_ANSWER_FIELDS = (
    "chunk long, shard int, totals binary, elsewhere binary, n_distinct long"
)
# A relay's outgoing requests, plus routing rows that index each sender's keys into the merged keys.
_RELAY_FIELDS = f"{_REQUEST_FIELDS}, relay long, n_keys long, places binary"


@dataclass(frozen=True)
class CorpusChunk:
    """Complete documents from one corpus `part`, stored as word hashes delimited by `offsets`."""

    part: int
    doc_ids: pa.Array
    words: np.ndarray
    offsets: np.ndarray


# Returns a chunk's distinct n-gram hashes in ascending order, and the count for each.
ChunkCounter = Callable[[CorpusChunk], tuple[np.ndarray, np.ndarray]]


def build_word_chunks(docs: DataFrame) -> DataFrame:
    """Pack rows of `doc_id`, `text` and an integer `part` into chunks.

    Materialise the result to keep the generated chunk IDs stable.
    """
    chunks = flat_map_slices(docs, _pack_chunks, _CHUNK_FIELDS, CHUNK_BYTES)
    return chunks.withColumn("chunk", monotonically_increasing_id())


def compute_corpus_totals(
    chunks: DataFrame,
    counter: ChunkCounter,
    n_words: int,
    park: Materialiser,
    set_apart: int | None = None,
) -> DataFrame:
    """Return the shard responses for all chunks, materialised with `park`, for `map_with_totals`.

    In addition to `totals`, chunks in the `set_apart` part receive `elsewhere`, the totals across
    all other parts. `n_distinct` sums to the number of distinct n-grams with a positive total.
    """
    partitions = shuffle_partitions(chunks.sparkSession)
    hop_ranges = _plan_hop_ranges(
        partitions * (n_words // (partitions * WORDS_PER_SHARD) + 1)
    )

    def build_chunk_requests(row: pa.RecordBatch) -> Iterator[Columns]:
        chunk = _unpack_chunk(row)
        yield _build_requests(
            row["chunk"][0].as_py(),
            chunk.part == set_apart,
            *counter(chunk),
            hop_ranges[0],
        )

    requests = flat_map_slices(
        chunks, build_chunk_requests, _REQUEST_FIELDS, limit=1, sized_by="lengths"
    )
    with staging(chunks.sparkSession) as materialise_temp:
        return park(_resolve_requests(requests, hop_ranges, materialise_temp))


def map_with_totals(
    chunks: DataFrame,
    totals: Sequence[DataFrame],
    func: Callable[[CorpusChunk, list[np.ndarray]], Columns],
    fields: str,
) -> DataFrame:
    """Apply `func` to each chunk and its n-gram totals, passing one array per table in `totals`."""
    schema = arrow_schema(fields)
    table_ids = range(len(totals))
    labelled_totals = [
        table.select("chunk", lit(table_id).alias("table"), "shard", "totals")
        for table_id, table in enumerate(totals)
    ]

    def process_chunk(row: pa.Table, responses: pa.Table) -> pa.Table:
        if not len(row):
            return schema.empty_table()
        responses = responses.sort_by("shard")
        counts = [
            responses.filter(pc.equal(responses["table"], i))["totals"]
            for i in table_ids
        ]
        columns = func(
            _unpack_chunk(row), [arrays.from_varints(column) for column in counts]
        )
        return pa.Table.from_batches([record_batch(columns, schema)])

    responses = reduce(DataFrame.unionByName, labelled_totals).groupBy("chunk")
    return (
        chunks.groupBy("chunk").cogroup(responses).applyInArrow(process_chunk, fields)
    )


def _plan_hop_ranges(n_shards: int) -> list[int]:
    """Return the number of hash ranges at each hop. The last hop has one range per shard."""
    n_hops = next(n_hops for n_hops in count(1) if FAN_OUT**n_hops >= n_shards)
    return [math.ceil(n_shards ** (hop / n_hops)) for hop in range(1, n_hops)] + [
        n_shards
    ]


def _build_requests(
    sender_id: int, is_apart: bool, keys: np.ndarray, counts: np.ndarray, n_ranges: int
) -> Columns:
    """Partition ascending keys and their counts into one request row per non-empty hash range."""
    shard_ids = (keys >> 32) * np.uint64(n_ranges) >> 32
    starts = np.flatnonzero(arrays.run_starts(shard_ids))
    offsets = np.append(starts, len(keys))
    return {
        "chunk": np.full(len(starts), sender_id),
        "shard": shard_ids[starts].astype(np.int32),
        "is_apart": np.full(len(starts), is_apart),
        "keys": arrays.to_binary(keys, offsets),
        "counts": arrays.to_varints(counts, offsets),
    }


def _resolve_requests(
    requests: DataFrame, hop_ranges: Sequence[int], park: Materialiser
) -> DataFrame:
    """Return one response per request, routing through a relay at every hop except the last."""
    n_ranges, *next_ranges = hop_ranges
    if not next_ranges:
        return _answers_of_shards(requests)
    sender_group = pmod(xxhash64("chunk"), lit(math.ceil(hop_ranges[-1] / n_ranges)))
    relay_id = (sender_group * n_ranges + col("shard")) * 2 + col("is_apart").cast(
        "int"
    )
    relay_df = park(
        _merge_requests_by_relay(requests.withColumn("relay", relay_id), next_ranges[0])
    )
    routing_df = relay_df.filter("relay is not null").select(
        "relay", "chunk", "shard", "n_keys", "places"
    )
    merged_requests = relay_df.filter("relay is null").select(*requests.columns)
    return _split_relay_responses(
        routing_df, _resolve_requests(merged_requests, next_ranges, park)
    )


def _answers_of_shards(requests: DataFrame) -> DataFrame:
    schema = arrow_schema(_ANSWER_FIELDS)

    def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
        keys, offsets = arrays.from_binary(shard_requests["keys"], np.uint64)
        counts = arrays.from_varints(shard_requests["counts"])
        _, key_indices = np.unique(keys, return_inverse=True)
        totals = np.bincount(key_indices, counts).astype(np.int64)
        is_apart = np.repeat(shard_requests["is_apart"].to_numpy(), np.diff(offsets))
        other_totals = np.bincount(key_indices, counts * ~is_apart).astype(np.int64)[
            key_indices[is_apart]
        ]
        encoded_totals = [
            arrays.to_varints(totals[key_indices], offsets),
            arrays.to_varints(
                other_totals, arrays.lengths_to_offsets(is_apart)[offsets]
            ),
        ]
        return _build_response(
            shard_requests, encoded_totals, np.count_nonzero(totals), schema
        )

    by_shard = requests.repartitionById(
        shuffle_partitions(requests.sparkSession), "shard"
    )
    return by_shard.groupBy("shard").applyInArrow(aggregate_shard, _ANSWER_FIELDS)


def _merge_requests_by_relay(requests: DataFrame, n_ranges: int) -> DataFrame:
    schema = arrow_schema(_RELAY_FIELDS)

    def merge_requests(relay_requests: pa.Table) -> pa.Table:
        keys, offsets = arrays.from_binary(relay_requests["keys"], np.uint64)
        keys, key_indices = np.unique(keys, return_inverse=True)
        counts = np.bincount(
            key_indices, arrays.from_varints(relay_requests["counts"])
        ).astype(np.int64)
        relay_id, is_apart = (
            relay_requests[name][0].as_py() for name in ("relay", "is_apart")
        )
        routing = {name: relay_requests[name] for name in ("relay", "chunk", "shard")}
        routing |= {
            "n_keys": np.diff(offsets),
            "places": arrays.to_varints(key_indices, offsets),
        }
        tables = [
            pa.table(_build_requests(relay_id, is_apart, keys, counts, n_ranges)),
            pa.table(routing),
        ]
        return (
            pa.concat_tables(tables, promote_options="default")
            .select(schema.names)
            .cast(schema)
        )

    return requests.groupBy("relay").applyInArrow(merge_requests, _RELAY_FIELDS)


def _split_relay_responses(notes: DataFrame, responses_df: DataFrame) -> DataFrame:
    schema = arrow_schema(_ANSWER_FIELDS)

    def split_responses(routing: pa.Table, responses: pa.Table) -> pa.Table:
        responses, key_indices = responses.sort_by("shard"), arrays.from_varints(
            routing["places"]
        )
        offsets = arrays.lengths_to_offsets(routing["n_keys"].to_numpy())

        def split_by_sender(name: str) -> pa.Array:
            if len(totals := arrays.from_varints(responses[name])):
                return arrays.to_varints(totals[key_indices], offsets)
            return pa.repeat(b"", len(routing))

        encoded_totals = [split_by_sender("totals"), split_by_sender("elsewhere")]
        return _build_response(
            routing, encoded_totals, pc.sum(responses["n_distinct"]).as_py(), schema
        )

    cogrouped = notes.groupBy("relay").cogroup(responses_df.groupBy("chunk"))
    return cogrouped.applyInArrow(split_responses, _ANSWER_FIELDS)


def _build_response(
    requests: pa.Table, packed: list[pa.Array], n_distinct: int, schema: pa.Schema
) -> pa.Table:
    distinct_counts = np.zeros(len(requests), np.int64)
    distinct_counts[0] = n_distinct
    return pa.table(
        [requests["chunk"], requests["shard"], *packed, distinct_counts], schema=schema
    )


def _pack_chunks(batch: pa.RecordBatch) -> Iterator[Columns]:
    for part in pc.unique(batch["part"]).to_pylist():
        docs = batch.filter(pc.equal(batch["part"], part))
        words = split_lowercase_words(docs["text"])
        hashes, word_indices, counts = np.unique(
            words.hashes(), return_inverse=True, return_counts=True
        )
        # Assign the lowest IDs to the most frequent words to minimise the varint-encoded size.
        frequency_order = np.argsort(-counts, kind="stable")
        yield {
            "part": [part],
            "n_docs": [len(docs)],
            "n_words": [len(word_indices)],
            "doc_ids": arrays.to_lists(docs["doc_id"], [0, len(docs)]),
            "lengths": arrays.to_varints(np.diff(words.offsets), [0, len(docs)]),
            "vocabulary": arrays.to_binary(hashes[frequency_order], [0, len(hashes)]),
            "words": arrays.to_varints(
                np.argsort(frequency_order)[word_indices], [0, len(word_indices)]
            ),
        }


def _unpack_chunk(row: pa.RecordBatch | pa.Table) -> CorpusChunk:
    vocabulary, _ = arrays.from_binary(row["vocabulary"], np.uint64)
    return CorpusChunk(
        part=row["part"][0].as_py(),
        doc_ids=row["doc_ids"][0].values,
        words=vocabulary[arrays.from_varints(row["words"])],
        offsets=arrays.lengths_to_offsets(arrays.from_varints(row["lengths"])),
    )
