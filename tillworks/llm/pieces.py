"""SentencePiece encoding by suffix-array matching, and decoding.

A task concatenates the distinct words of a batch of documents and builds their suffix array. A
binary search for every piece gives the range of its occurrences, each of which is a lattice edge
from its start to its end. The edges are sorted by position and relaxed from left to right.

The scores of a BPE model are merge ranks, so the highest-scoring path is not its encoding. The
encoding is the unique path on which no merge would cross the boundary between adjacent pieces. An
edge is therefore relaxed only if it passes that check against the preceding piece, and the token
ids exactly match those of the reference encoder.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillworks.llm import arrays
from tillworks.llm.batches import Columns, sliced_udf, slice_by_size, valid_text
from tillworks.llm.piece_model import NO_MERGE, SPACE_MARK, PieceModel
from tillworks.llm.suffix_array import find_occurrences

# Large batches benefit more from word deduplication; small lattices fit in the CPU cache.
_BATCH_BYTES = 4 << 20
_LATTICE_BYTES = 1 << 18
_TOKENS_AT_ONCE = 1 << 19
_LINE_FEED, _SPACE = b"\n "


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each document, returning `doc_id`, `token_ids`, `n_tokens` and a `round_trip` flag.

    No BOS or EOS token is added, and out-of-vocabulary characters fall back to bytes. Tokens decode
    to the original text (`round_trip`) unless it contains `SPACE_MARK`, which decodes as a space.
    Null and empty texts have no tokens and pass the check. Null or duplicate ids pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batch(texts: pa.Array) -> Columns:
        texts = texts.cast(pa.string()).fill_null("")
        tokens = encode(texts, broadcast_model.value)
        return {
            "token_ids": tokens,
            "n_tokens": tokens.value_lengths(),
            "round_trip": pc.equal(decode(tokens, broadcast_model.value), texts),
        }

    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    encoded = sliced_udf(encode_batch, schema, _BATCH_BYTES)(valid_text())
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode rows of `doc_id` and `token_ids` into `doc_id` and `text`.

    A null list decodes to an empty string. Control tokens are skipped, null and out-of-vocabulary
    ids decode as the unknown token, and invalid UTF-8 becomes the replacement character.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def decode_batch(tokens: pa.Array) -> Columns:
        return {"text": decode(tokens, broadcast_model.value)}

    decoded = sliced_udf(
        decode_batch, "text string", _TOKENS_AT_ONCE, pc.list_value_length
    )("token_ids")
    return encoded.select("doc_id", decoded["text"].alias("text"))


def encode(texts: pa.StringArray, model: PieceModel) -> pa.ListArray:
    """Encode texts as lists of token ids. The input must not contain nulls."""
    prefixed = pc.binary_join_element_wise(
        "", pc.replace_substring(texts, SPACE_MARK, " "), " "
    )
    data, text_offsets = arrays.from_binary(
        pc.if_else(pc.equal(texts, ""), "", prefixed)
    )
    # Splitting here is safe: no piece contains a line feed, or a space after a non-space.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE) | (
        data[:-1] == _LINE_FEED
    )
    is_boundary[:-1] |= data == _LINE_FEED
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = arrays.to_binary(data, word_offsets).dictionary_encode()

    slices = slice_by_size(pc.binary_length(words.dictionary), _LATTICE_BYTES)
    encoded = [
        _encode_words(words.dictionary[batch_slice], model) for batch_slice in slices
    ]
    tokens = (
        pa.chunked_array(encoded, pa.list_(pa.int32()))
        .combine_chunks()
        .take(words.indices)
    )
    token_offsets = arrays.lengths_to_offsets(tokens.value_lengths().to_numpy())
    return arrays.to_lists(
        tokens.flatten(), token_offsets[np.searchsorted(word_offsets, text_offsets)]
    )


def decode(tokens: pa.ListArray, model: PieceModel) -> pa.StringArray:
    texts = []
    for batch_slice in slice_by_size(pc.list_value_length(tokens), _TOKENS_AT_ONCE):
        ids = tokens[batch_slice].flatten().fill_null(model.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
        data, token_offsets = arrays.from_binary(model.surfaces.take(ids))
        text_offsets = token_offsets[
            arrays.lengths_to_offsets(
                tokens[batch_slice].value_lengths().fill_null(0).to_numpy()
            )
        ]
        starts, ends = text_offsets[:-1].copy(), text_offsets[1:]
        # Strip the leading space added during encoding.
        non_empty = np.flatnonzero(starts < ends)
        first_tokens = (
            np.searchsorted(token_offsets, starts[non_empty], side="right") - 1
        )
        starts[non_empty] += model.starts_word[ids[first_tokens]]
        texts += [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in zip(starts, ends)
        ]
    return pa.array(texts, pa.string())


def _encode_words(words: pa.BinaryArray, model: PieceModel) -> pa.ListArray:
    data, word_offsets = arrays.from_binary(
        pc.binary_join_element_wise(words, b"", b"\n")
    )
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    symbols = model.symbol_of[code_points]
    pieces, starts = _best_path(symbols, model)

    # Store each token id at its first byte. The line feeds separating words produce no tokens.
    is_first_byte = data & 0xC0 != 0x80
    is_unknown = (symbols == 0)[np.cumsum(is_first_byte) - 1]
    ids = np.where(is_unknown, model.byte_ids[data], -1)
    ids[np.flatnonzero(is_first_byte)[starts]] = model.ids[pieces]
    ids[word_offsets[1:] - 1] = -1
    return arrays.to_lists(
        ids[ids >= 0], arrays.lengths_to_offsets(ids >= 0)[word_offsets]
    )


def _best_path(symbols: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Return the pieces of the BPE encoding and their start offsets, skipping unknown symbols."""
    pieces, starts = find_occurrences(symbols, model.patterns)
    ends = starts + model.sizes[pieces]
    n_nodes = len(symbols) + 1
    span_ranks = np.full((model.patterns.shape[1] + 2, n_nodes), NO_MERGE, np.int32)
    span_ranks[ends - starts, starts] = model.ranks[pieces]

    # Nodes that no edge spans split the lattice into independent segments, processed in lockstep.
    coverage_deltas = np.bincount(starts + 1, minlength=n_nodes) - np.bincount(
        ends, minlength=n_nodes
    )
    is_boundary = np.cumsum(coverage_deltas) == 0
    segment_start = np.maximum.accumulate(np.arange(n_nodes) * is_boundary)
    relative_ends = (ends - segment_start[starts]) * model.can_arise[pieces]
    relative_ends = relative_ends.astype(
        np.min_scalar_type(relative_ends.max(initial=0))
    )
    order = np.argsort(relative_ends, kind="stable")
    pieces = pieces[order]
    starts = starts[order]
    edge_offsets = np.cumsum(np.bincount(relative_ends))

    last_piece = np.full(n_nodes, -1)
    for lo, hi in zip(edge_offsets, edge_offsets[1:]):
        piece, start = pieces[lo:hi], starts[lo:hi]
        is_valid = is_boundary[start]
        interior = np.flatnonzero(~is_valid)
        split_points = start[interior]
        is_valid[interior] = _is_valid_token_pair(
            last_piece[split_points], piece[interior], split_points, span_ranks, model
        )
        last_piece[start[is_valid] + model.sizes[piece[is_valid]]] = piece[is_valid]

    on_path = np.zeros(n_nodes, bool)
    nodes = np.flatnonzero(is_boundary & (last_piece >= 0))
    while len(nodes):
        on_path[nodes] = True
        nodes = nodes - model.sizes[last_piece[nodes]]
        nodes = nodes[~is_boundary[nodes]]
    pieces = last_piece[on_path]
    return pieces, np.flatnonzero(on_path) - model.sizes[pieces]


def _is_valid_token_pair(
    left: np.ndarray,
    right: np.ndarray,
    split_points: np.ndarray,
    span_ranks: np.ndarray,
    model: PieceModel,
) -> np.ndarray:
    """Check whether two adjacent pieces are fully formed before any merge crosses their boundary.

    Their merge histories are replayed together, lowest rank first, with ties broken left to right.
    """
    is_valid = np.zeros(len(left), bool)
    pending = np.arange(len(left))
    n_steps, (n_sizes, n_nodes) = model.merge_ranks.shape[1], span_ranks.shape
    left, right = left * n_steps, right * n_steps
    while len(pending):
        left_size = model.last_sizes.take(left)
        merged_size = np.minimum(
            left_size + model.first_sizes.take(right), n_sizes - 1, dtype=np.int64
        )
        cross_rank = span_ranks.take(merged_size * n_nodes + split_points - left_size)
        left_rank = model.merge_ranks.take(left)
        right_rank = model.merge_ranks.take(right)
        left_first = left_rank <= right_rank
        can_advance = np.where(
            left_first, left_rank <= cross_rank, right_rank < cross_rank
        )
        is_done = left_first & (left_rank == NO_MERGE)
        is_valid[pending[can_advance & is_done]] = True
        remaining = np.flatnonzero(can_advance & ~is_done)
        left = (left + left_first)[remaining]
        right = (right + ~left_first)[remaining]
        pending = pending[remaining]
        split_points = split_points[remaining]
    return is_valid
