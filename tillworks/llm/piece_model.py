"""Array representation of a SentencePiece model's vocabulary."""

import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece

from tillworks.llm.suffix_array import MAX_SYMBOL

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
NO_MERGE = np.iinfo(np.int32).max

# Detects any normalisation other than escaping spaces and adding a leading space.
_NORMALISATION_PROBE = " A\N{LATIN SMALL LIGATURE FI}  e\N{COMBINING ACUTE ACCENT}\t\n "


def resolve_tokenizer_path(name: str) -> str:
    """Resolve `name` relative to TOKENIZER_DIR. Absolute paths are returned unchanged."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with text pieces indexed in sort order; `ids` maps them to token ids.

    A piece's merge history records how it is built from its characters: before merge `step`, its
    first and last parts have `first_sizes[piece, step]` and `last_sizes[piece, step]` characters,
    and that merge has rank `merge_ranks[piece, step]`. Lower ranks merge first.
    """

    symbol_of: np.ndarray
    patterns: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray
    ranks: np.ndarray
    can_arise: np.ndarray
    merge_ranks: np.ndarray
    first_sizes: np.ndarray
    last_sizes: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    surfaces: pa.BinaryArray
    starts_word: np.ndarray


def load_piece_model(name: str) -> PieceModel:
    """Load a word-bounded, lossless BPE model with byte fallback; raise ValueError otherwise."""
    processor = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(name)
    )
    all_ids = range(processor.get_piece_size())
    surfaces, piece_to_id, byte_to_id = [], {}, {}
    for token_id in all_ids:
        piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
        if processor.is_byte(token_id):
            byte_to_id[value := int(piece[1:-1], 16)] = token_id
            surfaces.append(bytes([value]))
        elif processor.is_control(token_id) or processor.is_unknown(token_id):
            surfaces.append(processor.decode([token_id]).encode())
        else:
            piece_to_id[piece] = token_id
            surfaces.append(piece.encode())

    pieces = sorted(piece_to_id)
    alphabet = sorted(set("".join(piece_to_id)))
    if (
        len(byte_to_id) < 256
        or len(alphabet) >= MAX_SYMBOL
        or not piece_to_id.keys() >= set(alphabet)
        or processor.normalize(_NORMALISATION_PROBE)
        != f" {_NORMALISATION_PROBE}".replace(" ", SPACE_MARK)
        or any(re.search("[^ ] |\n", piece) for piece in pieces)
        or not all(
            processor.get_score(token_id).is_integer()
            for token_id in piece_to_id.values()
        )
    ):
        raise ValueError(
            f"{name} is not a word-bounded, lossless BPE model with byte fallback."
        )

    _, ranks = np.unique(
        [-processor.get_score(piece_to_id[piece]) for piece in pieces],
        return_inverse=True,
    )
    piece_to_rank = dict(zip(pieces, ranks.tolist()))
    max_length = max(map(len, pieces))
    histories = np.full((len(pieces), max_length, 3), (NO_MERGE, 0, 0), np.int32)
    for index, piece in enumerate(pieces):
        history = _build_merge_history(piece, piece_to_rank)
        histories[index, : len(history)] = history
    merge_ranks, first_sizes, last_sizes = np.moveaxis(histories, 2, 0)

    symbol_table = np.zeros(0x110000, np.uint16)
    symbol_table[[ord(character) for character in alphabet]] = np.arange(
        1, len(alphabet) + 1
    )
    sizes = np.array([len(piece) for piece in pieces])
    code_points = (
        np.array(pieces, f"U{max_length}").view(np.uint32).reshape(-1, max_length)
    )
    return PieceModel(
        symbol_of=symbol_table,
        patterns=symbol_table[code_points] * (np.arange(max_length) < sizes[:, None]),
        sizes=sizes,
        ids=np.array([piece_to_id[piece] for piece in pieces], np.int32),
        ranks=ranks.astype(np.int32),
        can_arise=first_sizes.max(axis=1) == sizes,
        merge_ranks=merge_ranks.copy(),
        first_sizes=first_sizes.astype(np.int16),
        last_sizes=last_sizes.astype(np.int16),
        byte_ids=np.array([byte_to_id[value] for value in range(256)], np.int32),
        unknown_id=processor.unk_id(),
        surfaces=pa.array(surfaces, pa.binary()),
        starts_word=np.isin(
            all_ids, [piece_to_id[piece] for piece in pieces if piece[0] == " "]
        ),
    )


def _build_merge_history(
    piece: str, piece_to_rank: dict[str, int]
) -> list[tuple[int, int, int]]:
    parts, history = list(piece), []
    while True:
        ranks = [
            piece_to_rank.get(left + right, NO_MERGE)
            for left, right in zip(parts, parts[1:])
        ]
        rank = min(ranks, default=NO_MERGE)
        history.append((rank, len(parts[0]), len(parts[-1])))
        if rank == NO_MERGE:
            return history
        index = ranks.index(rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
