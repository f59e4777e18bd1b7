"""Split batches of texts into words and compute 64-bit word and n-gram hashes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_ASCII_PUNCTUATION = string.punctuation.encode()
_ASCII_PUNCTUATION_TO_SPACES = bytes.maketrans(
    _ASCII_PUNCTUATION, b" " * len(_ASCII_PUNCTUATION)
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in the UTF-8 buffer `data`. `offsets` groups the words by text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def heads(self, n_bytes: int) -> np.ndarray:
        """Return each word's first `n_bytes` bytes (at most eight) as a little-endian integer."""
        return self._load(self.starts, np.minimum(self.lengths, n_bytes))

    def tails(self, n_bytes: int) -> np.ndarray:
        lengths = np.minimum(self.lengths, n_bytes)
        return self._load(self.starts + self.lengths - lengths, lengths)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word, computed over all its bytes."""
        hashes = mix64(self.heads(8)) + self.lengths.view(np.uint64) * GOLDEN_GAMMA
        long_words = np.flatnonzero(self.lengths > 8)
        block_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, block_counts)
        byte_offsets = 8 * concat_ranges(1, block_counts)
        blocks = self._load(
            self.starts[word_indices] + byte_offsets,
            np.minimum(self.lengths[word_indices] - byte_offsets, 8),
        )
        hashes[long_words] += segment_sums(
            mix64(mix64(blocks) + byte_offsets.view(np.uint64)),
            lengths_to_offsets(block_counts),
        )
        return mix64(hashes)

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_windows[starts] & _LOW_BYTE_MASKS[lengths]


def split_words(texts: pa.Array, translation: bytes | None = None) -> WordSpans:
    """Split texts on ASCII whitespace (space and 0x09 to 0x0D). Null text yields no words."""
    texts = texts.cast(pa.string()).fill_null("")
    data, text_bounds = from_binary(pc.binary_join_element_wise("", texts, " "))
    data = np.frombuffer(data.tobytes().translate(translation) + b" " * 8, np.uint8)
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    transitions = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = transitions[::2] + 1
    return WordSpans(
        data,
        starts,
        transitions[1::2] - transitions[::2],
        np.searchsorted(starts, text_bounds),
    )


def split_lowercase_words(texts: pa.Array) -> WordSpans:
    """Split texts into words, lowercasing ASCII letters only."""
    return split_words(pc.ascii_lower(texts))


def split_normalised_words(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase words, treating Unicode punctuation and symbols as whitespace."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SYMBOL_PATTERN, " "
    )
    return split_words(normalised, _ASCII_PUNCTUATION_TO_SPACES)


def lag_within_lists(
    values: np.ndarray, offsets: np.ndarray, fill_value: int = 0
) -> np.ndarray:
    """Return the previous value within each list, or `fill_value` for a list's first element."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1][np.diff(offsets) > 0]] = fill_value
    return shifted


def ngram_hashes(tokens: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Hash the n-gram of `order` tokens ending at each token, truncated at the start of a text."""
    hashes = tokens
    for _ in range(order - 1):
        hashes = mix64(lag_within_lists(hashes, offsets) * GOLDEN_GAMMA + tokens)
    return hashes


def shingles(
    tokens: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-token shingles, in order, and their per-text offsets.

    A text shorter than `width` yields one shingle, or none if it has no tokens.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    ends = concat_ranges(offsets[1:] - counts, counts)
    return ngram_hashes(tokens, offsets, width)[ends], lengths_to_offsets(counts)
