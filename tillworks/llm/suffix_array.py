"""Find all occurrences of many short patterns in one text using a suffix array."""

import numpy as np

from tillworks.llm.arrays import concat_ranges, run_starts

# Symbols are 16-bit integers. Patterns must not use 0, which is reserved for padding, or this value.
MAX_SYMBOL = 0xFFFF


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first `depth` symbols.

    Generalises prefix doubling: each pass packs the ranks of several adjacent blocks into one sort
    key, which multiplies the sorted depth.
    """
    ranks, sorted_depth = symbols.astype(np.uint64), 1
    while True:
        rank_bits = max(int(ranks.max(initial=0)).bit_length(), 1)
        n_blocks = min(64 // rank_bits, -(-depth // sorted_depth))
        keys = np.zeros(len(ranks), np.uint64)
        for block in range(n_blocks):
            shifted_ranks = ranks[block * sorted_depth :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        if (sorted_depth := sorted_depth * n_blocks) >= depth:
            return order
        ranks[order] = np.cumsum(run_starts(keys[order]))


def find_occurrences(
    symbols: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pattern index and start offset of every match.

    `patterns` has one zero-padded row per pattern.
    """
    depth = patterns.shape[1]
    suffix_array = build_suffix_array(symbols, depth)
    # Big-endian encoding makes byte comparison match the lexicographic order of the symbols.
    row_dtype = f"S{2 * depth}"
    padded = np.append(symbols, np.zeros(depth, symbols.dtype)).astype(">u2")
    suffixes = np.ndarray(len(symbols), row_dtype, padded, strides=(2,))[suffix_array]
    lower_bounds, upper_bounds = (
        np.where(patterns > 0, patterns, padding).astype(">u2").view(row_dtype).ravel()
        for padding in (0, MAX_SYMBOL)
    )
    first_match = np.searchsorted(suffixes, lower_bounds)
    counts = np.searchsorted(suffixes, upper_bounds, side="right") - first_match
    return (
        np.repeat(np.arange(len(patterns)), counts),
        suffix_array[concat_ranges(first_match, counts)],
    )
