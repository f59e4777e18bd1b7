"""Test the NumPy kernels against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import shingle_set, tokenize
from tillworks.llm import arrays
from tillworks.llm.block_max import BlockMaxIndex, Vectors
from tillworks.llm.suffix_array import find_occurrences
from tillworks.llm.words import split_lowercase_words, shingles

property_settings = settings(deadline=None, derandomize=True)
TEXTS = st.lists(
    st.none() | st.text("aAbé\0 \n\x1c", max_size=40) | st.text("ab", min_size=9)
)


@property_settings
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_varint_round_trip(lists):
    values = np.array([value for numbers in lists for value in numbers], np.int64)
    packed = arrays.to_varints(
        values, arrays.lengths_to_offsets([len(numbers) for numbers in lists])
    )
    assert [
        arrays.from_varints(packed[n : n + 1]).tolist() for n in range(len(lists))
    ] == lists


@property_settings
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = split_lowercase_words(pa.array(texts, pa.string()))
    words = [word for text in texts for word in tokenize(text)]
    assert np.diff(actual.offsets).tolist() == [len(tokenize(text)) for text in texts]
    assert (
        len(set(zip(words, actual.hashes())))
        == len(set(words))
        == len(set(actual.hashes()))
    )


@property_settings
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_reference(texts, width):
    words = split_lowercase_words(pa.array(texts, pa.string()))
    values, offsets = arrays.sort_unique_lists(
        *shingles(words.hashes(), words.offsets, width)
    )
    actual = [set(values[start:end]) for start, end in zip(offsets, offsets[1:])]
    expected = [shingle_set(tokenize(text), width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@property_settings
@given(st.text("\0abĀ", min_size=1), st.lists(st.text("abĀ", min_size=1, max_size=12)))
def test_suffix_array_finds_all_occurrences(text, patterns):
    text *= 3
    padded = np.array(patterns, "U12").view(np.uint32).reshape(-1, 12)
    occurrences = find_occurrences(np.array([*map(ord, text)], np.uint16), padded)
    assert sorted(zip(*occurrences)) == [
        (pattern_idx, start)
        for pattern_idx, pattern in enumerate(patterns)
        for start in range(len(text))
        if text.startswith(pattern, start)
    ]


def test_block_max_search_prunes_blocks_and_returns_exact_top_k(monkeypatch):
    rng, visited_blocks = np.random.default_rng(0), []

    def to_sparse(dense):
        rows, terms = np.nonzero(dense)
        return Vectors(
            terms,
            dense[rows, terms],
            arrays.lengths_to_offsets((dense > 0).sum(axis=1)),
        )

    # Small integer weights produce many exact ties.
    vectors, queries = (
        rng.integers(1, 4, (count, 40)) * (rng.random((count, 40)) < 0.05) * 1.0
        for count in (3000, 200)
    )
    index = BlockMaxIndex(to_sparse(vectors), 40)
    original = index._products
    monkeypatch.setattr(
        index,
        "_products",
        lambda *args: visited_blocks.extend(args[1]) or original(*args),
    )
    nearest, scores = index.search(to_sparse(queries), 5)

    dot_products = queries @ vectors.T
    top_k = np.argsort(-dot_products, axis=1, kind="stable")[:, :5]
    assert (scores == np.take_along_axis(dot_products, top_k, 1)).all()
    assert (nearest == np.where(scores > 0, top_k, -1)).all()
    assert len(visited_blocks) < 0.8 * 200 * 47
