"""Count a document's tokens by field or section, encoding the whole text once.

Encoding each part separately gives wrong counts, because tokenisation changes at the boundaries.
Instead, each token's character span is joined with the section intervals.
"""

import base64
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, length, lit, struct

from tillworks.llm import arrays
from tillworks.llm.batches import Columns, sliced_udf, valid_text
from tillworks.llm.piece_model import resolve_tokenizer_path

# Pre-tokenisation regex for byte-level BPE vocabularies of the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each rule maps a token's first and last character offsets to the one that determines its section.
ATTRIBUTION_RULES = {
    "first": lambda first, last: first,
    "middle": lambda first, last: (first + last) // 2,
    "last": lambda first, last: last,
}

_SECTIONS_TYPE = "array<struct<name string, start long, end long>>"
_COUNT_FIELDS = (
    "n_tokens long, n_crossing long, n_unassigned long, "
    "sections array<struct<name string, start long, end long, n_tokens long>>"
)


class RankTokenizer:
    """A byte-level BPE tokenizer loaded from a file of base64 tokens and their ranks."""

    def __init__(self, name: str, pattern: str = SPLIT_PATTERN):
        lines = map(
            bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
        )
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._pattern = pattern
        self._sizes = np.zeros(max(self._ranks.values()) + 1, np.int32)
        self._sizes[list(self._ranks.values())] = [len(token) for token in self._ranks]

    def __getstate__(self) -> dict:
        return {name: vars(self)[name] for name in ("_ranks", "_pattern", "_sizes")}

    def token_sizes(self, text: str) -> np.ndarray:
        """Return the byte length of each token in `text`."""
        try:
            return self._sizes[
                self._splitting.encode_to_numpy(text, disallowed_special=())
            ]
        except ValueError:
            # The built-in splitter overflows its stack on runs of about a million similar characters.
            words = regex.findall(self._pattern, text)
            return np.concatenate(
                [self._sizes[self._whole.encode_ordinary(w)] for w in words]
            )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(self._pattern)

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def count_tokens(
    docs: DataFrame,
    tokenizer: RankTokenizer,
    sections: Column | None = None,
    rule: str = "middle",
) -> DataFrame:
    """Encode each row's text once and attribute its tokens to its sections.

    `sections` is an array of (name, start, end) with zero-based, end-exclusive character offsets.
    By default each line, including its line feed, is a section named by its one-based line number.
    A token belongs to the sections that contain its `first`, `middle` or `last` character,
    depending on `rule`. If a token spans two sections, `middle` picks the one with the larger
    overlap, or the earlier one on a tie.

    Returns per row `doc_id`, `n_tokens`, `n_crossing` (tokens that cross a section boundary),
    `n_unassigned` (tokens in no section) and the `sections`, each with its `n_tokens`.

    Null text is treated as empty. Sections are clipped to the text; one that is null, reversed or
    missing a bound is empty. Tokens in overlapping sections count towards each of them. Ids are
    passed through unchanged, even if null or duplicated.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ATTRIBUTION_RULES)}.")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count_batch(
        texts: pa.Array, batch_sections: pa.ListArray | None = None
    ) -> Columns:
        texts = texts.fill_null("")
        return _attribute_tokens(
            texts,
            _line_sections(texts) if batch_sections is None else batch_sections,
            broadcast_tokenizer.value,
            rule,
        )

    inputs = (
        [valid_text()]
        if sections is None
        else [valid_text(), sections.cast(_SECTIONS_TYPE)]
    )
    token_counts = docs.select(
        "doc_id", sliced_udf(count_batch, _COUNT_FIELDS)(*inputs).alias("counts")
    )
    return token_counts.select("doc_id", "counts.*")


def count_field_tokens(
    records: DataFrame,
    fields: Sequence[str],
    tokenizer: RankTokenizer,
    separator: str = "\n",
    rule: str = "middle",
) -> DataFrame:
    """Run `count_tokens` on `fields` concatenated with `separator`, with one section per field.

    Separators belong to no section. Null values are treated as empty strings.
    """
    values = [
        valid_text(coalesce(col(field).cast("string"), lit(""))) for field in fields
    ]
    spans, start = [], lit(0)
    for field, value in zip(fields, values):
        end = start + length(value)
        spans.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = concat_ws(separator, *values)
    docs = records.select("doc_id", text.alias("text"), array(*spans).alias("spans"))
    return count_tokens(docs, tokenizer, col("spans"), rule)


def _byte_to_char_offsets(data: np.ndarray) -> np.ndarray:
    """Map each byte offset in UTF-8 data to the number of characters that start before it."""
    return arrays.lengths_to_offsets(data & 0xC0 != 0x80)


def _line_sections(texts: pa.Array) -> pa.ListArray:
    data, text_bounds = arrays.from_binary(texts)
    char_offsets = _byte_to_char_offsets(data)
    line_bounds = np.union1d(np.flatnonzero(data == ord("\n")) + 1, text_bounds)
    offsets = np.searchsorted(line_bounds, text_bounds)
    text_starts = char_offsets[text_bounds[arrays.parent_indices(offsets)]]
    lines = arrays.to_structs(
        name=pa.array(arrays.concat_ranges(1, np.diff(offsets))).cast(pa.string()),
        start=char_offsets[line_bounds[:-1]] - text_starts,
        end=char_offsets[line_bounds[1:]] - text_starts,
    )
    return arrays.to_lists(lines, offsets)


def _attribute_tokens(
    texts: pa.Array, sections: pa.ListArray, tokenizer: RankTokenizer, rule: str
) -> Columns:
    """Interval-join tokens to sections using character offsets into the concatenated texts."""
    data, text_bounds = arrays.from_binary(texts)
    char_offsets = _byte_to_char_offsets(data)
    token_sizes = [tokenizer.token_sizes(text) for text in texts.to_pylist()]
    token_offsets = arrays.lengths_to_offsets([len(sizes) for sizes in token_sizes])
    token_bounds = arrays.lengths_to_offsets(np.concatenate(token_sizes))
    # A token that contains only part of a multi-byte character still spans that character.
    first_char = char_offsets[token_bounds[:-1] + 1] - 1
    last_char = char_offsets[token_bounds[1:]] - 1

    section_offsets = arrays.lengths_to_offsets(
        sections.value_lengths().fill_null(0).to_numpy()
    )
    text_indices = arrays.parent_indices(section_offsets)
    text_starts = char_offsets[text_bounds][text_indices]
    text_lengths = np.diff(char_offsets[text_bounds])[text_indices]
    names, starts, ends = sections.flatten().flatten()
    has_start = starts.is_valid().to_numpy(zero_copy_only=False)
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, text_lengths)
    ends = np.clip(ends.fill_null(0).to_numpy() * has_start, starts, text_lengths)

    section_bounds = np.stack([text_starts + starts, text_starts + ends])
    start_token, end_token = np.searchsorted(
        ATTRIBUTION_RULES[rule](first_char, last_char), section_bounds
    )
    coverage_deltas = np.bincount(
        start_token, minlength=len(token_bounds)
    ) - np.bincount(end_token, minlength=len(token_bounds))
    is_unassigned = np.cumsum(coverage_deltas)[:-1] == 0
    section_bounds = section_bounds[:, starts < ends].ravel()
    next_token = np.searchsorted(last_char, section_bounds)
    crossing_tokens = np.unique(
        next_token[np.append(first_char, char_offsets[-1])[next_token] < section_bounds]
    )
    section_counts = arrays.to_structs(
        name=names, start=starts, end=ends, n_tokens=end_token - start_token
    )
    return {
        "n_tokens": np.diff(token_offsets),
        "n_crossing": np.diff(np.searchsorted(crossing_tokens, token_offsets)),
        "n_unassigned": arrays.segment_sums(
            is_unassigned.astype(np.int64), token_offsets
        ),
        "sections": arrays.to_lists(section_counts, section_offsets),
    }
