"""Banded bit-parallel edit distance as a SQL expression (Myers 1999, Hyyrö 2003).

Strings are encoded as UTF-32, which allows constant-time access to any character.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    call_function,
    encode,
    getbit,
    least,
    lit,
    log2,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substr,
    transform,
    when,
)

# The band of 2 * limit + 1 diagonals, plus a carry bit, must fit in a signed 64-bit word.
MAX_LIMIT = 30


def code_points(text: Column | str) -> Column:
    return encode(text, "UTF-32")


def characters(points: Column, start: Column, length: Column | int) -> Column:
    """Slice `length` characters from a `code_points` column, beginning at zero-based `start`."""
    return substr(points, 4 * start + 1, lit(4) * length)


def bounded_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance between two non-null strings, capped at `limit` + 1."""
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"The limit must lie between 0 and {MAX_LIMIT}.")
    encoded = struct(code_points(left).alias("a"), code_points(right).alias("b"))
    trimmed = _let(
        _let(encoded, lambda pair: _trim_common_affix(pair, at_end=False)),
        lambda pair: _trim_common_affix(pair, True),
    )
    return _let(
        trimmed, lambda pair: _banded_edit_distance(pair["a"], pair["b"], limit)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), body)[0]


def _length(points: Column) -> Column:
    return shiftright(F.length(points), 2)


def _trim_common_affix(pair: Column, at_end: bool) -> Column:
    """Strip the common prefix (or suffix, if `at_end`) from both strings, using binary search."""
    texts = {name: pair[name] for name in "ab"}
    min_length = least(*map(_length, texts.values()))

    def extend_affix(affix_length: Column, bit: Column) -> Column:
        step = call_function("shiftleft", lit(1), bit)
        a, b = (
            characters(
                text,
                _length(text) - affix_length - step if at_end else affix_length,
                step,
            )
            for text in texts.values()
        )
        return when(
            (affix_length + step <= min_length) & (a == b), affix_length + step
        ).otherwise(affix_length)

    def strip_affix(affix_length: Column) -> Column:
        start = lit(0) if at_end else affix_length
        trimmed = [
            characters(text, start, _length(text) - affix_length)
            for text in texts.values()
        ]
        return struct(*map(Column.alias, trimmed, texts))

    bits = sequence(log2(min_length + 1).cast("int"), lit(0), lit(-1))
    return aggregate(bits, lit(0), extend_affix, strip_affix)


def _banded_edit_distance(a: Column, b: Column, limit: int) -> Column:
    """Compute the edit distance within the band, one matrix column per character of `b`.

    Bit k represents diagonal k - `limit`. The state's `up` and `down` fields are the vertical delta
    vectors, marking cells that are one more or one less than the cell above. The distance is
    tracked along the diagonal that ends in the last cell, on which it never decreases.
    """
    width = 2 * limit + 1
    band_mask = (1 << width) - 1
    padding_mask = (1 << limit) - 1
    length_diff = _length(a) - _length(b)

    def make_state(
        vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        return struct(
            vertical_pos.alias("up"),
            vertical_neg.alias("down"),
            distance.alias("distance"),
        )

    def build_match_mask(column: Column) -> Column:
        def pack_matches(character: Column) -> Column:
            rows = [column + (bit - limit) for bit in range(width)]
            matches = [
                (row >= 0) & (characters(a, row, 1) == character) for row in rows
            ]
            return sum(
                shiftleft(flag.cast("long"), bit) for bit, flag in enumerate(matches)
            )

        return _let(characters(b, column, 1), pack_matches)

    def step(state: Column, column: Column) -> Column:
        vertical_pos = state["up"]
        vertical_neg = state["down"]
        distance = state["distance"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry_bits = (
                match_mask.bitwiseAND(vertical_pos) + vertical_pos
            ).bitwiseXOR(vertical_pos)
            return (
                carry_bits.bitwiseOR(match_mask)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask)
            )

        def advance_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                bitwise_not(diagonal_zero.bitwiseOR(vertical_pos))
            )
            horizontal_neg = diagonal_zero.bitwiseAND(vertical_pos)
            shifted_zero = shiftright(diagonal_zero, 1)
            return make_state(
                horizontal_neg.bitwiseOR(
                    bitwise_not(shifted_zero.bitwiseOR(horizontal_pos))
                ).bitwiseAND(band_mask),
                shifted_zero.bitwiseAND(horizontal_pos),
                distance + 1 - getbit(diagonal_zero, length_diff + limit),
            )

        next_state = _let(
            _let(build_match_mask(column), compute_diagonal_zero), advance_state
        )
        return when(distance > limit, state).otherwise(next_state)

    vertical_pos, vertical_neg = (
        lit(bits).cast("long") for bits in (band_mask - padding_mask, padding_mask)
    )
    columns = sequence(lit(0), _length(b) - 1)
    final_distance = aggregate(
        columns, make_state(vertical_pos, vertical_neg, F.abs(length_diff)), step
    )["distance"]
    return least(
        when(_length(b) == 0, _length(a)).otherwise(final_distance), lit(limit + 1)
    )
