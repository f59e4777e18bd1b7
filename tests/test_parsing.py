import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.samples import make_df
from tillworks.functions.parsing import (
    parse_id,
    parse_money,
    parse_quantity,
    parse_time,
)

NUMBER_LIKE = st.one_of(
    st.from_regex(
        r" ?[+-]?[0459]{0,32}\.?[0459]{0,32}([eE][+-]?[0-3]?[0-9])? ?", fullmatch=True
    ),
    st.text("059.+-eE ,\tdN", max_size=6),
)


def parsed(parser, texts):
    df = make_df([(text,) for text in texts], "text string").select(parser(col("text")))
    return [row[0] for row in df.collect()]


def parse_exact_value(text):
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
    ):
        return None
    value = Decimal(text.strip(" "))
    return value if value.copy_abs() < 10**15 else None


@given(st.lists(NUMBER_LIKE, min_size=40, max_size=80))
@example(
    ["4.505", "-4.505", "2.7", "-0.5", "1.2E+01", "0e999", "1e15", "-1e15", "1e-9999"]
)
@example(["999999999999999.999", "9" * 15 + "." + "9" * 50])
@example(["2." + "9" * 60, "2" + "9" * 50 + "e-50"])
@example(
    ["0.004" + "9" * 60, "-0.004" + "9" * 60, "0" * 50 + "7", "0." + "0" * 50 + "15e51"]
)
@settings(max_examples=10, deadline=None, database=None, derandomize=True)
def test_numeric_parsing_matches_exact_decimal_arithmetic(texts):
    values = [parse_exact_value(text) for text in texts]
    rounded = [
        None if v is None else v.quantize(Decimal("0.01"), ROUND_HALF_UP)
        for v in values
    ]
    assert parsed(parse_money, texts) == rounded
    assert parsed(parse_quantity, texts) == [
        None if v is None else int(v) for v in values
    ]


def test_invalid_numbers_parse_to_null():
    texts = [None, "", " ", "NaN", "inf", "4,50", "$ 1", "1d", "0x10"]
    texts += ["1\n", "\t1", "1 2", ".", "\N{ARABIC-INDIC DIGIT ONE}"]
    assert (
        set(parsed(parse_money, texts)) == set(parsed(parse_quantity, texts)) == {None}
    )


def test_extreme_exponents_parse_without_hanging():
    texts = [
        "1e-99999999",
        "1e99999999",
        "1e-99999999999999",
        "1e99999999999999",
        "1e2147483647",
    ]
    assert parsed(parse_money, texts) == [0, None, 0, None, None]


def test_parse_time_preserves_wall_clock_time_in_dst_gap():
    texts = [" 2024-02-29 23:59:59  ", "2024-09-08 00:30:00", "1500-01-01 00:00:00"]
    assert parsed(parse_time, texts) == [
        datetime.fromisoformat(text.strip()) for text in texts
    ]


def test_invalid_or_misformatted_timestamps_parse_to_null():
    texts = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01",
    ]
    texts += [
        "2024-1-1 10:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00.5",
        None,
        "",
    ]
    texts += ["0000-01-01 00:00:00", "01/02/2024 10:00", "2024-01-01 10:00:00\n"]
    assert set(parsed(parse_time, texts)) == {None}


def test_parse_id_accepts_only_64_bit_integers():
    texts = [str(2**63 - 1), str(-(2**63)), "+07", str(2**63), " 1", "1.0", "B-1", ""]
    assert parsed(parse_id, texts) == [2**63 - 1, -(2**63), 7] + [None] * 5
