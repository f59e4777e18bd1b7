import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.samples import make_df, listed, money
from tillworks.functions.money import growth_pct, percent, safe_divide, sum_money

PAIR_SCHEMA = "a decimal(28,2), b decimal(28,2)"


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(magnitude if value > 0 else -magnitude, 10**places)


@pytest.mark.parametrize("places", [0, 1, 2])
def test_division_avoids_double_rounding(places):
    rng = random.Random(places)

    def random_cents() -> int:
        return rng.choice([-1, 1]) * rng.randint(1, 10 ** rng.choice([1, 3, 9, 22]))

    just_below_midpoint = (1005 * 10**17 - 1, 10**20)
    pairs = [just_below_midpoint, (201, 200), (-201, 200)] + [
        (random_cents(), random_cents()) for _ in range(2000)
    ]
    amounts_df = make_df(
        [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in pairs], PAIR_SCHEMA
    )
    results = amounts_df.select(
        safe_divide("a", "b", places), percent("a", "b", places)
    ).collect()
    for (a, b), (ratio, percentage) in zip(pairs, results, strict=True):
        assert ratio == round_half_away_from_zero(Fraction(a, b), places)
        assert percentage == round_half_away_from_zero(Fraction(100 * a, b), places)


def test_sums_are_exact_when_cents_exceed_int64_range():
    max_amount = Decimal("9999999999999999.99")
    rng = random.Random(3)
    groups = {
        "huge": [max_amount] * 500,
        "refunds": [-max_amount] * 500 + [Decimal("-0.01")],
        "mixed": [Decimal(rng.randint(-(10**9), 10**9)).scaleb(-2) for _ in range(500)],
    }
    rows = [
        (name, amount)
        for name, amounts in groups.items()
        for amount in [*amounts, None]
    ]
    amounts_df = make_df(
        [*rows, ("nothing", None)], "name string, amount decimal(18,2)"
    )
    sums = dict(amounts_df.groupBy("name").agg(sum_money("amount")).collect())
    assert sums == {
        "nothing": None,
        **{name: sum(values) for name, values in groups.items()},
    }


def test_zero_or_null_divisor_returns_null():
    amounts_df = make_df([(money(1), money(0)), (money(1), None)], PAIR_SCHEMA)
    assert (
        listed(amounts_df.select(safe_divide("a", "b"), growth_pct("a", "b")))
        == [(None, None)] * 2
    )


def test_tiny_decline_rounds_to_zero_not_negative_zero():
    amounts_df = make_df([(money(99999.99), money(100000))], PAIR_SCHEMA)
    assert (
        str(amounts_df.select(growth_pct("a", "b").cast("double")).first()[0]) == "0.0"
    )
