import random
from decimal import ROUND_HALF_UP, Decimal

from lakeward.functions.money import to_cents, mean_from_cents, percentage
from lakeward.operators.stacking import create_local_dataframe


def test_to_cents_rounds_decimal_representation_half_up(spark):
    rng = random.Random(1)
    amounts = [
        1.005,
        -1.005,
        0.29,
        0.005,
        0.0049999999,
        25.619999999999997,
        1e12 + 0.125,
        -0.0,
    ]
    amounts += [1e17, -9.3e18, 1e29]
    amounts += [
        rng.randrange(-(10**digits), 10**digits) / 1000 for digits in [4, 8, 14] * 2000
    ]
    df = create_local_dataframe(
        spark, [[amount] for amount in amounts], "amount double"
    )
    for amount, actual in df.select("amount", to_cents("amount")).collect():
        assert actual == (100 * Decimal(repr(amount))).to_integral_value(ROUND_HALF_UP)


def test_to_cents_returns_null_for_null_and_non_finite_amounts(spark):
    df = create_local_dataframe(
        spark, [[None], [float("nan")], [float("-inf")]], "amount double"
    )
    assert df.select(to_cents("amount")).collect() == [(None,)] * 3


def test_mean_from_cents_avoids_double_rounding(spark):
    just_under_half = (10**9 - 1, 2 * 10**9)
    cases = {
        (1, 2): 0.01,
        (-1, 2): -0.01,
        just_under_half: 0.0,
        (None, 0): None,
        (200, 3): 0.67,
    }
    df = create_local_dataframe(spark, cases, "total bigint, n bigint")
    actual = df.select("*", mean_from_cents("total", "n")).collect()
    assert {row[:2]: row[2] for row in actual} == cases


def test_percentage_rounds_half_up_and_handles_zero_denominator(spark):
    cases = {(1, 16): 6.3, (1, 3): 33.3, (0, 5): 0.0, (5, 0): 0.0, (7, 2): 350.0}
    df = create_local_dataframe(spark, cases, "part bigint, whole bigint")
    actual = df.select("*", percentage("part", "whole")).collect()
    assert {row[:2]: row[2] for row in actual} == cases
