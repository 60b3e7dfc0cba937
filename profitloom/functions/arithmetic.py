"""Division and rounding helpers that preserve exact ties.

Amounts remain decimals of scale 6 in every sum and comparison. Spark's decimal division loses scale as operand
precision grows, and with double division 0.1/0.3 can differ from 0.3/0.9. Either would break tied ranks, thresholds
and half-even rounding, so use these helpers for division.
"""

TOTAL_TYPE = "DECIMAL(28, 6)"
_EXTRA_SCALE = 10


def _to_millionths(amount: str) -> str:
    return f"rint(double({amount}) * 1e6)"


def safe_ratio(numerator: str, denominator: str, times: int = 1) -> str:
    """Return ``times * numerator / denominator`` as a double, or null on division by zero. Never returns negative zero.

    Both amounts are scaled to integer millionths, which a double represents exactly for amounts up to about two billion.
    The result is the double nearest the true quotient, so equal ratios compare equal and ``bround`` detects exact ties.
    """
    return f"(try_divide({times} * {_to_millionths(numerator)}, {_to_millionths(denominator)}) + 0D)"


def percent(part: str, whole: str) -> str:
    """Return ``part`` as an unrounded percentage of ``whole``."""
    return safe_ratio(part, whole, times=100)


def scale_up(amount: str) -> str:
    """Multiply an amount by 10^10. Spark keeps six decimal places, so dividing the result effectively keeps sixteen."""
    return f"(({amount}) * {10**_EXTRA_SCALE})"


def scale_down(value: str, scale: int) -> str:
    """Reverse ``scale_up``, rounding half-even to ``scale`` decimal places (at most six)."""
    return f"CAST(bround({value}, {scale - _EXTRA_SCALE}) * 1E-{_EXTRA_SCALE}BD AS DECIMAL(32, {scale}))"


def decimal_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return the exact decimal quotient rounded half-even to ``scale`` places (at most six); null on division by zero.

    In units of the last place, the quotient splits into an even integer and a remainder below two. The remainder is
    only compared, never divided, so no precision is lost before rounding.
    """
    scaled = f"(({numerator}) * {10**scale}BD)"
    divisor = f"({denominator})"
    remainder = f"try_mod({scaled}, 2 * {divisor})"
    increment = f"int(2 * abs({remainder}) > abs({divisor})) + int(2 * abs({remainder}) >= 3 * abs({divisor}))"
    units = f"try_divide({scaled} - {remainder}, {divisor}) + IF(({remainder} < 0) = ({divisor} < 0), 1, -1) * ({increment})"
    return (
        f"CAST(CAST({units} AS DECIMAL(32, 0)) * 1E-{scale}BD AS DECIMAL(32, {scale}))"
    )


def rounded_percent(part: str, whole: str) -> str:
    """Return ``part`` as a percentage of ``whole``, with exact half-even rounding to two decimal places."""
    return decimal_ratio(f"100 * ({part})", whole, 2)


def multiply_by_share(amount: str, share: object) -> str:
    """Multiply an amount by a fraction exactly. Casting to a lower precision first lets the product keep its scale."""
    return f"(CAST({amount} AS {TOTAL_TYPE}) * {share})"


def change_from_baseline(current: str, baseline: str) -> str:
    """Return ``current - baseline``, treating nulls as 0."""
    return f"(ifnull({current}, 0) - ifnull({baseline}, 0))"


def round_to_cents(value: str) -> str:
    """Round half-even to two decimal places (cents, or hundredths of a percent)."""
    return f"bround({value}, 2)"


def round_to_integer(value: str) -> str:
    """Round half-even to an integer."""
    return f"bigint(bround({value}, 0))"
