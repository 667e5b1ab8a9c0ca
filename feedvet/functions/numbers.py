"""JSON numbers compared and divided by their written digits, exact at any length.

A number is told by its sign, the place of its first digit before or after the point, and its digits
without zeros at either end: 0.0120 is ``+``, -1 and ``12``.  Two numbers are equal if all three are.
"""

from __future__ import annotations

from decimal import Decimal

_FAR = 10**15  # stands for exponents too long to be read
DIGITS_A_TIME = 9


def exact_form(number: float | Decimal) -> tuple[int, int, str]:
    """Sign (-1, 0 or 1), place of the first digit, and digits."""
    sign, digits, exponent = Decimal(str(number)).as_tuple()
    written = "".join(map(str, digits)).lstrip("0")
    place = len(written) + exponent
    return (0, 0, "") if not written else (-1 if sign else 1, place, written.rstrip("0"))


def exact_form_sql(text: str) -> str:
    """SQL text of a struct (sign, place, digits) for a number as written."""
    parts = f"regexp_extract_all({text}, '^(-?)([0-9]+)(?:[.]([0-9]+))?(?:[eE]([-+]?[0-9]+))?', {{}})[0]"
    fields = ", ".join(f"'{name}', {parts.format(i)}" for i, name in enumerate(("minus", "whole", "part", "exponent"), 1))
    far = f"IF(startswith(n.exponent, '-'), -{_FAR}, {_FAR})"
    exponent = f"IF(n.exponent = '', 0, coalesce(try_cast(n.exponent AS BIGINT), {far}))"
    place = f"length(n.digits) - length(n.part) + greatest(-{_FAR}, least({_FAR}, {exponent}))"
    form = (
        f"named_struct('sign', CASE WHEN n.digits = '' THEN 0 WHEN n.minus = '-' THEN -1 ELSE 1 END, "
        f"'place', IF(n.digits = '', 0L, CAST({place} AS BIGINT)), 'digits', rtrim('0', n.digits))"
    )
    read = f"transform(array(named_struct({fields})), n -> named_struct('minus', n.minus, 'part', n.part, 'exponent', n.exponent, 'digits', ltrim('0', concat(n.whole, n.part))))"
    return f"transform({read}, n -> {form})[0]"


def beyond_sql(form: str, bound: float | Decimal, above: bool, strict: bool) -> str:
    """SQL text that is true for a number above (or below) a bound; ``strict`` bounds are themselves refused."""
    sign, place, digits = exact_form(bound)
    more, less = (">", "<") if above else ("<", ">")
    larger = more if sign >= 0 else less  # of two negative numbers the one with more digits is lower
    equal = f" OR {form}.place = {place} AND {form}.digits = '{digits}'" if strict else ""
    same_sign = f"{form}.place {larger} {place} OR {form}.place = {place} AND {form}.digits {larger} '{digits}'{equal}"
    return f"({form}.sign {more} {sign} OR {form}.sign = {sign} AND ({same_sign}))"


def not_multiple_sql(form: str, step: float | Decimal) -> str:
    """SQL text that is true for a number that isn't a whole multiple of a step."""
    _, place, digits = exact_form(step)
    whole = int(digits)
    if whole >= 10**28:
        raise ValueError("multipleOf takes steps of up to 28 digits")
    # In units of the step's last digit the number must be whole, and divisible by the step's digits.
    zeros = f"{form}.place - length({form}.digits) - {place - len(digits)}"
    enough = whole.bit_length()  # more zeros don't make it more divisible
    number = f"concat({form}.digits, repeat('0', CAST(least({zeros}, {enough}) AS INT)))"
    kind = "DECIMAL(38,0)"
    step_on = f"CAST((r * CAST(rpad('1', length(c) + 1, '0') AS {kind}) + CAST(c AS {kind})) % CAST({whole} AS {kind}) AS {kind})"
    rest = f"aggregate(regexp_extract_all({number}, '[0-9]{{1,{DIGITS_A_TIME}}}', 0), CAST(0 AS {kind}), (r, c) -> {step_on})"
    return f"({form}.sign <> 0 AND CASE WHEN {zeros} < 0 THEN true ELSE {rest} <> 0 END)"
