"""Money expressions: lenient casts, clamping and exact cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number written with a dot: optional sign, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp_negative(amount: Column | str, floor: float = 0.0) -> Column:
    """Replace values below ``floor`` with ``floor``; NULL and NaN stay as they are.

    ``greatest`` would turn NULL into the floor, so this is a ``when``.
    """
    a = _col(amount)
    return F.when(a < F.lit(floor), F.lit(floor)).otherwise(a)


def is_plain_decimal(text: Column | str) -> Column:
    """True when text is a plain dot-decimal number such as ``-12.50``."""
    return _col(text).rlike(PLAIN_DECIMAL_PATTERN)


def plain_decimal(text: Column | str) -> Column:
    """Parse a plain dot-decimal number; anything else (``12,50``, ``R$ 4``) is NULL."""
    t = _col(text)
    return F.when(is_plain_decimal(t), t.try_cast("double"))


def is_nan_amount(amount: Column | str) -> Column:
    return F.coalesce(F.isnan(_col(amount)), F.lit(False))


def cents(amount: Column | str) -> Column:
    """Round a double half away from zero to 2 decimals as an exact DECIMAL(38,2).

    The double is first read as its shortest decimal text so that 0.125 rounds
    to 0.13, not down through binary noise; NULL, NaN and infinite amounts give
    NULL.  An amount of 1e36 or more fails the job instead of leaving the total.
    """
    a = _col(amount)
    finite = ~F.isnan(a) & (F.abs(a) < F.lit(float("inf")))
    return F.when(finite, a.cast("string").cast("decimal(38,2)"))
