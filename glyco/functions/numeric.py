"""Numeric column helpers: lenient text parsing and rounding.

All helpers return Spark ``Column`` expressions, so they run inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value.

    Built from the Unicode database rather than listed, so that any script's
    digits (Arabic-Indic, Devanagari, full-width, ...) parse as numbers.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


UNICODE_DIGITS, ASCII_DIGITS = _decimal_digit_table()

# A plain decimal number between white space (Unicode spaces included): optional
# sign, digits, optional point and fraction, optional exponent. Decimal commas,
# words and blanks do not match.
DECIMAL_PATTERN = r"(?U)^\s*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)\s*$"


def parse_decimal(c: Column) -> Column:
    """Text to DOUBLE, or NULL when the text is not a plain decimal number."""
    return F.regexp_extract(F.translate(c, UNICODE_DIGITS, ASCII_DIGITS), DECIMAL_PATTERN, 1).try_cast("double")


def truncate_to_int(c: Column) -> Column:
    """DOUBLE to INT, truncating toward zero; NULL when out of range."""
    return c.try_cast("int")


def round_half_away(c: Column, places: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(c, places)


def clamp(c: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (``least`` would drop it)."""
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(c, F.lit(float(lo))), F.lit(float(hi))))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as DOUBLE, NULL for a zero or NULL denominator."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den``, or 0 when the denominator is zero (metric convention)."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def nan_to_null(c: Column) -> Column:
    """NaN passes every range check in Spark, so NaN becomes NULL."""
    return F.when(~F.isnan(c), c)
