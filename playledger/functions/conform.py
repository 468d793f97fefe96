"""Explicit type conformance that fails loudly instead of writing bad values.

Each check is an expression, so it runs inside whole-stage code generation and
raises on the executor that meets the bad value; nothing depends on the session's
ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
_DECIMAL_INT = r"^\s*[+-]?[0-9]+\s*$"


def strict_int(text: Column, what: str) -> Column:
    """Read a decimal integer in int range; null stays null, anything else fails."""
    as_long = F.when(text.rlike(_DECIMAL_INT), F.trim(text).cast("decimal(38,0)"))
    ok = as_long.isNotNull() & as_long.between(INT_MIN, INT_MAX)
    return (
        F.when(text.isNull(), F.lit(None).cast("int"))
        .when(ok, as_long.cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} is not an int: '"), text, F.lit("'"))).cast("int"))
    )


def whole_seconds(value: Column, mode: str = "truncate") -> Column:
    """A play length or song duration as a join key.

    ``truncate`` drops the fraction (toward zero), ``round`` rounds half away from
    zero, and ``exact`` keeps five decimals.  Doubles are first fixed to five
    decimals so binary fractions never decide a match.
    """
    fixed = value.cast("decimal(18,5)")
    if mode == "truncate":
        return fixed.cast("bigint")
    if mode == "round":
        return F.round(fixed, 0).cast("bigint")
    if mode == "exact":
        return fixed
    raise ValueError(f"unknown duration mode {mode!r}; use truncate, round or exact")


def decimal_text(value: Column) -> Column:
    """An integral value as decimal text without fraction or exponent."""
    return value.cast("decimal(38,0)").cast("string")


def number_text(value: Column) -> Column:
    """A double as its shortest round-trip decimal text, never in exponent form.

    ``43.55008`` gives ``43.55008``, ``0.00042`` gives ``0.00042`` and ``12.0``
    gives ``12.0``; null stays null.  Values too large for a 38-digit decimal fall
    back to Spark's own text.
    """
    fixed = value.try_cast("decimal(38,17)")
    text = F.regexp_replace(fixed.cast("string"), r"0+$", "")
    text = F.regexp_replace(text, r"\.$", ".0")
    return F.when(value.isNull(), F.lit(None).cast("string")).when(
        fixed.isNotNull(), text
    ).otherwise(value.cast("string"))
