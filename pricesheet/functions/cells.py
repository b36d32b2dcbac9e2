"""Column expressions for raw sheet cells: null tokens, keys, prices and canonical text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricesheet.functions import rules
from pricesheet.functions.text import strip, strip_to_null

# Optional sign, digits with an optional fraction or a bare fraction, optional exponent.
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Texts a float parser reads as infinity or not-a-number.
_NON_FINITE_WORD = r"(?i)^[+-]?(inf|infinity|nan)$"

REASON_NOT_NUMERIC = "not_numeric"
REASON_NOT_FINITE = "not_finite"
REASON_NOT_POSITIVE = "not_positive"


def cell_value(cell: Column, null_tokens=rules.NULL_TOKENS) -> Column:
    """The cell text, or NULL when the whole text is a null token."""
    return F.when(cell.isNull() | cell.isin(*null_tokens), F.lit(None).cast("string")).otherwise(cell)


def clean_key(value: Column) -> Column:
    """Product key: stripped, a final ``.0`` dropped after all-digit text; empty is NULL."""
    s = strip(value)
    return F.nullif(F.regexp_replace(s, r"^([0-9]+)\.0$", "$1"), F.lit(""))


def price_text(raw: Column) -> Column:
    """Raw price text with every comma removed, then stripped."""
    return strip(F.replace(raw, F.lit(","), F.lit("")))


def is_finite(x: Column) -> Column:
    """False for NaN and both infinities (Spark orders NaN above every number)."""
    return F.abs(x) < F.lit(float("inf"))


def _plain_number(text: Column) -> Column:
    """The double value of ``text`` when it is a plain number, else NULL."""
    return F.when(text.rlike(_PLAIN_NUMBER), text).try_cast("double")


def coerce_price(raw: Column) -> Column:
    """Parse a price cell as a double; anything that is not a finite plain number is NULL.

    Commas are never decimal marks: ``1,5`` is 15. Currency signs, unit suffixes
    and Java-style suffixes such as ``1d`` are rejected.
    """
    v = _plain_number(price_text(raw))
    return F.when(is_finite(v), v)


def with_price(df: DataFrame, raw: str, out: str = "price") -> DataFrame:
    """``coerce_price`` of column ``raw`` as column ``out``, one parsing step per projection.

    Use this on cell tables: each step is computed once per cell.
    """
    tmp = "_price_value"
    df = df.withColumn(tmp, _plain_number(price_text(F.col(raw))))
    return df.withColumn(out, F.when(is_finite(F.col(tmp)), F.col(tmp))).drop(tmp)


def price_reason(raw: Column) -> Column:
    """Why a non-null price cell gives no quote, or NULL when it gives one."""
    t = price_text(raw)
    plain = t.rlike(_PLAIN_NUMBER)
    v = F.when(plain, t).try_cast("double")
    return (
        F.when(is_finite(v) & (v > 0), F.lit(None).cast("string"))
        .when(is_finite(v), F.lit(REASON_NOT_POSITIVE))
        .when(plain | t.rlike(_NON_FINITE_WORD), F.lit(REASON_NOT_FINITE))
        .otherwise(F.lit(REASON_NOT_NUMERIC))
    )


def is_number(raw: Column) -> Column:
    """True when the text parses as a finite number by the price rule (zero and negatives count)."""
    return coerce_price(raw).isNotNull()


def canonical_text(value: Column) -> Column:
    """Stripped cell value, or the missing marker for a NULL value."""
    return F.coalesce(strip(value), F.lit(rules.MISSING_MARKER))


__all__ = [
    "cell_value",
    "clean_key",
    "coerce_price",
    "price_reason",
    "is_number",
    "canonical_text",
    "strip_to_null",
    "REASON_NOT_NUMERIC",
    "REASON_NOT_FINITE",
    "REASON_NOT_POSITIVE",
]
