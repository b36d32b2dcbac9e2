"""Text helpers shared by the header, bucket and cell rules.

Every helper maps a ``Column`` to a ``Column`` built from Spark's own string
functions, so it runs inside whole-stage code generation on the executors.
Patterns use the ``(?U)`` flag so that ``\\s``, ``\\w`` and ``\\b`` follow Unicode
rules: hand-typed sheets contain tabs, no-break spaces and accented letters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that counts as whitespace when stripping text: the Unicode
# whitespace characters, tabs and no-break spaces included (29 characters).
WHITESPACE = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


def strip(c: Column) -> Column:
    """Remove leading and trailing whitespace, Unicode whitespace included."""
    return F.btrim(c, F.lit(WHITESPACE))


def strip_to_null(c: Column) -> Column:
    """Strip; text that strips to nothing becomes NULL."""
    return F.nullif(strip(c), F.lit(""))


def collapse_whitespace(c: Column) -> Column:
    """Replace every run of two or more whitespace characters by one space, then strip."""
    return strip(F.regexp_replace(c, r"(?U)\s{2,}", " "))


def single_spaced(c: Column) -> Column:
    """Strip, and make every run of whitespace inside one space."""
    return strip(F.regexp_replace(c, f"[{WHITESPACE}]+", " "))


def normalize_text(c: Column) -> Column:
    """NULL becomes empty text; the rest is stripped and lower-cased."""
    return F.lower(strip(F.coalesce(c, F.lit(""))))


def contains_any(c: Column, needles: Iterable[str]) -> Column:
    """True when ``c`` contains any of ``needles`` as a plain substring."""
    out = F.lit(False)
    for n in needles:
        out = out | c.contains(n)
    return out


def contains_all(c: Column, needles: Iterable[str]) -> Column:
    """True when ``c`` contains every one of ``needles`` as a plain substring."""
    out = F.lit(True)
    for n in needles:
        out = out & c.contains(n)
    return out


def title_case(c: Column) -> Column:
    """Capitalise each maximal run of letters: first letter upper, the rest lower.

    Non-letters are unchanged, so ``t&r`` gives ``T&R`` and ``dr reddy's`` gives
    ``Dr Reddy'S``. Spark's ``initcap`` only starts words after a space, hence the
    split into letter and non-letter runs.
    """
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    titled = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(titled, ""))
