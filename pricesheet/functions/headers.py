"""Column expressions that read supplier, channel, month and bucket from header text.

They are applied to tables of distinct headers, never per cell: a header is
parsed once however many quotes it carries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricesheet.functions import rules
from pricesheet.functions.text import (
    collapse_whitespace,
    contains_all,
    contains_any,
    normalize_text,
    strip,
    title_case,
)


def classify_bucket(bucket: Column, notes: Column) -> Column:
    """Final bucket of a mapping row; exclusion notes override the stated bucket."""
    b = normalize_text(bucket)
    n = normalize_text(notes)
    return (
        F.when(contains_any(n, rules.EXCLUSION_KEYWORDS), F.lit(rules.BUCKET_REFERENCE))
        .when(contains_any(b, rules.MASTER_WORDS), F.lit(rules.BUCKET_MASTER))
        .when(contains_all(b, rules.ORDER_QTY_WORDS), F.lit(rules.BUCKET_ORDER_QTY))
        .when(contains_any(b, rules.PRICE_WORDS), F.lit(rules.BUCKET_PRICE))
        .when(contains_any(b, rules.REFERENCE_WORDS), F.lit(rules.BUCKET_REFERENCE))
        .otherwise(F.lit(rules.BUCKET_OTHER))
    )


def is_excluded_by_notes(notes: Column) -> Column:
    """True when the normalised notes contain an exclusion keyword."""
    return contains_any(normalize_text(notes), rules.EXCLUSION_KEYWORDS)


def _month_alternation() -> str:
    return "|".join(rules.MONTH_TOKENS)


def _valid_from_pattern() -> str:
    return "(" + _month_alternation() + ")[^0-9]{0,3}([0-9]{2,4})"


def parse_valid_from(header: Column) -> Column:
    """First month token followed by a 2-4 digit year, as the first day of that month.

    Years below 100 gain 2000; other years are kept as written (``202`` is year
    202). No match gives NULL. The leftmost match wins and the token may sit
    inside a word: ``nov`` in ``novella 24`` counts.
    """
    lc = F.lower(header)
    pattern = _valid_from_pattern()
    token = F.regexp_extract(lc, pattern, 1)
    digits = F.regexp_extract(lc, pattern, 2)
    month = F.array_position(F.array(*[F.lit(m) for m in rules.MONTHS]), F.substring(token, 1, 3)).cast("int")
    y = digits.cast("int")
    year = F.when(y < 100, y + 2000).otherwise(y)
    return F.when(token != "", F.make_date(year, month, F.lit(1)))


def strip_month_tokens(lowered: Column) -> Column:
    """Delete every month-and-year fragment, with leading dashes or slashes.

    Input is header text already stripped and lower-cased.
    """
    pattern = (
        r"(?U)[-–—_/]*\s*(?:" + _month_alternation() + r")[^0-9]{0,3}(?:[0-9]{2,4})?"
    )
    return F.regexp_replace(lowered, pattern, "")


def _whole_word(alternatives: Sequence[str]) -> str:
    return r"(?iU)\b(?:" + "|".join(alternatives) + r")\b"


def strip_noise_words(month_stripped: Column, noise_words: Sequence[str] = rules.NOISE_WORDS) -> Column:
    """Collapse whitespace, then delete each filler word as a whole word, stripping after each."""
    out = collapse_whitespace(month_stripped)
    for w in noise_words:
        out = strip(F.regexp_replace(out, _whole_word([w]), ""))
    return out


def detect_channel(df: DataFrame, text: str, rest: str = "rest", channel: str = "channel", channel_rules=rules.CHANNEL_RULES) -> DataFrame:
    """Apply the channel rules in order to column ``text``; add columns ``rest`` and ``channel``.

    A matching rule deletes all of its matches and sets the channel, so the last
    matching rule wins. No match leaves the channel NULL. Each rule is one
    projection step, so every rule is evaluated once per row.
    """
    df = df.withColumns({rest: F.col(text), channel: F.lit(None).cast("string")})
    for label, alternatives in channel_rules:
        pattern = _whole_word(alternatives)
        df = df.withColumns(
            {
                channel: F.when(F.col(rest).rlike(pattern), F.lit(label)).otherwise(F.col(channel)),
                rest: F.regexp_replace(F.col(rest), pattern, ""),
            }
        )
    return df


def parse_header(df: DataFrame, header: str = "header", supplier: str = "parsed_supplier", channel: str = "parsed_channel") -> DataFrame:
    """Add the supplier and channel read from column ``header``, for use when no alias applies.

    Strip and lower-case, drop month fragments, collapse whitespace, drop filler
    words, detect the channel, collapse again and title-case. When nothing is
    left the supplier is the header itself, stripped and title-cased.
    """
    tmp_clean, tmp_rest, tmp_name = "_ph_clean", "_ph_rest", "_ph_name"
    df = df.withColumn(tmp_clean, strip_noise_words(strip_month_tokens(F.lower(strip(F.col(header))))))
    df = detect_channel(df, tmp_clean, rest=tmp_rest, channel=channel)
    df = df.withColumn(tmp_name, collapse_whitespace(F.col(tmp_rest)))
    df = df.withColumn(
        supplier,
        F.when(F.col(tmp_name) != "", title_case(F.col(tmp_name))).otherwise(title_case(strip(F.col(header)))),
    )
    return df.drop(tmp_clean, tmp_rest, tmp_name)
