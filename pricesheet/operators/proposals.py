"""Review lists for buyers: alias overrides and mapping buckets the rules suggest.

Both are proposals, not decisions: they are written for people to accept into
the control tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricesheet.functions import rules
from pricesheet.functions.headers import classify_bucket, detect_channel, parse_header, parse_valid_from
from pricesheet.functions.text import collapse_whitespace, strip, strip_to_null, title_case

_MONTH_WORDS = (
    "january", "february", "march", "april", "may", "june", "july", "august",
    "september", "october", "november", "december",
    "jan", "feb", "mar", "apr", "jun", "jul", "aug", "sep", "sept", "oct", "nov", "dec",
)


def _word_safe_supplier(df: DataFrame) -> DataFrame:
    """A supplier parse that removes month words and years only as whole words."""
    months = "|".join(_MONTH_WORDS)
    pattern = r"(?iU)(?:[-–—_/]+\s*)?\b(?:" + months + r")\b(?:[\s\-–—_/]*[0-9]{2,4}\b)?"
    cleaned = F.lower(strip(F.regexp_replace(F.col("header"), pattern, " ")))
    for w in rules.NOISE_WORDS:
        cleaned = F.regexp_replace(cleaned, r"(?iU)\b" + w + r"\b", " ")
    df = df.withColumn("_safe_clean", collapse_whitespace(cleaned))
    df = detect_channel(df, "_safe_clean", rest="_safe_rest", channel="_safe_channel")
    name = collapse_whitespace(F.regexp_replace(F.col("_safe_rest"), r"(?U)[\s\-–—_/]+$", ""))
    return df.withColumn("proposed_supplier", F.when(name != "", title_case(name))).drop(
        "_safe_clean", "_safe_rest", "_safe_channel"
    )


def propose_supplier_aliases(price_columns: DataFrame, last_aliases: DataFrame) -> DataFrame:
    """Price headers without a usable alias whose parsed supplier looks wrong, with a proposal.

    Reasons: ``month_inside_word`` when month removal changed the name (a month
    token inside a word such as ``Novartis``, or a spelled-out month);
    ``no_name_left`` when parsing left nothing and the whole header became the
    supplier. Returns ``header, parsed_supplier, parsed_channel,
    proposed_supplier, reason``.
    """
    usable = last_aliases.filter(
        strip_to_null(F.col("alias_supplier")).isNotNull() | strip_to_null(F.col("alias_channel")).isNotNull()
    ).select("header")
    headers = price_columns.select("header").distinct().join(usable, "header", "left_anti")
    parsed = _word_safe_supplier(parse_header(headers, "header", "parsed_supplier", "parsed_channel"))
    whole = title_case(strip(F.col("header")))
    reason = (
        F.when(F.col("parsed_supplier") == whole, F.lit("no_name_left"))
        .when(
            F.col("proposed_supplier").isNotNull() & (F.col("proposed_supplier") != F.col("parsed_supplier")),
            F.lit("month_inside_word"),
        )
    )
    return parsed.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "header", "parsed_supplier", "parsed_channel", "proposed_supplier", "reason"
    )


def propose_column_buckets(unmapped: DataFrame, profile: DataFrame) -> DataFrame:
    """A bucket for each unmapped sheet column, from its header words and its cell profile.

    Identity headers are master data; blank headers are other; header words that
    the bucket rules recognise decide next; a mostly numeric column whose header
    names a month or a sales channel is proposed as a price column.
    Returns ``sheet_id, col_no, name, proposed_bucket, non_null, numeric_fraction, reason``.
    """
    p = profile.select("sheet_id", F.col("header").alias("name"), "non_null", "numeric_fraction")
    df = unmapped.select("sheet_id", "col_no", "name").join(p, ["sheet_id", "name"], "left")
    df = df.withColumn("_lower", F.lower(strip(F.col("name"))))
    df = detect_channel(df, "_lower", rest="_rest", channel="_channel")
    by_words = classify_bucket(F.col("name"), F.lit(None).cast("string"))
    identity = F.col("name").isin(rules.KEY_HEADER, rules.NAME_HEADER, rules.PACK_HEADER)
    blank = F.col("name").startswith("Unnamed: ")
    priced = (F.coalesce(F.col("numeric_fraction"), F.lit(0.0)) >= 0.5) & (
        parse_valid_from(F.col("name")).isNotNull() | F.col("_channel").isNotNull()
    )
    bucket = (
        F.when(identity, F.lit(rules.BUCKET_MASTER))
        .when(blank, F.lit(rules.BUCKET_OTHER))
        .when(by_words != rules.BUCKET_OTHER, by_words)
        .when(priced, F.lit(rules.BUCKET_PRICE))
        .otherwise(F.lit(rules.BUCKET_OTHER))
    )
    reason = (
        F.when(identity, F.lit("identity header"))
        .when(blank, F.lit("blank header"))
        .when(by_words != rules.BUCKET_OTHER, F.lit("header words"))
        .when(priced, F.lit("numeric, dated or channel header"))
        .otherwise(F.lit("no signal"))
    )
    return df.select(
        "sheet_id",
        "col_no",
        "name",
        bucket.alias("proposed_bucket"),
        F.coalesce(F.col("non_null"), F.lit(0)).cast("long").alias("non_null"),
        F.coalesce(F.col("numeric_fraction"), F.lit(0.0)).alias("numeric_fraction"),
        reason.alias("reason"),
    )
