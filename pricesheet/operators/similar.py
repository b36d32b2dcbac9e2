"""Products entered twice: pairs of product keys whose names nearly agree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricesheet.functions.text import single_spaced
from pricesheet.plans.storage import stored

#: Two names agree if they share at least this part of all their pieces: 4 of 5.
SHARED, OF = 4, 5
PIECE = 3


def name_pieces(products: DataFrame) -> DataFrame:
    """Every different name, lower-cased and single-spaced, with its digit runs and distinct pieces.

    Pieces are the substrings of three characters; a shorter name is its own only piece.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.length("name") - (PIECE - 1), F.lit(1)))
    pieces = F.array_distinct(F.transform(starts, lambda i: F.substring(F.col("name"), i, F.lit(PIECE))))
    numbers = F.array_join(F.regexp_extract_all("name", F.lit("([0-9]+)")), " ")
    return products.select("name").distinct().select(F.md5("name").alias("name_id"), numbers.alias("numbers"), pieces.alias("pieces"))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of different names with the same numbers that share enough pieces: ``a, b, similarity``.

    Two such names must share one of their rarest pieces, so only about a fifth of each
    name's pieces, the rarest, is joined, together with its numbers. Pairs whose
    lengths or places in that order rule them out go before the full comparison.
    """
    pieces = names.select("name_id", "numbers", F.size("pieces").alias("size"), F.explode("pieces").alias("piece"))
    uses = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("uses"))
    rarest = F.array_sort(F.collect_list(F.struct("uses", "piece")))
    # A pair misses at most size - ceil(size * 4 / 5) of a name's pieces.
    needed = F.col("size") - F.ceil(F.col("size") * SHARED / OF).cast("int") + 1
    prefixes = (
        pieces.join(uses, "piece")
        .groupBy("name_id", "numbers", "size")
        .agg(rarest.alias("rarest"))
        .select("name_id", "numbers", "size", F.posexplode(F.slice("rarest", F.lit(1), needed)).alias("place", "piece"))
        .select("name_id", "numbers", "size", "place", "piece.piece")
    )
    a, b = prefixes.alias("a"), prefixes.alias("b")
    sizes = F.col("a.size") + F.col("b.size")
    most = F.least("a.place", "b.place") + F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    near = (
        (F.col("a.numbers") == F.col("b.numbers"))
        & (F.col("a.piece") == F.col("b.piece"))
        & (F.col("a.name_id") < F.col("b.name_id"))
        & (most * (SHARED + OF) >= sizes * SHARED)
    )
    candidates = a.join(b, near).select(F.col("a.name_id").alias("a"), F.col("b.name_id").alias("b")).distinct()
    whole = names.select("name_id", "pieces")
    both = candidates.join(whole.toDF("a", "of_a"), "a").join(whole.toDF("b", "of_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    counted = both.select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b") - shared).alias("all"))
    return counted.filter(F.col("shared") * OF >= F.col("all") * SHARED).select("a", "b", (F.col("shared") / F.col("all")).alias("similarity"))


def similar_products(products: DataFrame) -> DataFrame:
    """Pairs of product keys whose names share four fifths of their pieces and hold the same numbers.

    ``products`` has ``pip_code, name``, one row per key. Case and spacing don't matter; missing
    and blank names match nothing. Names are compared once each, however many
    products have them, and only the matches are spelled out as pairs of keys. The names
    and their pieces are written to the checkpoint folder when this is called.

    Returns ``pip_code_a`` (the lesser key), ``pip_code_b, name_a, name_b, similarity``.
    """
    plain = F.nullif(single_spaced(F.lower("name")), F.lit(""))
    named = products.select("pip_code", F.col("name").alias("as_typed"), plain.alias("name")).filter("pip_code IS NOT NULL AND name IS NOT NULL")
    named = stored(named, "product_names")
    names = stored(name_pieces(named), "name_pieces")
    members = named.select(F.md5("name").alias("name_id"), F.struct("pip_code", F.col("as_typed").alias("name")).alias("product"))
    equal = names.select(F.col("name_id").alias("a"), F.col("name_id").alias("b"), F.lit(1.0).alias("similarity"))
    pairs = (
        similar_names(names)
        .unionByName(equal)
        .join(members.toDF("a", "x"), "a")
        .join(members.toDF("b", "y"), "b")
        .filter((F.col("a") != F.col("b")) | (F.col("x.pip_code") < F.col("y.pip_code")))
        .select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"), "similarity")
    )
    return pairs.select(
        F.col("x.pip_code").alias("pip_code_a"),
        F.col("y.pip_code").alias("pip_code_b"),
        F.col("x.name").alias("name_a"),
        F.col("y.name").alias("name_b"),
        "similarity",
    )
