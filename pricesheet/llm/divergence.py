"""How far the vocabularies of a language's sources lie apart, and which terms make a source special."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricesheet.llm.common import saved
from pricesheet.sources.tables import read_table

#: Terms are runs of ASCII letters and of all characters beyond ASCII, so none spans white space.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: In bytes, A-Z become lower case, and sentence punctuation, which no term holds, becomes white space like the rest.
LOWERED = bytes(32 if chr(c) in '.,;:!?"()' else c for c in range(256)).lower()
#: A language keeps the terms that so many of its documents hold.
DOCUMENTS = 30
#: Different chunks that a task sums up before it hands them on.
CHUNKS = 400_000
#: Size of the filter that finds documents again: 8 MB, in the blocks that Spark's bitmaps have. SEED is that of Spark's xxhash64.
FILTER_BITS = 2**26
BLOCK_BITS = 2**15
SEED = 42
#: How many special terms each source lists.
LISTED = 50
#: A term's share in a billion, each count raised by 5.
SHARE = "1 + (1000000000BD * ({count} + 5)) div ({total} + 5 * terms)"


def filled(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])


def lowered_chunks(text: bytes) -> list[bytes]:
    return text.translate(LOWERED).split()


def chunk_counts(docs: DataFrame) -> DataFrame:
    """White-space chunks by group, summed over the documents of a task: lang, source, chunk, times and documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, holding = defaultdict(Counter), defaultdict(Counter)

        def summed() -> Iterator[pa.RecordBatch]:
            for (lang, source), own in times.items():
                columns = [*(pa.array([name] * len(own), pa.string()) for name in (lang, source)), pa.array(list(own), pa.binary()).cast(pa.string())]
                numbers = [pa.array(list(own.values()), pa.int64()), pa.array(map(holding[lang, source].__getitem__, own), pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, *numbers], names)
            times.clear()
            holding.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary())):
                chunks = lowered_chunks(text.as_py())
                times[lang, source].update(chunks)
                holding[lang, source].update(set(chunks))
            if sum(map(len, times.values())) > CHUNKS:
                yield from summed()
        yield from summed()

    names = ["lang", "source", "chunk", "times", "documents"]
    return filled(docs).mapInArrow(count, "lang string, source string, chunk string, times long, documents long")


def with_terms(counts: DataFrame) -> DataFrame:
    """Rows of ``counts`` (chunk and others), sorted by chunk in each partition, once for each term of their chunk.

    The rows of a chunk come together, so it is taken apart once and its terms go to all of them.
    """

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch["chunk"].dictionary_encode()
            spelled = [re.findall(TERM, chunk) for chunk in coded.dictionary.to_pylist()]
            own = [spelled[i] for i in coded.indices.to_pylist()]
            rows = batch.take(pa.array(np.repeat(np.arange(len(own)), [len(terms) for terms in own])))
            yield rows.append_column("term", pa.array([term for terms in own for term in terms], pa.string()))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counts.schema)
    return counts.sortWithinPartitions("chunk").mapInArrow(spell, f"{schema}, term string")


def hash_filter(rows: DataFrame, hashed: Column) -> np.ndarray:
    """A bitmap of fixed size with a bit for the hash of every one of ``rows``; others share a bit by chance."""
    place = F.pmod(hashed, F.lit(FILTER_BITS))
    blocks = rows.groupBy(F.floor(place / BLOCK_BITS).alias("block")).agg(F.bitmap_construct_agg(place % BLOCK_BITS).alias("bits"))
    bitmap = np.zeros((FILTER_BITS // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for block, bits in blocks.collect():  # 2048 rows at most, however many rows there are
        bitmap[block] = np.frombuffer(bits, np.uint8)
    return bitmap.reshape(-1)


def document_chunks(docs: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """The distinct chunks of each row of ``docs`` that ``bitmap`` lets through: document (a number for the row), lang and chunk."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, chunks = [], []
            for i, text in enumerate(batch["text"].cast(pa.binary())):
                own = list(set(lowered_chunks(text.as_py())))
                place = np.fromiter((xxh64_intdigest(chunk, SEED) for chunk in own), np.uint64, len(own)) % np.uint64(FILTER_BITS)
                passed = np.flatnonzero(bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                owner += [i] * len(passed)
                chunks += [own[j] for j in passed]
            rows = batch.select(["document", "lang"]).take(pa.array(owner, pa.int32()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(chunks, pa.binary()).cast(pa.string())], ["document", "lang", "chunk"])

    numbered = filled(docs).select(F.monotonically_increasing_id().alias("document"), "lang", "text")
    return numbered.mapInArrow(pick, "document long, lang string, chunk string")


def term_counts(docs: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """Occurrences of each kept term in each group: lang, source, term and count.

    White-space chunks are counted per document and summed per group; each different chunk
    is then taken apart once, for the whole corpus, and its terms are joined back. Documents
    that hold a term are at least those of its most frequent chunk in each source and at
    most those of all its chunks. Only where ``documents`` lies between the two
    are the documents themselves compared.
    """
    # Dealt by chunk once, so all groups of a chunk are together when it is taken apart.
    groups = chunk_counts(docs).repartition("chunk").groupBy("chunk", "lang", "source")
    joined = saved(with_terms(groups.agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))), "chunk_terms")
    counts = joined.groupBy("lang", "source", "term")
    counts = saved(counts.agg(F.sum("times").alias("count"), F.max("documents").alias("least"), F.sum("documents").alias("most")), "term_counts")

    bounds = counts.groupBy("lang", "term").agg(F.sum("least").alias("least"), F.sum("most").alias("most"))
    between = saved(bounds.where((F.col("least") < documents) & (F.col("most") >= documents)).select("lang", "term"), "unsure_terms")
    unsure = saved(joined.select("lang", "term", "chunk").join(between, ["lang", "term"]).distinct(), "unsure_chunks")
    held = document_chunks(docs, hash_filter(unsure, F.xxhash64("chunk"))).join(unsure, ["lang", "chunk"])
    compared = held.groupBy("lang", "term").agg(F.count_distinct("document").alias("n")).where(F.col("n") >= documents)
    kept = bounds.where(F.col("least") >= documents).select("lang", "term").unionByName(compared.select("lang", "term"))
    return counts.select("lang", "source", "term", "count").join(kept, ["lang", "term"])


def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the terms of a batch (lang, shares), how far each two sources a < b lie apart in all: lang, a, b and value."""
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for lang in set(langs):
            shares = batch["shares"].filter(pa.array(langs == lang)).flatten().to_numpy().reshape((langs == lang).sum(), -1)
            a, b = np.triu_indices(shares.shape[1], 1)
            value = np.zeros(len(a), np.int64)
            for row in shares:
                value += np.abs(row[a] - row[b])
            columns = [pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(value)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, documents: int = DOCUMENTS, listed: int = LISTED) -> DataFrame:
    """Compare the sources of each language in ``docs`` (text, lang, source) by how often they use its terms.

    A language keeps the terms that at least ``documents`` of its documents hold. A term's share in a
    group is counted in billionths, each count raised by 5. All arithmetic is exact.

    Returns lang, source, part, item, value and rank, from 1 in each source and part:
    part ``pair`` has every other source of the language and the sum of all differences in
    share; part ``term`` has the terms that the source uses more than the language as a
    whole, and by how much, down to rank ``listed``. A null text, lang or source is read as
    empty. Sources without a term are compared too. Repeated rows count as documents
    of their own; other columns are ignored.
    """
    counts = saved(term_counts(docs, documents), "kept_terms")
    languages = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")]).distinct()
    groups = groups.join(totals, ["lang", "source"], "left").join(languages, "lang", "left").fillna(0)
    groups = saved(groups, "source_totals")

    # Every term has one share for each source of its language, in the order of their names.
    sources = groups.groupBy("lang", "terms").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"))
    by_term = counts.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "count"))).alias("counts"))
    share = SHARE.format(count="coalesce(try_element_at(counts, s.source), 0)", total="s.total")
    shares = by_term.join(sources, "lang").select("lang", F.expr(f"transform(sources, s -> {share})").alias("shares"))
    apart = shares.mapInArrow(differences, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    named = sources.select("lang", "sources", F.posexplode("sources").alias("a", "one"))
    named = named.select("lang", "a", F.col("one.source").alias("source"), F.posexplode("sources").alias("b", "other")).where("a != b")
    named = named.select("lang", "source", F.col("other.source").alias("item"), F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    pairs = named.join(apart, ["lang", "a", "b"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    whole = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    own = counts.join(whole, ["lang", "term"]).join(groups, ["lang", "source"])
    more = F.expr(f"({SHARE.format(count='count', total='total')}) - ({SHARE.format(count='lang_count', total='lang_total')})")
    special = own.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value")).where("value > 0")

    in_order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(in_order)
    return pairs.withColumn("rank", rank).unionByName(special.withColumn("rank", rank).where(F.col("rank") <= listed))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of the documents table."""
    return source_divergence(read_table(spark, folder, "documents"))
