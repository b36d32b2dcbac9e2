"""CSV and JSON sources and sinks: control-table CSVs, bulk-copy CSV outputs, the staged quote
CSV and the batch manifest.

Spark's CSV defaults trim values, escape quotes with a backslash and treat a
doubled quote inside a field as text; every reader and writer here sets the
options that keep hand-typed text exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesheet.operators.catalog import default_missing_columns
from pricesheet.operators.ordering import with_position

# Options shared by every CSV read and write.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "nullValue": "", "dateFormat": "yyyy-MM-dd"}

# Column names of the hand-edited control files and the table fields they fill.
MAPPING_CSV_FIELDS = {"Column": "header", "Bucket": "bucket", "Notes": "notes"}
ALIAS_CSV_FIELDS = {"SourceColumn": "header", "ProposedSupplier": "alias_supplier", "ProposedChannel": "alias_channel"}

QUOTE_CSV_SCHEMA = (
    "pip_code string, product_name string, pack_size string, supplier string, channel string, "
    "source_column string, valid_from date, quoted_on date, batch_id string, quoted_price double"
)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file read as text columns, with its line order as ``_line`` (0-based, increasing)."""
    df = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false").csv(path)
    return df.withColumn("_line", F.monotonically_increasing_id())


def _control_table(spark: SparkSession, path: str, fields: dict[str, str], ordinal: str) -> DataFrame:
    raw = read_csv_strings(spark, path)
    present = {src: dst for src, dst in fields.items() if src in raw.columns}
    df = raw.select("_line", *[F.col(f"`{src}`").alias(dst) for src, dst in present.items()])
    df = default_missing_columns(df, {dst: "string" for dst in fields.values()})
    numbered = with_position(df, F.col("_line").asc())
    return numbered.select(F.col("position").alias(ordinal), *fields.values())


def read_mapping_csv(spark: SparkSession, path: str) -> DataFrame:
    """The column mapping from its CSV form: ``map_no`` (1-based file order), header, bucket, notes.

    Text is exact, trailing spaces and embedded commas included; empty fields are
    NULL. A file without a Notes column gives NULL notes.
    """
    return _control_table(spark, path, MAPPING_CSV_FIELDS, "map_no")


def read_alias_csv(spark: SparkSession, path: str) -> DataFrame:
    """The alias overrides from their CSV form: ``alias_no`` (1-based file order), header, supplier, channel."""
    return _control_table(spark, path, ALIAS_CSV_FIELDS, "alias_no")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as header-bearing CSV for a database bulk copy; NULL and empty text are written empty."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_quote_csv(spark: SparkSession, path: str) -> DataFrame:
    """A quote CSV loaded by position, typed, failing on any malformed line."""
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("enforceSchema", "true")
        .schema(QUOTE_CSV_SCHEMA)
        .csv(path)
    )


def csv_header_line(spark: SparkSession, path: str) -> str:
    """The first line of the CSV output at ``path``."""
    first = spark.read.text(path).limit(1).collect()
    return first[0][0] if first else ""


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Write the manifest as JSON that keeps NULL fields."""
    manifest.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_manifest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(path)
