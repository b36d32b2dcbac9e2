"""Fixed vocabularies of the price-sheet rules, kept together in one place.

Each value here decides a result, so tests and docs refer to these names rather
than repeating the lists. Callers may pass their own lists to the functions that
use them; these are the defaults.
"""

from __future__ import annotations

# The five column buckets, as written to outputs.
BUCKET_REFERENCE = "Reference/Derived"
BUCKET_MASTER = "Master/DM+D"
BUCKET_ORDER_QTY = "Order Qty"
BUCKET_PRICE = "Supplier/Price"
BUCKET_OTHER = "Other/Meta"

# Substrings of the normalised notes that exclude a column from staging.
EXCLUSION_KEYWORDS = (
    "ref only",
    "reference",
    "derived",
    "duplicate",
    "do not stage",
    "not part of staging",
    "exclude",
)

# Substrings of the normalised bucket text, tested in this order after the notes.
MASTER_WORDS = ("master", "dm")
ORDER_QTY_WORDS = ("order", "qty")  # both must occur
PRICE_WORDS = ("supplier", "price")
REFERENCE_WORDS = ("reference", "derived")

# Exact header names of the identity columns: product key, product name, pack size.
KEY_HEADER = "PIP Code"
NAME_HEADER = "Product Name"
PACK_HEADER = "Pack Size"

# Three-letter month tokens in calendar order, plus 'sept'; 'sep' is tried before 'sept'.
MONTH_TOKENS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "sept", "oct", "nov", "dec")
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Filler words deleted from a price header, in this order, before channel detection.
NOISE_WORDS = ("price", "concessions", "orderlist", "last purchased")

# Sales channel rules, tried in this order; the last rule that matches sets the channel.
# Each alternative is matched between word boundaries, case ignored.
CHANNEL_RULES = (
    ("Direct", (r"direct",)),
    ("Proposition", (r"prop", r"proposition")),
    ("T&R", (r"t\s*&\s*r", r"t\s*and\s*r")),
    ("Short-dated", (r"short[-\s]?dated", r"s/d")),
    ("Spot", (r"spot\s*buy", r"spot-buy", r"spot")),
    ("Promo", (r"promo", r"promotion", r"promotional")),
    ("Tender", (r"tender", r"tendered")),
)

# Whole cell texts that a spreadsheet reader takes as an empty cell.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Marker for a missing cell in column signatures, and the separator between cells.
MISSING_MARKER = "<NA>"
SIGNATURE_SEPARATOR = "|"

# Separator between member headers in the duplicate-column report.
MEMBER_SEPARATOR = "; "

# Batch ids are this prefix followed by the UTC run time as yyyyMMdd'T'HHmmss'Z'.
BATCH_PREFIX = "initial_migration_"

# Output names of one batch, in manifest order.
OUTPUT_NAMES = ("products", "suppliers", "supplier_items", "price_quotes", "reference_columns", "duplicates")
