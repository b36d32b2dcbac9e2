"""Known licences in documents, by the digest of their canonical text, in Spark expressions only."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesheet.llm.common import ASCII_LOWER, ASCII_UPPER
from pricesheet.sources.tables import read_table

#: Full texts, each in a file named by its SPDX identifier.
TEXTS = Path(__file__).parent / "licenses"

#: One-line notices by SPDX identifier; the spellings below cover their usual wordings.
NOTICES = {
    "MIT": ["Licensed under the MIT License", "SPDX-License-Identifier: MIT"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", 'Licensed under the Apache License, Version 2.0 (the "License");', "SPDX-License-Identifier: Apache-2.0"],
    "GPL-2.0-only": ["Licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0-only"],
    "GPL-3.0-only": ["Licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0-only"],
    "AGPL-3.0-only": ["Licensed under the GNU Affero General Public License, version 3", "SPDX-License-Identifier: AGPL-3.0-only"],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0", "This Source Code Form is subject to the terms of the Mozilla Public", "SPDX-License-Identifier: MPL-2.0"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"],
    "ISC": ["Licensed under the ISC License", "SPDX-License-Identifier: ISC"],
    "Zlib": ["Licensed under the zlib License", "SPDX-License-Identifier: Zlib"],
    "Unlicense": ["SPDX-License-Identifier: Unlicense"],
    "CC0-1.0": ["Licensed under CC0 1.0", "SPDX-License-Identifier: CC0-1.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0", "SPDX-License-Identifier: CC-BY-NC-ND-4.0"],
}

#: The GNU licences' standard header, which names its version only when read over several lines.
GNU_HEADER = (
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} License "
    "as published by the Free Software Foundation; {version} of the License{later}."
)
GNU = {
    "GPL": ("General Public", ["1", "2", "3"]),
    "LGPL": ("Lesser General Public", ["2.1", "3"]),
    "AGPL": ("Affero General Public", ["3"]),
}
#: What such a header begins with, wherever its lines break; ``START`` is its first line, and each word may have a line of its own.
HEADER = r"(?is)\bthis\b.{1,80}?\bis\W+free\W+software\b"
START = r"(?i)^\W*this\b"
START_LINES = 5
#: Full texts are also found without the instructions that follow this.
END = "END OF TERMS AND CONDITIONS"

#: Every known licence has one of these; texts and lines without any are passed over before the costlier steps.
MARKER = r"(?i)licen[cs]|under|permi|subject to"

#: Lines that name an owner or a year and differ from copy to copy.
COPYRIGHT_LINE = r"(?m)^[\W_]*(copyright\b|\(c\)|©|all rights reserved).*$"

#: Spellings that mean the same, applied in this order to text in lower case with single spaces between words.
SPELLINGS = {
    r"\blicen[cs]e": "license",
    r"\bsub license": "sublicense",
    r"\bnon (commercial|infringement)": "non$1",
    r"\bcopyright owner": "copyright holder",
    r"\bcreative commons": "cc",
    r"\bcc attribution": "cc by",
    r"\b(v|ver) ?(?=\d)|\bversion ": "",
    r"\bgnu gpl\b": "gnu general public license",
    r"^(this|the) (work|software|project|file|text|document|code|program) is ": "",
    r"^(released|distributed|published|available|provided|made available) under\b": "licensed under",
    r"^licensed under (the )?(terms of )?(the )?": "licensed under ",
    r"^(the )?(new |modified |revised |simplified )?(mit|isc|zlib|bsd( [23] clause)?) license (mit )?(?=permission|redistribution|this software)": "",
    r"\b[1-3abc] (?=redistributions|neither the name|the origin of|altered source|this notice may)": "",
    r"\bneither the names? of .{1,200}? nor the names? of .{1,80}? may": "neither the name of the copyright holder nor the names of its contributors may",
    r"\bprovided by .{1,200}? as is\b": "provided by the copyright holders and contributors as is",
    r"\bin no event shall .{1,200}? be liable\b": "in no event shall the copyright holder be liable",
}


def canonical(text: Column) -> Column:
    """``text`` without case, punctuation, copyright lines and differences of spelling."""
    text = F.regexp_replace(F.translate(text, ASCII_UPPER, ASCII_LOWER), COPYRIGHT_LINE, "")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for pattern, same in SPELLINGS.items():
        text = F.regexp_replace(text, pattern, same)
    return F.trim(text)


def gnu_headers() -> list[tuple[str, str]]:
    """The GNU licences' headers in their usual wordings, as (license, text)."""
    found = []
    for short, (name, versions) in GNU.items():
        for version in versions:
            full = version if "." in version else version + ".0"
            for work in ("program", "library", "software", "file"):
                later = GNU_HEADER.format(work=work, name=name, version=f"either version {version}", later=", or (at your option) any later version")
                only = [GNU_HEADER.format(work=work, name=name, version=f"{start}version {version}", later="") for start in ("", "only ")]
                found += [(f"{short}-{full}-or-later", later), *((f"{short}-{full}-only", text) for text in only)]
    return found


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licences that come with the library, as (license, text)."""
    texts = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    texts += [(name, text[: text.index(END) + len(END)]) for name, text in texts if END in text]
    notices = [(name, text) for name, notices in NOTICES.items() for text in notices]
    return spark.createDataFrame(texts + notices + gnu_headers(), "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Where ``docs`` (doc_id, text) state a licence of ``known`` (license, text): one row for each place.

    A whole document, each of its lines, and each header that goes on to the next blank line
    is compared as an entire text: the digest of its canonical form is joined to the
    digests of the known licences.

    Returns doc_id, line (from 1; 0 for the whole document) and license. A document
    of one line is only reported whole. Null and empty texts state none; repeated rows
    repeat their results; other columns are ignored.
    """
    digest = F.sha2(canonical(F.col("text")), 256).alias("digest")
    unmarked = F.raise_error(F.concat(F.lit("A known text has none of the markers: "), "license"))
    digests = known.select("license", F.when(F.col("text").rlike(MARKER), digest).otherwise(unmarked).alias("digest")).distinct()
    lines = F.split("text", r"\r?\n")
    each = F.transform(lines, lambda text, i: F.struct((i + 1).alias("line"), text.alias("text")))
    joined = lambda line, n: F.array_join(F.slice(lines, line, n), "\n")
    header = lambda line: F.regexp_extract(joined(line, F.size(lines)), r"(?s)^.*?(?=\n[^\p{L}\p{N}]*(\n|$)|$)", 0)
    headers = F.transform(F.filter(each, lambda s: s.text.rlike(START) & joined(s.line, START_LINES).rlike(HEADER)), lambda s: F.struct(s.line.alias("line"), header(s.line).alias("text")))
    longer = F.filter(headers, lambda s: s.text.contains("\n"))
    whole = F.array(F.struct(F.lit(0).alias("line"), F.col("text")))
    own = F.when(F.size(lines) > 1, F.concat(whole, each, F.when(F.col("text").rlike(HEADER), longer).otherwise(F.slice(whole, 1, 0)))).otherwise(whole)
    texts = docs.where(F.col("text").rlike(MARKER)).select("doc_id", F.explode(own).alias("own")).select("doc_id", "own.*").where(F.col("text").rlike(MARKER))
    return texts.select("doc_id", "line", digest).join(digests, "digest").select("doc_id", "line", "license")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in the documents table."""
    return find_licenses(read_table(spark, folder, "documents"), known_licenses(spark))
