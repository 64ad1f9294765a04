"""Licences found by the digest of a canonical text.

Two copies of a licence differ in case, punctuation, line breaks, spelling and the names of their owners.
Once these are taken away, equal licences are equal texts, and one hash join finds them all. All work is
done by Spark's own functions.
"""

from __future__ import annotations

from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

#: Licence texts and the notices that stand for them in a line: identifier and text.
KNOWN = [
    ("MIT", _MIT), ("MIT", f"MIT License\n{_MIT}"), ("MIT", f"The MIT License (MIT)\n{_MIT}"),
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."), ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", _ISC), ("ISC", f"ISC License\n{_ISC}"), ("ISC", "Licensed under the ISC License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."), ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC0-1.0", "Released under CC0 1.0."),
    ("proprietary", "All rights reserved."), ("proprietary", "Proprietary and confidential."),
]

#: Titles that may stand above a text that does not begin with its own.
TITLES = {"BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'],
          "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "BSD License",
                           'BSD 3-Clause "New" or "Revised" License']}

#: Names by which notices call a licence.
NAMES = {
    "MIT": ["MIT License", "MIT"], "ISC": ["ISC License", "ISC"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2", "GNU Library General Public License, version 2 or later"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero 1.0"],
    **{f"MPL-{v}": [f"Mozilla Public License, version {v}", f"Mozilla Public License {v}", f"MPL {v}"] for v in ("1.1", "2.0")},
    **{f"GFDL-{v}": [f"GNU Free Documentation License, version {v}", f"GFDL {v}"] for v in ("1.2", "1.3")},
}
_GNU = {"GPL": ("General Public License", ["1.0", "2.0", "3.0"]), "AGPL": ("Affero General Public License", ["3.0"]),
        "LGPL": ("Lesser General Public License", ["2.1", "3.0"])}
for _short, (_long, _versions) in _GNU.items():
    for _version in _versions:
        NAMES[f"{_short}-{_version}"] = [
            f"{name}{number}{later}" for number in {_version, _version.removesuffix(".0")}
            for name in (f"GNU {_long}, version ", f"GNU {_short} version ", f"{_short} version ", f"{_short}v")
            for later in ("", " only", " or later", " or any later version", " or (at your option) any later version")]
for _kind, _long in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_kind}-{_version}"] = [f"CC {_kind} {_version}", *[
            f"Creative Commons {_long} {_version}{end}" for end in ("", " License", " International License", " Unported License")]]


def known_texts() -> list[tuple[str, str]]:
    """Identifier and text of all known licences and notices, with the headings that may stand above a whole text."""
    whole = [(name, text) for name, text in KNOWN if "\n" in text]
    for file in files("tidemark.llm").joinpath("licence_texts").iterdir():
        name, text = file.name.removesuffix(".txt").removesuffix(".regents"), file.read_text("utf-8")
        whole += [(name, text), *[(name, f"{title}\n{text}") for title in TITLES.get(name, [])]]
        if "END OF TERMS AND CONDITIONS" in text:  # often copied without the advice on its use that follows
            whole.append((name, text[:text.index("END OF TERMS AND CONDITIONS")] + "END OF TERMS AND CONDITIONS"))
    reserved = []
    for name, text in (known for known in whole if len(known[1]) < 4000):  # longer ones begin with a notice of their own
        title = next((title for title in ["MIT License", "The MIT License (MIT)", "ISC License", *TITLES.get(name, [])]
                      if text.startswith(f"{title}\n")), "")
        reserved.append((name, f"{title}\nAll rights reserved.\n{text[len(title):]}"))
    notices = [(licence, f"{verb} under {the}{name}") for licence, names in NAMES.items() for name in names
               for the in ("", "the ", "a ") for verb in ("Licensed", "Released", "Distributed", *[
                   f"This {what} is {done}" for what in ("work", "project", "software", "program", "file")
                   for done in ("licensed", "released", "distributed")])]
    tags = [(name, f"SPDX-License-Identifier: {name}{end}") for name in NAMES for end in ("", "-only", "-or-later")
            if not end or "GPL" in name or "GFDL" in name]
    return [*KNOWN, *whole, *reserved, *notices, *tags]

#: Spellings that mean the same: pattern and the form kept, on lower-case text.
SPELLINGS = [(r"licence", "license"), (r"non-infringement", "noninfringement"), (r"https?://(www\.)?", ""),
             (r"\bversion (?=[0-9])|\bv(?=[0-9])", ""), (r"sub-license", "sublicense"), (r"&", " and ")]

#: What names an owner at the head of a line and is no part of a licence, up to the end of its sentence.
#: "(c)" alone also numbers the items of a list, so a year must follow it; "copyright" also begins lines of
#: a licence's own text, so a sign, a year or a name must follow it.
OWNER = (r"^[\W_]*(?:(?i:copyright)[\s:]*(?:(?i:\(c\)|©)|[\[<{(]|(?:19|20)\d\d|"
         r"(?!(?i:notice|holder|owner|licen[sc]e|law|act|and|or|in|on|is|of|by|to|the|for|treat|protect|interest|statement|disclaimer)"
         r")\p{Lu})|©|(?i:\(c\))\s*(?:(?i:copyright)|(?:19|20)\d\d)).*?"
         r"(?:(?<![\s.]\p{L}|\b(?:Dr|Mr|Ms|St|Mrs|Prof))[.>;]\s+(?=\p{Lu})"
         r"|[\s.,;]+(?=(?i:all rights reserved|(?:licen[sc]ed|released) under))|$)")


def canonical_line(line: Column) -> Column:
    """A line in lower case, without owners, punctuation and repeated white space, in one spelling."""
    line = F.lower(F.regexp_replace(line, OWNER, ""))
    for pattern, kept in SPELLINGS:
        line = F.regexp_replace(line, pattern, kept)
    return F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))


def digest(lines: Column) -> Column:
    """The digest of canonical lines joined to one text, however they were broken."""
    return F.sha2(F.array_join(F.filter(lines, lambda line: line != ""), " "), 256)


def canonical_lines(text: Column) -> Column:
    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r\n|[\r\n]", -1), canonical_line)


def known_licences(spark: SparkSession) -> DataFrame:
    """The digests of all known texts: ``digest``, ``licence``."""
    names, texts = zip(*known_texts())
    known = spark.createDataFrame(pa.table({"licence": names, "text": texts}))
    return known.select(digest(canonical_lines(F.col("text"))).alias("digest"), "licence").dropDuplicates(["digest"])


def find_licences(docs: DataFrame, known: DataFrame | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``licence`` and ``notices``.

    ``licence`` is what the whole text is a copy of, or null. ``notices`` are the distinct licences, in
    order, that single lines of the text name in full. ``known`` may give other digests (``digest``,
    ``licence``); Spark picks the join by its size. Null and empty texts have neither. Repeated rows
    stay; rows that share an id share their notices. An empty table gives no rows.
    """
    known = known_licences(docs.sparkSession) if known is None else known
    lines = docs.select(F.col(id_column).cast("long").alias("doc_id"), canonical_lines(F.col(text_column)).alias("lines"))
    units = lines.select("doc_id", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), digest(F.col("lines")).alias("digest"))),
        F.transform(F.filter("lines", lambda line: line != ""),
                    lambda line: F.struct(F.lit(False).alias("whole"), F.sha2(line, 256).alias("digest"))))).alias("unit"))
    found = units.select("doc_id", "unit.*").join(known, "digest").groupBy("doc_id").agg(
        F.max(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"))
    return (docs.select(F.col(id_column).cast("long").alias("doc_id")).join(found, "doc_id", "left")
            .select("doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))


def run_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and licence notices of all documents."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
