"""Known licences in documents, by digests of canonical text.

Texts are compared in a canonical form: lower case, no punctuation, no copyright lines, one spelling of
words that licences write differently.  A document is matched as a whole, and line by line for short
notices, with one hash join against the digests of the known texts.
"""

from __future__ import annotations

from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.tables import table
from cohortlens.storage import small_side

#: Words written differently in copies of one licence, and the spelling they are compared in.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sub license": "sublicense", "sub licence": "sublicense",
    "acknowledgement": "acknowledgment", "organisation": "organization", "favour": "favor", "honour": "honor",
    "non commercial": "noncommercial", "merchantibility": "merchantability", "https": "http", "v2": "version 2", "v3": "version 3",
}

#: Licences by SPDX identifier, as notices name them.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "BSD License"],
    "ISC": ["ISC License"],
    "CC0-1.0": ["Creative Commons Zero v1.0 Universal", "CC0 1.0"],
}
_CC_TERMS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
for (_code, _terms), (_version, _scope) in product(_CC_TERMS.items(), _CC_VERSIONS.items()):
    _title = f"Creative Commons {_terms if _version == '4.0' else _terms.replace('NoDerivatives', 'NoDerivs')} {_version}"
    NAMES[f"CC-{_code}-{_version}"] = [f"{_title} {_scope} License", f"{_title} {_scope}", f"{_title} License", _title, f"CC {_code} {_version}", f"CC {_code} {_version} License"]

_VERBS = [
    "Released under", "Licensed under", "Distributed under", "Available under", "This work is licensed under",
    "This project is licensed under", "This file is licensed under", "This software is released under",
]
LEADS = [verb + article for verb in _VERBS for article in ("", " the", " a", " an")]

_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NAMES = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Short full texts, without their title and copyright line; ``license_texts`` has the long ones.
TEXTS = {
    "MIT": f"""{_GRANT} and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "BSD-2-Clause": _BSD + _BSD_END,
    "BSD-3-Clause": _BSD + _BSD_NAMES + _BSD_END,
    "ISC": f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{_ISC_END}",
    "0BSD": f"{_ISC_GRANT}.\n\n{_ISC_END}",
}


def canonical(text: Column) -> Column:
    """The form in which licence texts are compared."""
    # A copyright line says "copyright" or (c) and a year, or "all rights reserved"; clauses that mention copyright stay.
    # A blank to be filled in, such as [yyyy] or <year>, counts as a year.
    out = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\n]*(copyright|\(c\)|©)[^\n]*(?:\d{4}|[\[{<]y)[^\n]*$|^[^\p{L}\n]*all rights reserved[^\p{L}\n]*$", " ")
    out = F.concat(F.lit(" "), F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for written, usual in SPELLINGS.items():
        out = F.replace(out, F.lit(f" {written} "), F.lit(f" {usual} "))
    return F.trim(out)


def long_texts() -> dict[str, str]:
    """Full texts of the longer licences by SPDX identifier, with their title."""
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("cohortlens.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")}


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of the built-in licences: full texts with and without their title, and one-line notices."""
    rows = [(k, text) for k, text in TEXTS.items()]
    rows += [(k, f"{name}\n\n{TEXTS[k]}") for k in TEXTS for name in [*NAMES.get(k, []), "BSD Zero Clause License"][:3]]
    # Copies often leave out the instructions that follow the terms.
    rows += [(k, part) for k, text in long_texts().items() for part in {text, "".join(text.partition("END OF TERMS AND CONDITIONS")[:2]), text.partition("END OF TERMS AND CONDITIONS")[0]}]
    rows += [(k, f"{lead} {name}.") for lead, (k, names) in product(LEADS, NAMES.items()) for name in names]
    return spark.createDataFrame(rows, "license string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and licence found in it: the id, ``license`` and ``whole``.

    ``whole`` is true when the entire document is the licence, else one of its lines is a known notice.
    Null and empty texts match nothing.
    """
    digests = known.select("license", F.sha2(canonical(F.col("text")), 256).alias("digest")).where(F.length(canonical(F.col("text"))) > 0).distinct()
    text = docs[text_col]
    # Any line may be a notice; one that is the whole text is looked up as such.
    lines = F.filter(F.split(text, "\n"), lambda line: (F.trim(line) != "") & (line != text))
    units = docs.select(
        docs[id_col].alias(id_col),
        F.explode(F.concat(F.array(F.struct(F.lit(True).alias("whole"), text.alias("part"))), F.transform(lines, lambda x: F.struct(F.lit(False).alias("whole"), x.alias("part"))))).alias("unit"),
    )
    found = units.select(id_col, "unit.whole", F.sha2(canonical(F.col("unit.part")), 256).alias("digest")).join(small_side(digests), "digest")
    return found.groupBy(id_col, "license").agg(F.max("whole").alias("whole"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences and licence notices that documents carry."""
    return scan_licenses(table(spark, data_dir, "documents"), known_licenses(spark))
