"""Licence texts found in other spellings."""

from __future__ import annotations

from cohortlens.llm import licenses


def test_whole_texts_and_notices(spark, documents):
    mit = licenses.TEXTS["MIT"]
    british = "The MIT Licence\n\nCopyright (c) 2020 A. Person\n\n" + mit
    docs = documents([
        "Copyright 1999-2004 Someone, all rights reserved\n" + mit.upper().replace(",", " ,"), mit.replace("restriction", "limit"), None, "", "?!",
        "prose\nreleased under the  MIT licence\nmore", "prose released under the MIT License. more", licenses.TEXTS["BSD-3-Clause"], british.removeprefix("The "),
        "Licensed under the Apache License, Version 2.0.\nLicensed under the Apache License, Version 2.0.", "word " * 100_000,
    ]).withColumnRenamed("source", "license")
    got = sorted((r.doc_id, r.license, r.whole) for r in licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect())
    assert got == [(0, "MIT", True), (5, "MIT", False), (7, "BSD-3-Clause", True), (8, "MIT", True), (9, "Apache-2.0", False)]
    assert licenses.scan_licenses(docs.limit(0), licenses.known_licenses(spark)).count() == 0


def test_long_texts_and_licences_named_without_an_article(spark, documents):
    texts = licenses.long_texts()
    apache = texts["Apache-2.0"]
    docs = documents([
        *texts.values(), apache.replace("[yyyy] [name of copyright owner]", "2021 A. Person"), apache[: apache.index("END OF TERMS")],
        "prose\nLicensed under CC BY-NC 4.0.\nmore", "Licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License.",
    ])
    got = {(r.doc_id, r.license, r.whole) for r in licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()}
    n = len(texts)
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"} <= set(texts)
    assert got == {(i, k, True) for i, k in enumerate(texts)} | {(n, "Apache-2.0", True), (n + 1, "Apache-2.0", True), (n + 2, "CC-BY-NC-4.0", False), (n + 3, "CC-BY-ND-3.0", True)}


def test_every_known_notice_is_found_inside_a_longer_text(spark, documents):
    notices = ["Released under the GNU GPL v3.", "Distributed under the CC BY 4.0.", "Available under the CC0 1.0."]
    docs = documents([f"prose\n{notice}\n\nmore" for notice in notices])
    got = {(r.doc_id, r.license, r.whole) for r in licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert got == {(0, "GPL-3.0", False), (1, "CC-BY-4.0", False), (2, "CC0-1.0", False)}
