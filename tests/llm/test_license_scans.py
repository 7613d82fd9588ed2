"""Licence texts, headers and notices, and their inheritance along directories."""

from __future__ import annotations

import pytest

from sluice.llm.license_scans import GNU, build_templates, name_license, scan_licenses, template_texts, whole_texts
from sluice.llm.queries import document_licenses

#: A header in the usual wording, wrapped as in source files; made up for the test around the licence's name.
HEADER = """frob.c - turns knobs
Copyright (C) 2019 Some Author

This program is free software; you can redistribute it and/or modify
it under the terms of the {title} as published by
the Free Software Foundation; either version {version} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY. See the {title} for more details."""


@pytest.fixture(scope="module")
def templates():
    return build_templates(template_texts())


def commented(text: str, mark: str = " *") -> str:
    return "/*\n" + "".join(f"{mark} {line}\n" for line in text.split("\n")) + " */\nint main() { return 0; }\n\nint license(void);\n"


def test_every_template_names_its_own_licence(templates):
    for name, text in template_texts():
        assert name_license(text, templates)[1] == name
        assert name_license("Copyright 2021 Some Author\n\n" + text, templates)[1] == name


def test_wrapped_headers_in_comments(templates):
    for name, (title, version, _) in GNU.items():
        header = HEADER.format(title=title, version=version)
        assert [name_license(commented(header, mark), templates)[1] for mark in (" *", "#", "//")] == [name] * 3


def test_whole_texts_in_comments_are_not_judged_by_one_line(templates):
    whole = {name: text for name, text in template_texts() if len(text) > 600}
    assert {"BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT"} <= set(whole)
    for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT"):
        assert name_license(commented(whole[name]), templates)[1] == name


@pytest.mark.parametrize("text, name", [
    ("// SPDX-License-Identifier: MIT\nint x;", "MIT"), ("# SPDX-License-Identifier: GPL-2.0-or-later\nimport x", "GPL-2.0"),
    ("Copyright 2009 The Authors. All rights reserved.\nUse of this source code is governed by a BSD-style\nlicense that can be found in the LICENSE file.", "BSD-3-Clause"),
    ("Copyright 2020 Some Firm. All rights reserved.", "proprietary"), ("Released under the MIT Licence.", "MIT"),
    ("# SPDX-License-Identifier: BSD-4-Clause", None), ("Licensed under CC BY-ND 4.0.", None), ("the license", None), ("License", None),
    ("a driving license test was passed", None), ("Permission to use the garden was given.", None), ("\n\n", None)])
def test_short_notices_and_texts_without_one(templates, text, name):
    assert (name_license(text, templates) or (0, None))[1] == name


def test_own_notices_and_the_nearest_licence_file(spark):
    whole = dict(sorted(template_texts(), key=lambda t: len(t[1])))  # the longest template of each licence
    rows = [("LICENSE", "Released under the MIT License."), ("a/LICENSE.txt", "x\nLicensed under the Apache License, Version 2.0."),
            ("a/b/c.py", "code"), ("a/own.py", "Some text. Licensed under CC BY-NC 4.0."), ("ab/d.py", None), ("e.py", "a driving license test was passed"),
            ("g/COPYING", whole["GPL-3.0"]), ("g/COPYING.LESSER", whole["LGPL-3.0"]), ("g/src/deep/f.c", ""), (None, "All rights reserved."), (None, None)]
    files = spark.createDataFrame([(*r, "x") for r in rows], "path string, text string, license string")
    got = {r["path"]: (r["license"], r["inherited_from"]) for r in scan_licenses(files).filter("path is not null").collect()}
    assert got == {"LICENSE": ("MIT", None), "a/LICENSE.txt": ("Apache-2.0", None), "a/b/c.py": ("Apache-2.0", "a"),
                   "a/own.py": ("CC-BY-NC-4.0", None), "ab/d.py": ("MIT", ""), "e.py": ("MIT", ""), "g/COPYING": ("GPL-3.0", None),
                   "g/COPYING.LESSER": ("LGPL-3.0", None), "g/src/deep/f.c": ("LGPL-3.0", "g")}
    assert scan_licenses(files).count() == len(rows)
    assert scan_licenses(files.limit(0)).count() == 0


def test_documents_take_the_licence_text_of_their_source(spark, tmp_path):
    whole = dict(whole_texts())
    owned = {name: f"Copyright 2021 Some Author\n\n{whole[name]}" for name in ("MIT", "Apache-2.0", "ISC", "MPL-2.0")}
    rows = [(1, "a", owned["MIT"]), (2, "a", "plain words"), (3, "a", None), (4, "a", "Some text. Licensed under CC BY-NC 4.0."),
            (5, "a/b", "more words"), (6, "a/c", owned["Apache-2.0"]), (7, "a/c", "words"),
            (8, "d", "Released under the MIT License."), (9, "d", "words beside a mere notice"), (10, "d", commented(whole["ISC"])),
            (11, None, owned["ISC"]), (12, None, "words"), (13, "", owned["MPL-2.0"]), (14, "11", "words"), (15, "", "words")]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: (r["license"], r["inherited_from"]) for r in document_licenses(spark, str(tmp_path)).collect()}
    assert got == {1: ("MIT", None), 2: ("MIT", "a"), 3: ("MIT", "a"), 4: ("CC-BY-NC-4.0", None), 5: ("MIT", "a"), 6: ("Apache-2.0", None),
                   7: ("Apache-2.0", "a/c"), 8: ("MIT", None), 9: (None, None), 10: ("ISC", None), 11: ("ISC", None), 12: (None, None),
                   13: ("MPL-2.0", None), 14: (None, None), 15: (None, None)}
