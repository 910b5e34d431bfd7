"""Licence notices as they stand in files: wrapped over lines, in comments, and as whole licence files."""

from __future__ import annotations

import textwrap

from issueflow.llm import licences

GPL_2 = """\
/*
 * frobnicate - turns knobs
 * Copyright (C) 2019 A. Writer
 *
 * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.
 */
int main(void) { return 0; }
"""
GPL_3 = """\
#!/usr/bin/env python
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
import sys
"""
MPL_2 = """\
/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */
"""
COPYING = """\
                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc.
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

                            Preamble

  The GNU General Public License is a free, copyleft license for
software and other kinds of works.
"""


def _licences(spark, files: dict[str, str | None]) -> dict[str, tuple]:
    rows = [(i, path, text, 0.5) for i, (path, text) in enumerate(files.items())]
    found = licences.licensed(spark.createDataFrame(rows, "doc_id long, path string, text string, cosine double")).collect()
    assert len(found) == len(files)
    return {r.path: (r.licence, r.inherited_from) for r in found}


def _commented(text: str) -> str:
    return textwrap.indent(textwrap.fill(text, 70), "// ") + "\nint x;\n"


def test_wrapped_headers_are_named(spark):
    bsd_2 = licences.BSD_CONDITIONS + licences.BSD_DISCLAIMER
    bsd_3 = licences.BSD_CONDITIONS + licences.BSD_ENDORSEMENT + licences.BSD_DISCLAIMER
    found = _licences(spark, {"a/x.c": GPL_2, "a/x.py": GPL_3, "a/x.js": MPL_2, "b/two.c": _commented(bsd_2), "b/three.c": _commented(bsd_3),
                              "b/none.c": None, "b/empty.c": "", "b/talk.txt": "The GNU General Public License is a licence.\nVersion 2 came first.",
                              "b/long.txt": "word " * 200_000 + "\nReleased under the MIT License.\n" + "word " * 200_000})
    assert {path: licence for path, (licence, _) in found.items()} == {
        "a/x.c": "GPL-2.0", "a/x.py": "GPL-3.0", "a/x.js": "MPL-2.0", "b/two.c": "BSD-2-Clause", "b/three.c": "BSD-3-Clause",
        "b/none.c": None, "b/empty.c": None, "b/talk.txt": None, "b/long.txt": "MIT"}


def test_files_below_a_licence_text_inherit_from_it(spark):
    mit = "MIT License\n\nCopyright (c) 2020 A. Writer\n\n" + textwrap.fill(licences.MIT_GRANT, 78) + "\n\n" + textwrap.fill(licences.MIT_REST, 78)
    found = _licences(spark, {"tool/COPYING": COPYING, "tool/src/main.c": "int x;", "tool/vendor/LICENSE.txt": mit, "tool/vendor/a/b.c": "int y;",
                              "other/c.c": "int z;"})
    assert found == {"tool/COPYING": ("GPL-3.0", None), "tool/src/main.c": ("GPL-3.0", "tool"), "tool/vendor/LICENSE.txt": ("MIT", None),
                     "tool/vendor/a/b.c": ("MIT", "tool/vendor"), "other/c.c": (None, None)}
