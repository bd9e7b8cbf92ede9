"""Licences of whole texts, notices and mentions.  Whole texts are shortened to
their title, some sentences that name other licences, and their end."""

from __future__ import annotations

import pytest

from tripstar.llm import licenses

GPL_3 = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

  13. Use with the GNU Affero General Public License.

  Notwithstanding any other provision of this License, you have
permission to link any covered work with a work licensed
under version 3 of the GNU Affero General Public License into a single
combined work.
                     END OF TERMS AND CONDITIONS

    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

use the GNU Lesser General
Public License instead of this License.
"""
MPL_2 = """Mozilla Public License Version 2.0
==================================

1.12. "Secondary License"
    means either the GNU General Public License, Version 2.0, the GNU
    Lesser General Public License, Version 2.1, or any later versions.

  This Source Code Form is "Incompatible With Secondary Licenses", as
  defined by the Mozilla Public License, v. 2.0.
"""
ZLIB = """This software is provided 'as-is', without any express or implied
warranty. In no event will the authors be held liable for any damages.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it freely.
"""
BOOST = """Boost Software License - Version 1.0 - August 17th, 2003

Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software and accompanying documentation.
"""
BSD_4 = """Copyright (c) 1990 Somebody. All rights reserved.

Redistribution and use in source and binary forms are permitted:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
3. All advertising materials mentioning features or use of this software
   must display an acknowledgement.
"""
CASES = {
    GPL_3: ["GPL-3"], MPL_2: ["MPL-2.0"], ZLIB: ["Zlib"], BOOST: ["BSL-1.0"], BSD_4: ["BSD-4-Clause"],
    GPL_3 + "\n\n" + MPL_2 + "\nReleased under the MIT License.\n": ["GPL-3", "MPL-2.0", "MIT"],
    "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    "Distributed under BSD 3-Clause terms.": ["BSD-3-Clause"],
    "All  rights\nreserved": ["All rights reserved"],
    "subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
    "Eclipse Public License - v 2.0": ["EPL-2.0"],
    "Under the European Union Public Licence, v. 1.2.": ["EUPL-1.2"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": ["CC-BY-NC-SA-4.0"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "The license of a driver is later than the permission, all provided in accord.": [],
    "": [], None: [],
}


def test_every_case_names_exactly_its_licences(spark):
    rows = [(i, text, "x", -1) for i, text in enumerate(CASES)]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, licenses string, found int")
    found = licenses.scan_licenses(docs).collect()
    assert len(found) == 2 * len(CASES)
    names = list(CASES.values())
    for row in found:
        assert row["licenses"] == names[row["doc_id"]], rows[row["doc_id"]][1]
        assert all(0 <= x["start"] < x["end"] <= len(rows[row["doc_id"]][1]) for x in row["found"])
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", [t for t in CASES if t])
def test_a_licence_is_found_inside_a_very_long_text(text):
    prose = "The river ran on. It was a long walk,\nand nobody spoke.\n\n" * 2000
    assert ([x["license"] for x in licenses.find_licenses(f"{prose}{text}\n\n{prose}")]
            == [x["license"] for x in licenses.find_licenses(text)])
