"""Notices found by their wording, and inheritance from the nearest directory."""

from workgauge.llm.licenses import file_licenses

FILES = [
    (1, "LICENSE", "Released under the MIT License."),
    (2, "a/COPYING.txt", "Some name\n\nThis work is licensed under the GNU General Public License, version 3."),
    (3, "a/b/c/main.py", "print(1)"),
    (4, "a/b/own.py", "licensed under the APACHE license, version 2.0!\ncode here"),
    (5, "readme", None),
    (6, "ab/x", ""),
    (7, None, "no path and no notice"),
    (8, "z/long.txt", "licence words the under version " * 20_000),
    (9, "a/b/LICENSE", "nothing that any template says"),
    (10, "a/b/nc", "x\nLicensed under CC BY-NC 4.0."),
    (10, "a/b/nc", "x\nLicensed under CC BY-NC 4.0."),
]


def test_own_notice_or_nearest_licence_file(spark):
    files = spark.createDataFrame([(*f, "clash") for f in FILES], "doc_id long, path string, text string, license string")
    got = sorted((r.doc_id, r.license, r.source) for r in file_licenses(files.repartition(3)).collect())
    assert got == [
        (1, "MIT", "own"), (2, "GPL-3.0", "own"), (3, "GPL-3.0", "a/COPYING.txt"), (4, "Apache-2.0", "own"),
        (5, "MIT", "LICENSE"), (6, "MIT", "LICENSE"), (7, None, None), (8, "MIT", "LICENSE"),
        (9, "GPL-3.0", "a/COPYING.txt"), (10, "CC-BY-NC-4.0", "own"), (10, "CC-BY-NC-4.0", "own")]
    assert file_licenses(files.limit(0)).count() == 0


def test_words_around_a_notice_do_not_count(spark):
    texts = [
        ("proprietary", "Copyright (c) 2020 Example Inc. All rights reserved."),
        ("Apache-2.0", "# SPDX-License-Identifier: Apache-2.0"),
        ("MIT OR Apache-2.0", "/* SPDX-License-Identifier: MIT OR Apache-2.0 */"),
        ("MIT", "This small tool by Jane Example was released under the MIT License in spring, as was its manual."),
        ("BSD-3-Clause", "Copyright 2020 Example. All rights reserved.\n\n# Redistribution and use in source and binary\n"
                         "# forms, with or without modification, are permitted provided that"),
        (None, "The rights of way are reserved for all who walk."),
    ]
    # The weight of other words grows with the number of files.
    rows = [(i, f"f{i}", t) for i, (_, t) in enumerate(texts)]
    more = spark.range(1000, 21000).selectExpr("id", "concat('g', id)", "'the use of all in this work is under version 2'")
    files = spark.createDataFrame(rows, "doc_id long, path string, text string").union(more)
    got = file_licenses(files).filter("doc_id < 1000 or license is not null").collect()
    assert [r.license for r in sorted(got, key=lambda r: r.doc_id)] == [name for name, _ in texts]


def test_standard_headers_and_licence_files(spark):
    mit = ("Copyright (c) 2020 Example\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including")
    gnu = ("# it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version {}"
           " of the License, or\n# (at your option) any later version.")
    texts = [
        ("MIT", mit), ("MIT", "MIT License"), ("GPL-3.0", gnu.format("", 3)), ("GPL-2.0", gnu.format("", 2)),
        ("AGPL-3.0", gnu.format("Affero ", 3)),
        ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n"),
        ("Apache-2.0", "                                 Apache License\n                           Version 2.0, January 2004\n"),
        ("CC-BY-SA-4.0", "This text is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ]
    rows = [(i, f"{i}/LICENSE", t) for i, (_, t) in enumerate(texts)] + [(100 + i, f"{i}/src/main.c", "int x;") for i in range(len(texts))]
    got = {r.doc_id: r.license for r in file_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert [got[i] for i in range(len(texts))] == [got[100 + i] for i in range(len(texts))] == [name for name, _ in texts]


def test_similar_licences_are_told_apart(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that:\n"
           "1. Redistributions of source code must retain the above copyright notice.\n2. Redistributions in binary form must reproduce it.\n")
    texts = [
        ("BSD-2-Clause", bsd), ("BSD-3-Clause", bsd + "3. Neither the name of the holder may be used to endorse or promote products."),
        (None, "Apache License, Version 1.1"), (None, "licensed under a Creative Commons Attribution 3.0 International License"),
        (None, "This file is not licensed under the MIT License, whatever you heard."), ("ISC", "Licensed under the ISC License."),
        ("MIT", "This is not free of bugs. Released under the MIT License."),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted"),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        ("EPL-2.0", "made available under the\nterms of the Eclipse Public License 2.0 which is available at"),
    ]
    files = spark.createDataFrame([(i, None, t) for i, (_, t) in enumerate(texts)], "doc_id long, path string, text string")
    got = sorted((r.doc_id, r.license) for r in file_licenses(files).collect())
    assert got == [(i, name) for i, (name, _) in enumerate(texts)]
