import re

from pampa.llm.licenses import _GATE, FORMS, LICENCES, PASSAGES, PHRASES, scan_licences, spdx_identifiers
from tests.llm.odd_documents import frame, generated
from tests.llm.test_decontamination import words


def test_phrases_equal_a_plain_search(spark):
    said = ["CC BY cc by, CC-BY cc", "All rights reserved. All rights all rights reserved", "GNU General\nPublic (License)",
            "x general public license y cc  by", "cc", "by cc", "ccc by"]
    docs, rows = frame(spark, [*said, *generated(n=10), " ".join(said * 50)])
    for r in scan_licences(docs).collect():
        w = words(rows[r["doc_id"]][1])
        places = {label: [i for i in range(len(w)) if w[i:i + len(p.split())] == p.split()] for p, label in PHRASES.items()}
        assert r["n_words"] == len(w)
        assert sorted(r["places"]) == sorted(i for p in places.values() for i in p)
        assert sorted(r["phrases"]) == sorted(label for label, p in places.items() if p)


def test_notices(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["gpl-3.0"],
        "Released under the MIT License. SPDX-License-Identifier: BSD-3-Clause": ["mit", "bsd-3-clause"],
        "the mit of it; transmit license": [],
        "Licensed under the GNU Affero General Public License v3": ["agpl-3.0"],
    }
    docs, _ = frame(spark, list(cases))
    got = {r["text"]: [n["label"] for n in r["notices"]] for r in scan_licences(docs).collect()}
    for text, labels in cases.items():
        assert got[text] == labels, text
    assert len(LICENCES) * len(FORMS) >= 200
    for _, _, names in LICENCES:
        re.compile(names)
    assert scan_licences(docs.limit(0)).count() == 0


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the distribution. """
NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission. """
AS_IS = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
FSF = "as published by the Free Software Foundation"
GRANT = "Permission is hereby granted, free of charge, to any person"
FILES = "obtaining a copy of this software and associated documentation files (the \"Software\"), to deal"
FEE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
STANDARD = {
    BSD + AS_IS: "bsd-2-clause",
    BSD + "3. " + NAMES + AS_IS: "bsd-3-clause",
    BSD + "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization. 4. " + NAMES + AS_IS: "bsd-4-clause",
    f"{GRANT} {FILES} in the Software without restriction, including": "mit",
    f"{GRANT} {FILES} with the Software without restriction, including": "ncsa",
    f"{GRANT} or organization obtaining a copy of the software and accompanying documentation": "bsl-1.0",
    f"{FEE}, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
    f"{FEE}. THE SOFTWARE IS PROVIDED \"AS IS\" AND": "0bsd",
    f"modify it under the terms of the GNU General Public License {FSF}, either version 3 of the License, or": "gpl-3.0",
    f"modify it under the terms of the GNU General Public License {FSF}; either version 2 of the License, or": "gpl-2.0",
    f"modify it under the terms of the GNU General Public License version 2 {FSF}.": "gpl-2.0",
    f"under the terms of the GNU Lesser General Public License {FSF}; either version 2.1 of the License, or": "lgpl-2.1",
    f"under the terms of the GNU Lesser General Public License {FSF}, either version 3 of the License, or": "lgpl-3.0",
    f"under the terms of the GNU Affero General Public License {FSF}, either version 3 of the License, or": "agpl-3.0",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy": "mpl-2.0",
    "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\")": "mpl-1.1",
    "Eclipse Public License - v 2.0": "epl-2.0",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and": "zlib",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "cc-by-nc-sa-4.0",
    "Released under GPLv3.": "gpl-3.0",
}


def test_standard_headers_and_texts(spark):
    spdx = {f"// SPDX-License-Identifier: {i.upper()}{end}": label for i, label in spdx_identifiers().items() for end in ("", "-or-later", " */")}
    cases = STANDARD | spdx
    docs, _ = frame(spark, list(cases))
    got = {r["text"]: [n["label"] for n in r["notices"]] for r in scan_licences(docs).collect()}
    assert {t: got[t] for t in cases} == {t: [label] for t, label in cases.items()}


def test_every_passage_is_found(spark):
    # A passage without regular expression syntax is a text that it matches.
    plain = {passage: label for label, _, passage in PASSAGES if re.fullmatch("[a-z0-9 ]+", passage)}
    docs, _ = frame(spark, list(plain))
    got = {r["text"]: [n["label"] for n in r["notices"]] for r in scan_licences(docs).collect()}
    assert {t: got[t] for t in plain} == {t: [label] for t, label in plain.items()}


def test_every_notice_form_is_enough_alone(spark):
    cases = {
        "Permission is granted under the MIT terms.": ["mit"],
        "Permission is granted under CC BY 4.0.": ["cc-by-4.0"],
        "Available under the MIT terms.": ["mit"],
        "SPDX-License-Identifier: MIT": ["mit"],
        "The MIT licence": ["mit"],
    }
    docs, _ = frame(spark, list(cases))
    got = {r["text"]: [n["label"] for n in r["notices"]] for r in scan_licences(docs).collect()}
    assert {t: got[t] for t in cases} == cases


def test_texts_are_sifted_by_what_notices_hold():
    held = [" spdx license identifier ", " released under ", " licensed under the terms of ", " permission is granted under ", " license ", " licence "]
    for text in held + [f" {keyword}" for _, keyword, _ in PASSAGES]:
        assert re.search(_GATE, f" some words{text} "), text
    # One space, once: no alternative is tried at a place without one.
    assert re.fullmatch(r" \(\?:.*\)", _GATE) and "| " not in _GATE
    assert not re.search(_GATE, " the mit of it with or without fees zopf ")
