"""License labels on common notices, and base phrases against a plain search."""

import random
import re

from sensorlake.llm import licenses
from tests.llm.documents import frame, rows, words

NOTICES = {
    "SPDX-License-Identifier: MIT": "mit",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0",
    "SPDX-License-Identifier: CC-BY-4.0": "cc-by,cc-by-4.0",
    "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by,cc-by-sa",
    "SPDX-License-Identifier: LGPL-3.0-only": "lgpl-3.0",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY': "mit",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "gpl,lgpl-3.0",
    "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007": "gpl,gpl-3.0",
    "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License": "agpl-3.0,gpl",
    "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License": "gpl,gpl-2.0",
    "the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": "gpl,lgpl-2.1",
    "Apache License\nVersion 2.0, January 2004": "apache-2.0",
    "Mozilla Public License, version 2.0": "mpl-2.0",
    "the identifier of the software license and the version 2.0 of the public notes": "",
    "this software is free of charge to the general public and all of the names of the license": "",
}


def test_common_notices(spark):
    data = [(i, f"Some words before. {text} And words after.", None, None, 0) for i, text in enumerate(NOTICES)]
    found = {r.doc_id: r.labels for r in licenses.label_documents(frame(spark, data)).collect()}
    assert {text: found[i] for i, text in enumerate(NOTICES)} == NOTICES


def test_base_columns_equal_a_plain_search(spark):
    pick = random.Random(9)
    parts = ["CC", "by", "general", "Public", "license", "all", "rights", "reserved", "cc-BY", "General Public License", *words(9, 4)]
    data = rows() + [(500 + i, " ".join(pick.choices(parts, k=60)), None, None, 0) for i in range(40)]
    want = []
    for doc_id, text, *_ in data:
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(found)) if found[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        want.append((doc_id, len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))))
    got = licenses.label_documents(frame(spark, data)).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
