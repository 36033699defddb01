from __future__ import annotations

import random
import re
from collections import Counter

from tidemart.llm.licenses import LICENSE_TEXTS, NOTICES, find_notices


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def plain(text, notices=NOTICES):
    """A plain search: slides a window as long as the notice over the text, one place at a time."""
    found, have = {}, shingles(text or "")
    for name, notice in notices:
        want = shingles(notice)
        inside, most = Counter(), 0
        different = set(want)
        for i, shingle in enumerate(have):
            if shingle in different:
                inside[shingle] += 1
            if i >= len(want) and have[i - len(want)] in different:
                inside[have[i - len(want)]] -= 1
                inside = +inside if not inside[have[i - len(want)]] else inside
            most = max(most, len(inside))
        if most / len(different) >= 0.8:
            found[name] = max(found.get(name, 0), most / len(different))
    return found


def test_notices_match_a_plain_search(spark, odd_docs):
    made_up = ["Some words. " + notice + ". And more of them" for _, notice in NOTICES] + [notice for _, notice in NOTICES]
    made_up += ["released under the  MIT\nlicense; licensed under CC BY-NC 4.0!", "under the MIT License", "This work is licensed under the GNU General Public License, edition 3"]
    docs = odd_docs.union(spark.createDataFrame([(100 + i, t, None, None) for i, t in enumerate(made_up)], odd_docs.schema))
    found = {}
    for r in find_notices(docs).collect():
        found.setdefault(r.doc_id, {})[r.license] = r.containment
    assert found == {r.doc_id: f for r in docs.collect() if (f := plain(r.text))}
    assert len(found) >= 2 * len(NOTICES)
    assert find_notices(odd_docs.limit(0)).count() == 0


def test_headers_whole_texts_short_notices_and_spdx_lines(spark):
    # Made-up documents around real license wording.
    mit = next(n for name, n in NOTICES if name == "MIT" and "hereby granted" in n)
    gpl = (LICENSE_TEXTS / "GPL-3.0.txt").read_text("utf-8")
    wanted = {
        "Some story. All rights\nreserved.": {"LicenseRef-All-Rights-Reserved"},
        "Overall rights reserved": set(),
        f"Copyright someone. {mit.replace('merge, ', '')} More words.": {"MIT"},
        "# SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0\ncode": {"MIT", "Apache-2.0", "GPL-2.0-only"},
        "Licensed under the Apache License 2.0": {"Apache-2.0"},
        "no warranty " + gpl[: gpl.index("How to Apply These Terms")] + " as published by the Free Software Foundation": {"GPL-3.0"},
    }
    docs = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in find_notices(docs).collect()}
    assert found == {(k, name) for k, names in enumerate(wanted.values()) for name in names}


def test_whole_licenses_and_damaged_notices_match_a_plain_search(spark):
    """Texts around the least containment, beside other licenses, lose none but the rare pairs that no band brings together."""
    draw = random.Random(6)
    texts = [(f.stem, f.read_text("utf-8")) for f in sorted(LICENSE_TEXTS.glob("*.txt"))]
    notices = [*NOTICES, *texts]
    made_up = []
    for k in range(260):
        words = notices[k % len(notices)][1].split()
        for _ in range(draw.randrange(len(words) // 20 + 2)):  # each changed word takes up to five shingles
            words[draw.randrange(len(words))] = draw.choice(["", "changed", "two words"])
        made_up.append(" ".join([draw.choice(NOTICES)[1], *words, "repeated end of it " * 3, draw.choice(NOTICES)[1]]))
    docs = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    found = {(r.doc_id, r.license): r.containment for r in find_notices(docs, notices).collect()}
    wanted = {(k, name): share for k, text in enumerate(made_up) for name, share in plain(text, notices).items()}
    assert found.items() <= wanted.items()
    assert len(found) >= 0.995 * len(wanted) > 500
