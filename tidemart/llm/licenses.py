"""License notices in documents, found with DataFrame functions only.

Texts and templates (notices, file headers and whole license texts) become word shingles. A document holds a notice if some
stretch of its text, as long as the template, has at least 0.8 of the template's shingles. Three steps find them:

1. Shingles that no template has are dropped, by joining the short, fixed table of all templates' shingles.
2. What is left is seen through overlapping windows, twice as long as the templates they are for, so that any stretch lies in
   one. Windows and templates that share one of BANDS MinHash values make a candidate. Even in a window full of other licenses
   a notice has a similarity of 0.19, and 32 bands of one value each miss that once in 800 times; alone, it has 0.8.
3. For each candidate the best stretch is counted exactly, whatever the template's length.

Notices of fewer words than a shingle must occur as they are. SPDX lines name their licenses themselves. Licenses with
similar texts, such as two versions of one, can both be found; the containment is higher for the right one.

Words are runs of letters and digits, in lower case. Rows that share a doc_id count as one document.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.llm.storage import documents, stored

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

#: Notices by SPDX license identifier, in the forms that authors put into texts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("Apache-2.0", "Licensed under the Apache License 2.0"),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    ),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software.""",
    ),
    ("BSD-2-Clause", _BSD),
    (
        "BSD-3-Clause",
        """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "Zlib",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
        it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not be
        misrepresented; you must not claim that you wrote the original software.""",
    ),
    (
        "BSL-1.0",
        """Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at
        http://www.boost.org/LICENSE_1_0.txt)""",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("GPL-2.0", _GNU.format(name="General Public License", version=2)),
    ("GPL-3.0", _GNU.format(name="General Public License", version=3)),
    ("LGPL-2.1", _GNU.format(name="Lesser General Public License", version="2.1")),
    ("LGPL-3.0", _GNU.format(name="Lesser General Public License", version=3)),
    ("AGPL-3.0", _GNU.format(name="Affero General Public License", version=3)),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
]
#: Notices of fewer words than a shingle.
SHORT_NOTICES = [("LicenseRef-All-Rights-Reserved", "All rights reserved")]
#: Whole license texts, in files named by SPDX identifier.
LICENSE_TEXTS = Path(__file__).with_name("license_texts")
SHINGLE = 5
#: MinHash values of each window and template.
BANDS = 32
_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
SPDX_LINE = rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column) -> Column:
    """A 64-bit hash for each run of SHINGLE words."""
    last = F.size(words) - SHINGLE
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[words[i + k] for k in range(SHINGLE)]))


def _stated(text: Column, short: list[tuple[str, str]]) -> Column:
    """The licenses that short notices and SPDX lines in a text name."""
    between = r"[^\p{L}\p{N}]+"
    patterns = [(name, between.join(re.findall(r"[^\W_]+", notice.lower()))) for name, notice in short]
    named = [F.when(F.lower(text).rlike(rf"(?<![\p{{L}}\p{{N}}]){p}(?![\p{{L}}\p{{N}}])"), F.lit(name)) for name, p in patterns]
    lines = F.regexp_extract_all(text, F.lit(SPDX_LINE), F.lit(1))
    without_exceptions = F.transform(lines, lambda x: F.regexp_replace(x, r"[ \t]+WITH[ \t]+[^ \t()]+", ""))
    ids = F.flatten(F.transform(without_exceptions, lambda x: F.split(F.regexp_replace(x, "[()]", ""), r"[ \t]+(?:AND|OR)[ \t]+")))
    ids = F.transform(ids, lambda x: F.regexp_replace(x, r"[.:]+$", ""))
    return F.array_compact(F.concat(F.array(F.lit(None).cast("string"), *named), ids))


def _bands() -> Column:
    """The MinHash values of a group's shingles."""
    return F.array(*[F.min(F.xxhash64("shingle", F.lit(k))) for k in range(BANDS)])


def _candidates(hits: DataFrame, members: DataFrame, containment: float) -> DataFrame:
    """(row, template) where a window of the text and a template share a MinHash value. ``members`` has a row for each of
    the templates' different shingles. Templates of similar lengths share their windows, of two times ``width``."""
    templates = members.groupBy("template", "different", F.pow(2, F.ceil(F.log2("size"))).cast("int").alias("width")).agg(_bands().alias("bands"))
    least = {r["width"]: r["least"] for r in templates.groupBy("width").agg(F.min("different").alias("least")).collect()}  # one for each power of two
    if not least:
        return hits.select("row", F.lit(0).alias("template")).limit(0)
    windows = [F.struct(F.lit(w).alias("width"), (F.floor(F.col("at") / w) - k).alias("window"), F.lit(n * containment - 1e-6).alias("least")) for w, n in least.items() for k in (0, 1)]
    seen = hits.select("row", "shingle", F.explode(F.array(*windows)).alias("w")).groupBy("row", "w").agg(_bands().alias("bands"), F.count(F.lit(1)).alias("n"))
    seen = seen.where("n >= w.least").select("row", "w.width", F.posexplode("bands").alias("band", "value"))  # fewer can't hold any template
    wanted = templates.select("template", "width", F.posexplode("bands").alias("band", "value"))
    return seen.join(F.broadcast(wanted), ["width", "band", "value"]).select("row", "template").distinct()


def _most_in_a_stretch(found: DataFrame) -> DataFrame:
    """For each (row, template) the most different shingles in any stretch of ``size`` places. A shingle counts for the
    stretches that start after its last occurrence and reach it; the sum over all starts is highest at the best one."""
    last = F.lag("at").over(Window.partitionBy("row", "template", "shingle").orderBy("at"))
    counted = F.array(
        F.struct(F.greatest(F.col("last") + 1, F.col("at") - F.col("size") + 1).alias("start"), F.lit(1).alias("change")),
        F.struct((F.col("at") + 1).alias("start"), F.lit(-1).alias("change")),
    )
    keys = ["row", "doc_id", "template", "license", "different"]
    starts = found.withColumn("last", last).select(*keys, F.explode(counted).alias("c")).groupBy(*keys, "c.start").agg(F.sum("c.change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("row", "template").orderBy("start"))
    return starts.select(*keys, running.alias("most")).groupBy(*keys).agg(F.max("most").alias("most"))


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None, containment: float = 0.8) -> DataFrame:
    """(doc_id, license, containment) for each license of which a document holds a notice, with the best containment.
    Without ``notices`` (license, text), all known notices and license texts are looked for. NULL and empty texts hold none;
    rows without a doc_id count as one document."""
    if notices is None:
        notices = [*NOTICES, *SHORT_NOTICES, *((f.stem, f.read_text("utf-8")) for f in sorted(LICENSE_TEXTS.glob("*.txt")))]
    short = [n for n in notices if len(re.findall(r"[^\W_]+", n[1])) < SHINGLE]
    rows = [(k, *n) for k, n in enumerate(notices) if n not in short]
    templates = docs.sparkSession.createDataFrame(rows, "template int, license string, notice string")
    # Exploding an array of one element makes Spark compute it once, not anew wherever it is used.
    templates = templates.select("template", "license", F.explode(F.array(_words(F.col("notice")))).alias("words"))
    templates = templates.select("template", "license", F.explode(F.array(_shingles(F.col("words")))).alias("shingles"))
    size, different = F.size("shingles").alias("size"), F.size(F.array_distinct("shingles")).alias("different")
    members = stored(templates.select("template", "license", size, different, F.explode(F.array_distinct("shingles")).alias("shingle")), "license-shingles")

    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.explode(F.array(_words(F.col("text")))).alias("words"))
    hits = texts.select("doc_id", "row", F.posexplode(_shingles(F.col("words"))).alias("at", "shingle"))
    hits = stored(hits.join(F.broadcast(members.select("shingle").distinct()), "shingle"), "license-hits")
    found = hits.join(_candidates(hits, members, containment), "row").join(F.broadcast(members), ["template", "shingle"])
    share = (F.col("most") / F.col("different")).alias("containment")
    verified = _most_in_a_stretch(found).select("doc_id", "license", share).where(F.col("containment") >= containment)

    stated = docs.select("doc_id", F.explode(_stated(F.col("text"), short)).alias("license"), F.lit(1.0).alias("containment"))
    return verified.union(stated).groupBy("doc_id", "license").agg(F.max("containment").alias("containment"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices that each document holds."""
    return find_notices(documents(spark, folder))
