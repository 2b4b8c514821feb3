"""Finds licence texts and notices by comparing word bigrams with licence templates.

Each document is cut into passages: the whole text, its paragraphs (parts between blank
lines) and its lines. A passage matches a template when the Dice coefficient of their word
bigrams, ``2 * shared / (passage + template)``, reaches a threshold. Repeated bigrams count as
often as they occur in both. The coefficient can only reach the threshold when the two sizes lie
within a fixed ratio, so a passage whose size fits no template is dropped before its bigrams
are built, and a template outside the ratio before anything is counted.

Only Spark functions are used. Templates are a small table the caller may replace. A null or
empty text has no passages; repeated passages of a document count once each, by position.
"""

from __future__ import annotations

import json
import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.expressions import let


def _gnu(name: str, title: str, version: str) -> list[tuple[str, str]]:
    """A notice and the usual file headers of a GNU licence."""
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
    later = (
        f"{free} {title} as published by the Free Software Foundation, either version {version} of the License, or (at "
        "your option) any later version."
    )
    only = f"{free} {title} version {version} as published by the Free Software Foundation."
    rest = (
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        f"implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {title} for more details. "
        f"You should have received a copy of the GNU {title} along with this program. If not, see "
        "<https://www.gnu.org/licenses/>."
    )
    notice = f"This work is licensed under the GNU {title}, version {version}."
    return [(name, t) for t in (notice, later, only, f"{later} {rest}", f"{only} {rest}")]


def _creative_commons(code: str, title: str) -> list[tuple[str, str]]:
    return [
        (f"CC-{code}-4.0", f"Licensed under CC {code} 4.0."),
        (f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {title} 4.0 International License."),
    ]


_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
_MIT_WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
_BSD_TWO = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTS = (
    "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the copyright holder."
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
_BSD_WARRANTY = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_ZERO_BSD = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
)
_ISC = f"{_ZERO_BSD}, provided that the above copyright notice and this permission notice appear in all copies."
_ISC_WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE."
)

#: Notices, file headers and short licence texts, by SPDX identifier. One licence may have several.
#: "BSD" stands for passages that all BSD licences share.
TEMPLATES: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT),
    ("MIT", f"{_MIT} {_MIT_NOTICE}"),
    ("MIT", f"{_MIT} {_MIT_NOTICE} {_MIT_WARRANTY}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    *_gnu("GPL-1.0", "General Public License", "1"),
    *_gnu("GPL-2.0", "General Public License", "2"),
    *_gnu("GPL-3.0", "General Public License", "3"),
    *_gnu("LGPL-2.0", "Library General Public License", "2"),
    *_gnu("LGPL-2.1", "Lesser General Public License", "2.1"),
    *_gnu("LGPL-3.0", "Lesser General Public License", "3"),
    *_gnu("AGPL-3.0", "Affero General Public License", "3"),
    ("BSD", _BSD),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", f"{_BSD} {_BSD_TWO}"),
    ("BSD-2-Clause", f"{_BSD} {_BSD_TWO} {_BSD_WARRANTY}"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", f"3. {_BSD_NAMES}"),
    ("BSD-3-Clause", f"{_BSD} {_BSD_TWO} 3. {_BSD_NAMES}"),
    ("BSD-3-Clause", f"{_BSD} {_BSD_TWO} 3. {_BSD_NAMES} {_BSD_WARRANTY}"),
    ("BSD-4-Clause", f"4. {_BSD_NAMES}"),
    ("BSD-4-Clause", f"{_BSD} {_BSD_TWO} {_BSD_ADVERTS} 4. {_BSD_NAMES}"),
    ("BSD-4-Clause", f"{_BSD} {_BSD_TWO} {_BSD_ADVERTS} 4. {_BSD_NAMES} {_BSD_WARRANTY}"),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", _ISC),
    ("ISC", f"{_ISC} {_ISC_WARRANTY}"),
    ("0BSD", f"{_ZERO_BSD}."),
    ("0BSD", f"{_ZERO_BSD}. {_ISC_WARRANTY}"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *_creative_commons("BY", "Attribution"),
    *_creative_commons("BY-SA", "Attribution-ShareAlike"),
    *_creative_commons("BY-NC", "Attribution-NonCommercial"),
    *_creative_commons("BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]


_TABLE = "array<struct<license:string,size:int,counts:array<struct<bigram:string,n:int>>,bigrams:array<string>>>"


def template_table(spark: SparkSession) -> DataFrame:
    """:data:`TEMPLATES` as a table of ``license`` and ``template``."""
    return spark.createDataFrame(TEMPLATES, "license string, template string")


def _words(text: Column, limit: int = -1) -> Column:
    """Runs of letters and digits. With a limit, the text is cut up only that far."""
    return F.array_remove(F.split(text, r"[^\p{L}\p{N}]+", limit), "")


def _bigrams(words: Column) -> Column:
    """Neighbouring words in lower case, repeats kept; null for fewer than two words."""
    pairs = F.transform(
        F.sequence(F.lit(0), F.size(words) - 2),
        lambda i: F.lower(F.concat_ws(" ", F.get(words, i), F.get(words, i + 1))),
    )
    return F.when(F.size(words) > 1, pairs)


def _passages(text: Column) -> Column:
    """The whole text, then its paragraphs, then its lines, without repeating equal cuts."""

    def cuts(kind: str, pattern: str) -> Column:
        return F.transform(
            F.split(text, pattern, -1),
            lambda p, i: F.struct(F.lit(kind).alias("kind"), i.alias("at"), p.alias("passage")),
        )

    whole = F.array(F.struct(F.lit("text").alias("kind"), F.lit(0).alias("at"), text.alias("passage")))
    none = F.array().cast("array<struct<kind:string,at:int,passage:string>>")
    has_paragraphs = text.rlike(r"\n[\x20\t\r]*\n")
    has_lines = F.instr(text, "\n") > 0
    return F.concat(
        whole,
        F.when(has_paragraphs, cuts("paragraph", r"\n[\x20\t\r]*\n")).otherwise(none),
        F.when(has_lines, cuts("line", "\n")).otherwise(none),
    )


def scan(
    documents: DataFrame,
    templates: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
) -> DataFrame:
    """Passages that match a licence template.

    Returns ``id_col``, ``kind`` (text, paragraph or line), ``at`` (position among its kind,
    from 0), ``license``, ``score`` and ``passage``: the best template of every matching
    passage, ties going to the first licence by name. ``id_col`` may be null or repeat.
    ``templates`` has ``license`` and ``template``. It is read into the query plan, so it is
    meant for hundreds of templates. Passages are compared where they lie: nothing is shuffled.
    """
    lowest = threshold / (2 - threshold)
    known = [
        (r["license"], Counter(r["b"]))
        for r in templates.select("license", _bigrams(_words(F.col("template"))).alias("b")).distinct().collect()
        if r["b"]
    ]
    if not known:
        known = [("", Counter())]
    sizes = [c.total() for _, c in known]
    least, most = max(1, math.ceil(min(sizes) * lowest)), math.floor(max(sizes) / lowest)
    # One literal, as thousands of nested ones take long to plan.
    rows = [
        {"license": name, "size": c.total(), "counts": [{"bigram": b, "n": n} for b, n in sorted(c.items())], "bigrams": sorted(c)}
        for name, c in known
    ]
    table = F.from_json(F.lit(json.dumps(rows)), _TABLE)
    vocabulary = sorted({b for _, c in known for b in c})

    def best(bigrams: Column) -> Column:
        # Most passages share too few bigrams with all templates together to match any of them.
        n = F.size(bigrams)
        common = F.size(F.filter(bigrams, lambda b: b.isin(vocabulary)))
        return F.when(common >= threshold * (n + n * lowest) / 2, closest(bigrams))

    def closest(bigrams: Column) -> Column:
        n = F.size(bigrams)

        def score(t: Column) -> Column:
            needed = threshold * (n + t["size"]) / 2
            fits = t["size"].between(n * lowest, n / lowest)
            # Shared bigrams are at most the distinct common ones and the template's repeats.
            bound = F.size(F.array_intersect(bigrams, t["bigrams"])) + t["size"] - F.size(t["bigrams"])
            shared = F.aggregate(
                t["counts"], F.lit(0), lambda a, c: a + F.least(c["n"], F.size(F.filter(bigrams, lambda b: b == c["bigram"])))
            )
            return F.when(fits & (bound >= needed), 2 * shared / (n + t["size"])).otherwise(F.lit(0.0))

        scores = F.transform(table, lambda t: F.struct((-score(t)).alias("s"), t["license"].alias("license")))
        return F.array_min(F.filter(scores, lambda s: s["s"] <= -threshold))

    # Cutting stops once a passage has more words than fit any template: an empty first piece,
    # the words of the largest fitting passage, and whatever follows.
    words = _words(F.col("p.passage"), most + 4)
    return (
        documents.select(F.col(id_col), F.explode(_passages(F.coalesce(F.col(text_col), F.lit("")))).alias("p"))
        .select(
            id_col,
            "p.*",
            let(words, lambda w: F.when((F.size(w) - 1).between(least, most), let(_bigrams(w), best))).alias("best"),
        )
        .where("best is not null")
        .select(id_col, "kind", "at", F.col("best.license").alias("license"), (-F.col("best.s")).alias("score"), "passage")
    )
