"""Licence notices in texts.

A notice can stand on a line of its own, be wrapped over many lines, or be part
of a longer one.  So the wording of known notices, headers and licence texts is
compared with every line, and with every run of as many words anywhere in the
text, by the Dice coefficient of their word pairs (twice the shared pairs over
all pairs of both).  Letter case, punctuation, line breaks and repeated pairs do
not count.  Licences of many pages are known by their title and opening words.

Three bounds keep the work small without losing a match.  A notice of ``b`` pairs
can reach the threshold ``t`` only with lines of ``b * t / (2 - t)`` to
``b * (2 - t) / t`` pairs.  A match has at least ``b * t / (2 - t)`` of the notice's
pairs, so only places where so many stand close together are compared.  And it
must hold one of a few *anchor* words; texts without any are passed over.

Null and empty texts hold no notice.  Of matches that overlap, the one that shares
most pairs counts, then the closest, then the licence that sorts first.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BSD_START = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_TWO = (
    " Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_THIRD = " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_BSD_END = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.'
    " IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)"
    " HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_FREE_SOFTWARE = "{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
_COPY_LICENSE = "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."

#: SPDX identifiers with the wording of their usual notices, headers and texts.
NOTICES = [
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction.'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("AGPL-3.0", _FREE_SOFTWARE.format("This program", "Affero General Public License", "3")),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/> " + _COPY_LICENSE),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("BSD-2-Clause", _BSD_START + _BSD_TWO + _BSD_END),
    ("BSD-3-Clause", _BSD_START + _BSD_TWO + _BSD_THIRD + _BSD_END),
    ("BSD-3-Clause", _BSD_START + _BSD_TWO + _BSD_THIRD),
    ("BSL-1.0", 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so'),
    ("GPL-2.0", _FREE_SOFTWARE.format("This program", "General Public License", "2")),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA " + _COPY_LICENSE),
    ("GPL-3.0", _FREE_SOFTWARE.format("This program", "General Public License", "3")),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/> " + _COPY_LICENSE),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", _FREE_SOFTWARE.format("This library", "Lesser General Public License", "2.1")),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation, Inc. 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA " + _COPY_LICENSE),
    ("LGPL-3.0", _FREE_SOFTWARE.format("This program", "Lesser General Public License", "3")),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/> " + _COPY_LICENSE),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", 'Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software.'),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
]

THRESHOLD = 0.8


def notice_words(notice: str) -> list[str]:
    return re.findall(r"[^\W_]+", notice.lower())


def notice_pairs(notice: str) -> list[str]:
    words = notice_words(notice)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def size_range(pairs: int, threshold: float) -> range:
    """How many word pairs a line can have and still match the notice."""
    return range(max(1, math.ceil(pairs * threshold / (2 - threshold) - 1e-9)), math.floor(pairs * (2 - threshold) / threshold + 1e-9) + 1)


def anchor_words(notice: str, threshold: float, notices: list[tuple[str, str]] = NOTICES) -> set[str]:
    """Words of which a matching line holds at least one: long words that many
    notices share first, until they touch more pairs than a matching line can lack."""
    pairs = [p.split() for p in notice_pairs(notice)]
    spare = len(pairs) - math.ceil(len(pairs) * threshold / (2 - threshold) - 1e-9)
    chosen: set[str] = set()
    shared = {w: sum(w in notice_words(n) for _, n in notices) for w in notice_words(notice)}
    for word in sorted(shared, key=lambda w: (len(w) < 6, -shared[w] if len(w) >= 6 else -len(w), w)):
        chosen.add(word)
        if sum(bool(chosen & set(p)) for p in pairs) > spare:
            break
    return chosen


def _holds_any(text: Column, words: list[str]) -> Column:
    found = F.lit(False)
    for word in words:
        found = found | F.contains(text, F.lit(word))
    return found


def _matches(notice: Column, threshold: float) -> Column:
    """Where a text is close enough to a notice, as a list of structs that sorts
    the best match first."""
    places = F.transform(F.filter("hits", lambda h: F.array_contains(notice["pairs"], h["pair"])), lambda h: h["at"])

    def of(places: Column) -> Column:
        # A run of words that starts between two shared pairs is no better than one that starts at the next.
        dense = F.filter(F.transform(places, lambda at, k: F.struct(at.alias("first"), notice["n"].alias("n"), F.get(places, k + notice["least"] - 1).alias("enough"))), lambda w: w["enough"] < w["first"] + w["n"])
        runs = F.transform(dense, lambda w: F.struct(w["first"].alias("first"), w["n"].alias("n")))
        lines = F.transform(F.filter("lines", lambda x: x["size"].between(notice["least"], notice["most"])), lambda x: F.struct(x["first"].alias("first"), x["n"].alias("n")))

        def compared(w: Column) -> Column:
            own = F.array_distinct(F.slice("pairs", w["first"] + 1, w["n"]))
            inside = F.filter(places, lambda at: at.between(w["first"], w["first"] + w["n"] - 1))
            return F.struct(F.size(F.array_intersect(own, notice["pairs"])).alias("shared"), F.size(own).alias("size"), F.array_min(inside).alias("first"), F.array_max(inside).alias("last"))

        def ranked(m: Column) -> Column:
            return F.struct((-m["shared"]).alias("order"), (-2 * m["shared"] / (m["size"] + F.size(notice["pairs"]))).alias("far"), notice["license"].alias("license"), m["first"].alias("first"), m["last"].alias("last"))

        return F.filter(F.transform(F.transform(F.concat(runs, lines), compared), ranked), lambda m: m["far"] <= -threshold)

    return F.flatten(F.transform(F.array(places), of))


def find_notices(spark: SparkSession, texts: DataFrame, key: str = "doc_id", text: str = "text", notices: list[tuple[str, str]] = NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """One row for each notice in a text: ``key``, ``line`` (from 1) on which it
    starts, ``license``, ``dice`` and ``notice``, the lines that hold it."""
    # A word that contains another is found with it.
    anchors = set().union(*(anchor_words(n, threshold, notices) for _, n in notices))
    anchors = sorted(a for a in anchors if not any(b in a for b in anchors - {a}))
    known = []
    for name, notice in notices:
        pairs = notice_pairs(notice)
        sizes = size_range(len(pairs), threshold)
        fields = {"license": F.lit(name), "pairs": F.array(*map(F.lit, pairs)), "n": F.lit(len(notice_words(notice)) - 1), "least": F.lit(sizes[0]), "most": F.lit(sizes[-1])}
        known.append(F.struct(*[value.alias(field) for field, value in fields.items()]))
    all_pairs = sorted({p for _, n in notices for p in notice_pairs(n)})

    def but_last(words: str) -> Column:
        return F.greatest(F.size(words) - 1, F.lit(0))

    tokens = texts.select(F.col(key), F.col(text).alias("text")).where(_holds_any(F.lower("text"), anchors)).withColumn("tokens", F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+|\n"), F.lit(0)))
    breaks = F.filter(F.transform("tokens", lambda t, k: F.when(t == "\n", k)), lambda k: k.isNotNull())
    # The words before the k-th line break are the tokens before it without k breaks.
    split = tokens.select(key, "text", F.filter("tokens", lambda t: t != "\n").alias("words"), F.concat(F.array(F.lit(0)), F.transform(breaks, lambda at, k: at - k)).alias("starts"))
    paired = split.withColumn("pairs", F.zip_with(F.slice("words", F.lit(1), but_last("words")), F.slice("words", F.lit(2), but_last("words")), lambda a, b: F.concat_ws(" ", a, b)))
    ends = F.concat(F.slice("starts", F.lit(2), but_last("starts")), F.array(F.size("words")))
    sized = F.transform(F.filter(F.zip_with("starts", ends, lambda a, b: F.struct(a.alias("first"), (b - a - 1).alias("n"))), lambda x: x["n"] > 0), lambda x: F.struct(x["first"].alias("first"), x["n"].alias("n"), F.size(F.array_distinct(F.slice("pairs", x["first"] + 1, x["n"]))).alias("size")))
    hits = F.filter(F.transform("pairs", lambda p, k: F.struct(p.alias("pair"), k.alias("at"))), lambda h: h["pair"].isin(all_pairs))
    ready = paired.select(key, "text", "starts", "pairs", sized.alias("lines"), hits.alias("hits")).withColumn("held", F.array_distinct("hits.pair"))

    likely = F.filter(F.array(*known), lambda notice: F.size(F.array_intersect("held", notice["pairs"])) >= notice["least"])
    matches = F.array_sort(F.flatten(F.transform(likely, lambda notice: _matches(notice, threshold))))
    apart = F.aggregate(
        matches,
        F.slice(matches, 1, 0),
        lambda kept, m: F.when(F.exists(kept, lambda k: (k["first"] <= m["last"]) & (m["first"] <= k["last"])), kept).otherwise(F.concat(kept, F.array(m))),
    )
    # The outer form keeps Spark from computing the matches a second time to filter by them.
    found = ready.select(key, "text", "starts", F.explode_outer(apart).alias("m")).where("m is not null")
    line, last = (F.size(F.filter("starts", lambda start: start <= at)) for at in (F.col("m.first"), F.col("m.last") + 1))
    return found.select(key, line.alias("line"), "m.license", (-F.col("m.far")).alias("dice"), F.array_join(F.slice(F.split("text", "\n"), line, last - line + 1), "\n").alias("notice"))
