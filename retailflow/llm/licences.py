"""Find licences in documents: whole texts, notices and short statements."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.arrays import bind

_AS_IS = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF '
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED "
    "AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF "
    "THE POSSIBILITY OF SUCH DAMAGE."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_NO_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
)


def _gnu(name: str, version: str) -> list[str]:
    """The notice in source files and the short statements of a GNU licence."""
    return [
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, "
        f"either version {version} of the License, or (at your option) any later version.",
        f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation; version {version} of the License.",
        f"This work is licensed under the GNU {name}, version {version}.",
        f"GNU {name}, version {version}.",
        f"GNU {name} Version {version}, Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.",
    ]


#: Texts, notices and statements of common licences.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
        "to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
        "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
        "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
        "to do so, subject to the following conditions:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", _BSD + _AS_IS],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", _BSD + _NO_ENDORSEMENT + _AS_IS],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

_SEPARATORS = "[^\\p{L}\\p{N}]+"


def _pairs_of(line: str) -> list[str]:
    """Distinct pairs of neighbouring words of a template, in order."""
    words = re.findall(r"[^\W_]+", line.lower())
    return list(dict.fromkeys(f"{x} {y}" for x, y in zip(words, words[1:])))


def _anchors(pairs: list[str], shared: float) -> set[str]:
    """Long words of a template, one of which stands in every text that has ``shared`` of its pairs."""
    left, found = set(pairs), set()
    for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (-len(w), w)):
        if len(left) < len(pairs) * shared:
            break
        found.add(word)
        left = {p for p in left if word not in p.split()}
    return found


def _places(pairs: Column, name: str, template: list[str], size: int, least: float) -> Column:
    """Windows of ``size`` pairs that are like a template: start, end (in words), name, score and number of shared pairs."""
    known, step = F.lit(template), max(1, size // 8)
    versions = [p for p in template if re.match(r"(?:version|v) \d", p)]

    def scored(start: Column) -> Column:
        window = F.array_distinct(F.slice(pairs, start, size))
        shared = F.size(F.array_intersect(window, known))
        if versions:
            shared = F.when(F.arrays_overlap(window, F.lit(versions)), shared).otherwise(0)
        return bind(
            F.struct(shared.alias("shared"), F.size(window).alias("n")),
            lambda x: F.struct(
                (start - 1).alias("start"), F.least(start + size, F.size(pairs) + 1).alias("end"), F.lit(name).alias("name"), (2 * x["shared"] / (x["n"] + len(template))).alias("score"), x["shared"].alias("shared")
            ),
        )

    last = F.greatest(F.size(pairs) - size + 1, F.lit(1))
    found = F.filter(F.transform(F.sequence(F.lit(1), last + step - 1, F.lit(step)), scored), lambda x: x["score"] >= (least if step == 1 else least - 0.15))
    if step > 1:
        near = lambda x: F.sequence(F.greatest(x["start"] + 1 - step // 2, F.lit(1)), F.least(x["start"] + 1 + step // 2, F.size(pairs)))
        best = lambda windows: F.array_max(F.transform(windows, lambda x: F.struct(x["shared"].alias("by"), x["score"].alias("then"), x.alias("x"))))["x"]
        found = F.filter(F.transform(found, lambda x: best(F.transform(near(x), scored))), lambda x: x["score"] >= least)
    return found


def find_licences(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find licences by the Dice coefficient of word pairs between templates and equally long windows of each text.

    Windows run across line breaks. A window names a licence if its coefficient with a template is
    ``least`` or more and its version, if any, is the same; of windows that overlap, the one that shares
    most pairs with its template counts.
    Such a window has a fixed share of the template's pairs at the least. So texts without one of its
    long words, or with fewer of its pairs, are not searched for that template. Returns, for every
    row: ``key``, ``licences`` (sorted names) and ``matches`` (first word from 0, end, name, score). Case
    and punctuation don't count. A null or empty text has none, nor has a text of one word.
    """
    shared = least / (2 - least)
    known = [(name, _pairs_of(line), len(re.findall(r"[^\W_]+", line)) - 1) for name, lines in templates.items() for line in lines]
    anchors = sorted(set().union(*(_anchors(pairs, shared) for _, pairs, _ in known)))
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _SEPARATORS), "")

    none = F.array().cast("array<struct<start:int,end:int,name:string,score:double,shared:int>>")

    def searched(pairs: Column) -> Column:
        distinct = F.array_distinct(pairs)
        places = lambda own: F.concat(
            *[F.when(F.size(F.array_intersect(own, F.lit(template))) >= shared * len(template), _places(pairs, name, template, size, least)).otherwise(none) for name, template, size in known]
        )
        return bind(distinct, places)

    def apart(found: Column) -> Column:
        """Of overlapping windows, the one with most shared pairs."""
        better = lambda x, y: F.struct(x["shared"], x["score"]) > F.struct(y["shared"], y["score"])
        add = lambda done, x: (
            F.when((F.size(done) == 0) | (F.element_at(done, -1)["end"] <= x["start"]), F.concat(done, F.array(x)))
            .when(better(x, F.element_at(done, -1)), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(x)))
            .otherwise(done)
        )
        return F.aggregate(F.array_sort(found), none, add)

    def matched(w: Column) -> Column:
        n = F.size(w) - 1
        return apart(bind(F.zip_with(F.slice(w, 1, n), F.slice(w, 2, n), lambda x, y: F.concat_ws(" ", x, y)), searched))

    matches = bind(words, lambda w: F.when((F.size(w) > 1) & F.arrays_overlap(w, F.lit(anchors)), matched(w)).otherwise(none))
    return docs.select(F.col(key), matches.alias("_found")).select(
        key,
        F.array_sort(F.array_distinct(F.col("_found.name"))).alias("licences"),
        F.transform("_found", lambda x: F.struct(x["start"], x["end"], x["name"], x["score"])).alias("matches"),
    )
