"""Licence notices and texts in documents, by similarity to templates.

Texts and templates are normalised to lower-case words and compared by the
Dice coefficient of their word bigrams, repeats counted: twice the bigrams
they share, divided by those of both. A notice may stand anywhere in a text, so
a template is held against every window of its own size, every line and the
whole text. What reaches a given similarity shares so many of the template's
bigrams that it must have one of a few chosen ones; texts without any of these
are left out first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrank.llm.literal import literal_rows

GNU_HEADER = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} Public License as"
    " published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
    " This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied"
    " warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} Public License for more details."
)
#: The BSD licences differ in their conditions; the disclaimer below is the same.
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of"
    " conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright"
    " notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
#: Creative Commons licences: short name and full name, in the versions below.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported"}
#: Licence notices and texts in their published wording, without names and years.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "License: MIT"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions: The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS"
        " OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE"
        " AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR"
        " OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION"
        " WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies. THE"
        " SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING"
        " ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,"
        " DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR"
        " PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN"
        " CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    (
        "BSD-3-Clause",
        f"{BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to"
        f" endorse or promote products derived from this software without specific prior written permission.",
    ),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD", "Released under the BSD License."),
    ("BSD", "Licensed under the BSD License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless"
        " required by applicable law or agreed to in writing, software distributed under the License is distributed on"
        " an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License"
        " for the specific language governing permissions and limitations under the License.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-only"),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-or-later"),
    ("GPL-2.0", GNU_HEADER.format("program", "General", "2")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("GPL-3.0", GNU_HEADER.format("program", "General", "3")),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "SPDX-License-Identifier: LGPL-2.1-only"),
    ("LGPL-2.1", "SPDX-License-Identifier: LGPL-2.1-or-later"),
    ("LGPL-2.1", GNU_HEADER.format("library", "Lesser General", "2.1")),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "SPDX-License-Identifier: LGPL-3.0-only"),
    ("LGPL-3.0", "SPDX-License-Identifier: LGPL-3.0-or-later"),
    ("LGPL-3.0", GNU_HEADER.format("program", "Lesser General", "3")),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "SPDX-License-Identifier: AGPL-3.0-only"),
    ("AGPL-3.0", "SPDX-License-Identifier: AGPL-3.0-or-later"),
    ("AGPL-3.0", GNU_HEADER.format("program", "Affero General", "3")),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("Unlicense", "SPDX-License-Identifier: Unlicense"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,"
        " use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any"
        " purpose, commercial or non-commercial, and by any means.",
    ),
    ("all-rights-reserved", "All rights reserved."),
    *[
        (f"CC-{short}-{version}", notice)
        for short, name in CREATIVE_COMMONS.items()
        for version, scope in CREATIVE_COMMONS_VERSIONS.items()
        for notice in (
            f"Licensed under CC {short} {version}.",
            f"SPDX-License-Identifier: CC-{short}-{version}",
            f"This work is licensed under a Creative Commons {name} {version} {scope} License.",
        )
    ],
]


def normalised_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.split(plain, " "), lambda word: word != "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used and wherever the plan moves it."""
    return F.transform(F.array(value), use)[0]


def _pairs(words: Column, pair: Callable[[Column, Column], Column]) -> Column:
    """``pair`` of each word and the next."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), pair)


def _bigrams(words: Column) -> Column:
    return _pairs(words, lambda a, b: F.concat_ws(" ", a, b))


def _placed_words(text: Column) -> Column:
    """``word, line, before, size`` of each word: its line, the words before it there, and the line's bigrams."""

    def of_line(line: Column, number: Column) -> Column:
        def placed(words: Column) -> Column:
            return F.transform(
                words,
                lambda word, at: F.struct(
                    word.alias("word"), (number + 1).alias("line"), at.alias("before"), (F.size(words) - 1).alias("size")
                ),
            )

        return _once(normalised_words(line), placed)

    return F.flatten(F.transform(F.split(text, "\n"), of_line))


def _matches(hits: Column, of: Column, total: Column, min_similarity: float) -> Column:
    """Windows, lines and the whole text that are similar enough to a template of ``of`` bigrams.

    ``hits`` are the template's bigrams in the text, in order. Each unit is
    looked at from its first hit on. A hit counts unless the unit already has
    the bigram as often as the template, so if the last that may count before it
    (``past``) stands before the unit.
    """

    def of_hit(hit: Column, i: Column) -> Column:
        def unit(until: Column, size: Column) -> Column:
            return F.struct(until.alias("until"), size.alias("size"))

        def reaches(unit: Column) -> Column:
            need = F.ceil(min_similarity * (unit["size"] + of) / 2 - 1e-9).cast("int")
            return (need <= of) & (F.get(hits, i + need - 1)["at"] < unit["until"])

        def match(unit: Column) -> Column:
            inside = F.filter(F.slice(hits, i + 1, unit["size"]), lambda x: (x["at"] < unit["until"]) & (x["past"] < hit["at"]))
            return _once(
                inside,
                lambda x: F.struct(
                    (2 * F.size(x) / (unit["size"] + of)).alias("similarity"),
                    hit["at"].alias("start"),
                    F.element_at(x, -1)["at"].alias("end"),
                    F.when(F.element_at(x, -1)["next_line"] == hit["line"], hit["line"]).otherwise(0).alias("line"),
                ),
            )

        line = F.when(hit["line"] == hit["next_line"], unit(hit["at"] - hit["before"] + hit["size"], hit["size"]))
        units = F.array(unit(hit["at"] + of, of), line, F.when(i == 0, unit(total, total)))
        return F.transform(F.filter(units, lambda x: x.isNotNull() & reaches(x)), match)

    return F.filter(F.flatten(F.transform(hits, of_hit)), lambda x: x["similarity"] >= min_similarity)


def _apart(matches: Column) -> Column:
    """The best of the matches, the best of those that do not overlap it, and so on."""

    def add(kept: Column, x: Column) -> Column:
        clash = F.exists(kept, lambda k: (k["start"] <= x["end"]) & (x["start"] <= k["end"]))
        return F.when(clash, kept).otherwise(F.concat(kept, F.array(x)))

    return F.aggregate(F.array_sort(matches), F.slice(matches, 1, 0), add)


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_similarity: float = 0.8,
) -> DataFrame:
    """``doc_id, line, license, similarity`` of every place in a text that matches a licence template.

    ``templates`` has ``license`` and ``template`` (text), small enough that its
    bigrams can be sent to every task. ``line`` counts from 1; it is 0 for a
    match that goes over several lines. Of matches that overlap, the most
    similar counts, then the longest, then the first by name; a line with two
    notices side by side has two rows. Null, empty and one-word texts match
    nothing. Rows that repeat come back repeated. Other columns are not read.
    """
    known = templates.select("license", normalised_words(F.col("template")).alias("words")).where(F.size("words") > 1)
    known = known.select(
        F.xxhash64("words").alias("template"), "license", (F.size("words") - 1).alias("of"), _bigrams(F.col("words")).alias("b")
    ).dropDuplicates(["template", "license"])
    grams = known.select("template", "license", "of", F.explode("b").alias("gram"))
    grams = grams.groupBy("template", "license", "of", "gram").agg(F.count("*").cast("int").alias("there"))

    # A match of any size lacks at most so many of the template's bigrams; of more than that, it has one. Long ones are rare.
    lacks = F.col("of") - F.ceil(F.col("of") * (min_similarity / (2 - min_similarity)) - 1e-9)
    longest = Window.partitionBy("template", "license").orderBy(-F.length("gram"), "gram").rowsBetween(Window.unboundedPreceding, -1)
    chosen = grams.withColumn("before", F.coalesce(F.sum("there").over(longest), F.lit(0))).where(F.col("before") <= lacks)
    marks = F.array(*[F.lit(r["gram"]) for r in chosen.select("gram").distinct().collect()]).cast("array<string>")

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = texts.where(_once(normalised_words(F.col("text")), lambda words: F.arrays_overlap(_bigrams(words), marks)))
    words = texts.select(F.monotonically_increasing_id().alias("row"), "id", _placed_words(F.col("text")).alias("words"))

    def placed_bigram(a: Column, b: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", a["word"], b["word"]).alias("gram"), a["line"], b["line"].alias("next_line"), a["before"], a["size"]
        )

    pairs = _pairs(F.col("words"), placed_bigram)
    found = words.select("row", "id", (F.size("words") - 1).alias("total"), F.posexplode(pairs).alias("at", "x"))
    found = found.select("row", "id", "total", "at", "x.*").join(F.broadcast(grams), "gram").repartition("row")
    of_template = ["row", "id", "total", "template", "license", "of"]
    place = F.struct("at", "line", "next_line", "before", "size")
    found = found.groupBy(*of_template, "gram", "there").agg(F.sort_array(F.collect_list(place)).alias("places"))
    past = F.transform("places", lambda x, i: F.coalesce(F.get("places", i - F.col("there"))["at"], F.lit(-1)))
    found = found.select(*of_template, F.explode(F.arrays_zip("places", past.alias("past"))).alias("x"))
    hit = F.struct("x.places.at", "x.past", "x.places.line", "x.places.next_line", "x.places.before", "x.places.size")
    hits = found.groupBy(*of_template).agg(F.sort_array(F.collect_list(hit)).alias("hits"))
    matches = hits.select("row", "id", "license", F.explode(_matches(F.col("hits"), F.col("of"), F.col("total"), min_similarity)).alias("m"))

    # Matches that overlap, directly or by others between them, are settled together.
    in_order = Window.partitionBy("row", "id").orderBy("m.start", "m.end")
    reached = F.max("m.end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    matches = matches.withColumn("new", F.coalesce(F.col("m.start") > reached, F.lit(True)).cast("int"))
    matches = matches.withColumn("group", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = F.struct(
        (-F.col("m.similarity")).alias("rank"), (F.col("m.start") - F.col("m.end")).alias("length"), "license", "m.start", "m.end", "m.line"
    )
    best = matches.groupBy("row", "id", "group").agg(_apart(F.collect_set(ranked)).alias("best"))
    best = best.select("id", F.explode("best").alias("m"))
    return best.select(F.col("id").alias(id_column), "m.line", "m.license", (-F.col("m.rank")).alias("similarity"))


def license_templates(spark: SparkSession) -> DataFrame:
    return literal_rows(spark, TEMPLATES, "license string, template string")
