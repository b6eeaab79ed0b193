"""Finding licence notices by comparing passages with templates.

A passage and a template are compared by the Dice coefficient of their word pairs. Two
sets can only reach a coefficient of t when neither is more than (2 - t) / t times as
large as the other, so most templates are ruled out by size alone. Lines and paragraphs
are compared as a whole. In the remaining text, windows of a template's size are laid where
its telling word pairs stand, so a notice is also found inside a longer sentence.
Everything runs as Spark SQL expressions, in the task that reads the document.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra.sources.tables import load

#: Bounds on sizes leave this much room for rounding; the score itself decides.
SLACK = 1e-9

#: Common notices, by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)


def _pairs(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    before = F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_distinct(F.zip_with(before, following, lambda a, b: F.concat_ws(" ", a, b)))


def _template_sets(templates: tuple[tuple[str, str], ...]) -> list[tuple[str, list[str]]]:
    found = []
    for name, text in templates:
        words = re.findall(r"[^\W_]+", text.lower())
        found.append((name, sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})))
    return found


def _telling_pairs(sets: list[tuple[str, list[str]]], least: float) -> list[str]:
    """Word pairs of which every passage that resembles a template has at least one.

    A passage that reaches ``least`` shares at least least / (2 - least) of a template's
    pairs. So it cannot lack all of any choice of more pairs than it may miss; the longest
    are taken, as they are rare in other texts.
    """
    found = set()
    for _, members in sets:
        needed = ceil(len(members) * least / (2 - least) - SLACK)
        found |= set(sorted(members, key=len, reverse=True)[: len(members) - needed + 1])
    return sorted(found)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed only once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _windows(words: Column, templates: tuple[tuple[str, str], ...], telling: list[str], least: float) -> Column:
    """Notices among ``words``: of overlapping windows the one that resembles its template most."""
    places: dict[str, list[Column]] = {pair: [] for pair in telling}
    known = []
    for number, ((name, text), (_, members)) in enumerate(zip(templates, _template_sets(templates), strict=True)):
        listed = re.findall(r"[^\W_]+", text.lower())
        for at, pair in enumerate(map(" ".join, zip(listed, listed[1:], strict=False))):
            if pair in places:
                places[pair].append(F.struct(F.lit(number).alias("template"), F.lit(at).alias("at")))
        known.append(F.struct(
            F.lit(name).alias("licence"), F.lit(len(listed)).alias("size"), F.array(*map(F.lit, members)).alias("pairs")
        ))
    lookup = F.create_map(*(x for pair, spots in places.items() for x in (F.lit(pair), F.array(*spots))))
    count = F.size(words)
    pairs = F.zip_with(
        F.slice(words, F.lit(1), F.greatest(count - 1, F.lit(0))), F.slice(words, F.lit(2), F.greatest(count - 1, F.lit(0))),
        lambda a, b: F.concat_ws(" ", a, b),
    )
    spots = F.transform(pairs, lambda pair, i: F.transform(
        F.try_element_at(lookup, pair),
        lambda x: F.struct(F.greatest(i - x["at"], F.lit(0)).alias("start"), x["template"].alias("template")),
    ))
    spots = F.array_distinct(F.flatten(F.filter(spots, lambda x: x.isNotNull())))

    def score(spot: Column) -> Column:
        return _bind(F.get(F.array(*known), spot["template"]), lambda t: _bind(
            _pairs(F.slice(words, spot["start"] + 1, t["size"])),
            lambda have: F.struct(
                spot["start"].alias("start"), (spot["start"] + t["size"]).alias("stop"),
                F.struct(
                    (2 * F.size(F.array_intersect(have, t["pairs"])) / (F.size(have) + F.size(t["pairs"]))).alias("score"),
                    t["licence"].alias("licence"),
                ).alias("best"),
            ),
        ))

    near = F.array_sort(F.filter(F.transform(spots, score), lambda x: x["best"]["score"] >= least))

    def keep(kept: Column, x: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        others = F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0)))
        return (
            F.when(last.isNull() | (x["start"] >= last["stop"]), F.concat(kept, F.array(x)))
            .when(x["best"] > last["best"], F.concat(others, F.array(x))).otherwise(kept)
        )

    kept = F.aggregate(near, F.array().cast("array<struct<start: int, stop: int, best: struct<score: double, licence: string>>>"), keep)
    return F.transform(kept, lambda x: F.struct(
        x["best"]["licence"].alias("licence"), x["best"]["score"].alias("score"),
        F.array_join(F.slice(words, x["start"] + 1, x["stop"] - x["start"]), " ").alias("passage"),
    ))


def find_notices(
    docs: DataFrame, text: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8
) -> DataFrame:
    """``docs`` with ``notices``: (licence, score, passage) of each passage like a template.

    Passages are lines, paragraphs of several lines, and, in the text that is left, windows
    of a template's number of words. All are in lower case without punctuation.
    Each counts for the template that it resembles most, and of equals for the one whose
    name comes last. NULL and empty texts have no notices. An input column ``notices`` is
    replaced.
    """
    sets = _template_sets(templates)
    telling = _telling_pairs(sets, least)
    tells = lambda passage: reduce(or_, (F.contains(passage, F.lit(pair)) for pair in telling))
    nothing = F.array().cast("array<struct<licence: string, score: double, passage: string>>")

    def search(plain: Column) -> Column:
        whole = F.trim(F.regexp_replace(plain, r" ?\n[ \n]*", " "))
        return _bind(whole, lambda text: F.when(tells(text), _bind(
            _whole_passages(plain, sets, tells, least), lambda found: F.concat(found, _bind(
                # what is found already gives way to a mark that no template holds
                F.split(F.aggregate(
                    found, F.concat(F.lit(" "), text, F.lit(" ")),
                    lambda rest, x: F.replace(rest, F.concat(F.lit(" "), x["passage"], F.lit(" ")), F.lit(" | ")),
                ), " "),
                lambda words: _windows(words, templates, telling, least),
            ))
        )).otherwise(nothing))

    plain = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}\n]+", " ")
    return docs.withColumn("notices", _bind(plain, search))


def _whole_passages(
    plain: Column, sets: list[tuple[str, list[str]]], tells: Callable[[Column], Column], least: float
) -> Column:
    """Lines and paragraphs that resemble a template as a whole."""
    low = min(len(s) for _, s in sets) * least / (2 - least) - SLACK
    high = max(len(s) for _, s in sets) * (2 - least) / least + SLACK
    paragraphs = F.filter(F.split(plain, r"\n\s*\n"), lambda p: F.contains(F.trim(F.translate(p, "\n", "|")), F.lit("|")))
    joined = F.transform(paragraphs, lambda p: F.regexp_replace(p, r" *\n *", " "))
    passages = F.filter(F.concat(F.split(plain, "\n"), joined), tells)
    words = F.transform(passages, lambda p: F.split(F.trim(p), " "))
    # a passage has fewer pairs than words
    long_enough = F.filter(words, lambda x: F.size(x) > low)
    paired = F.transform(long_enough, lambda x: F.struct(_pairs(x).alias("pairs"), x.alias("words")))
    sized = F.filter(paired, lambda s: F.size(s["pairs"]).between(low, high))

    def best(pairs: Column) -> Column:
        n = F.size(pairs)
        scores = []
        for name, members in sets:
            m = len(members)
            common = F.size(F.array_intersect(pairs, F.array(*map(F.lit, members))))
            fits = (n * (2 - least) >= m * least - SLACK) & (n * least <= m * (2 - least) + SLACK)
            scores.append(F.struct(F.when(fits, 2 * common / (n + m)).otherwise(0.0).alias("score"), F.lit(name).alias("licence")))
        return F.array_max(F.array(*scores))

    scored = F.transform(sized, lambda s: F.struct(best(s["pairs"]).alias("best"), s["words"].alias("words")))
    return F.transform(
        F.filter(scored, lambda s: s["best"]["score"] >= least),
        lambda s: F.struct(
            s["best"]["licence"].alias("licence"), s["best"]["score"].alias("score"),
            F.array_join(s["words"], " ").alias("passage"),
        ),
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names, with the closest match."""
    found = find_notices(load(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", F.size("notices").cast("bigint").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("notices.licence")), ",").alias("licences"),
        F.array_max("notices.score").alias("best_score"),
    )
