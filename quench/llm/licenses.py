"""Licence notices in documents, by the Dice coefficient of word bigrams.

A notice may stand anywhere: within a paragraph, or wrapped over lines.  Each
template has a few rare bigrams, its marks, at least one of which any text that
reaches the threshold must hold.  Where a mark occurs, the window of words that
the template would fill is held against it.  In documents with a mark, so are
every line and the whole text, as these find notices with words put in.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices by which texts state their licence, and the licence's SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "Licensed under the GNU General Public License, version 3 or later."),
    ("GPL-3.0-or-later", "Licensed under the GNU General Public License, version 3 or any later version."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
]
#: The notice of the GNU licences, which differs by name and version only.
TEMPLATES += [
    (
        f"{short}-{version}-or-later",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"Public License as published by the Free Software Foundation, either version {version.removesuffix('.0')} of the "
        "License, or (at your option) any later version.",
    )
    for short, name, version in [
        ("GPL", "General", "3.0"), ("GPL", "General", "2.0"), ("LGPL", "Lesser General", "3.0"),
        ("LGPL", "Lesser General", "2.1"), ("AGPL", "Affero General", "3.0"),
    ]
]
#: Licences whose complete texts are templates too.
COMPLETE = ["MIT", "Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "MPL-2.0"]


def complete_texts() -> list[tuple[str, str]]:
    """The licences of ``COMPLETE`` with their texts."""
    folder = resources.files("quench.llm") / "license_texts"
    return [(name, (folder / f"{name}.txt").read_text("utf-8")) for name in COMPLETE]


def _constant(value: list, schema: str) -> Column:
    """``value`` as one literal, however many items it has."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once even if ``body`` uses it in a loop."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _templates(templates: list[tuple[str, str]], least: float) -> tuple[list[dict], list[dict]]:
    """Bigrams of each template, and its marks with their places in it.

    If the coefficient is ``least`` or more, at most a share of (2 - 2 least) / (2 - least)
    of the template's bigrams are missing, so one mark more than that is enough.
    """
    known, marks = [], []
    for k, (name, text) in enumerate(templates):
        words = re.findall(r"[^\W_]+", text.lower())
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
        count = Counter(pairs)
        known.append({"license": name, "words": len(words), "pairs": sorted(count)})
        rare = sorted(count, key=lambda x: (count[x], -len(x), x))
        for pair in rare[: int(len(rare) * (2 - 2 * least) / (2 - least) + 1e-9) + 1]:
            marks.append({"pair": pair, "k": k, "at": pairs.index(pair), "words": len(words)})
    return known, marks


def find_licenses(
    documents: DataFrame, text: str = "text", least: float = 0.9, templates: list[tuple[str, str]] | None = None
) -> DataFrame:
    """``documents`` with ``licenses``: license and dice of every notice found, the best match first.

    Texts are lower-cased and cut into runs of letters and digits.  A notice is
    found if the Dice coefficient of a passage's bigrams with those of a template is
    ``least`` or more; each licence is named once, with its best coefficient.  Of
    notices of different licences in one place, the one with most bigrams in common
    counts, so that "version 3 or later" isn't "version 3" as well.  A null text, or
    one without notices, has an empty list.  A column named licenses is replaced.
    """
    kept = [f"`{c}`" for c in documents.columns if c != "licenses"]
    known, marks = _templates(templates or TEMPLATES + complete_texts(), least)
    sizes = [{"k": k, "n": len(t["pairs"])} for k, t in enumerate(known)]
    names = sorted({m["pair"] for m in marks})
    known = _constant(known, "array<struct<license: string, pairs: array<string>>>")
    marks = _constant(marks, "array<struct<pair: string, k: int, at: int, words: int>>")
    sizes = _constant(sizes, "array<struct<k: int, n: int>>")

    def part(start: Column, stop: Column, k: Column) -> Column:
        return F.struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"), k.cast("int").alias("k"))

    def windows(hits: Column, n: Column) -> Column:
        """Where the template of each mark would lie, within the text."""
        of = lambda h: F.transform(
            F.filter(marks, lambda m: m["pair"] == h["pair"]),
            lambda m: part(F.greatest(h["at"] - m["at"], F.lit(0)), F.least(h["at"] - m["at"] + m["words"], n), m["k"]),
        )
        return F.array_distinct(F.flatten(F.transform(hits, of)))

    def lines(tokens: Column, n: Column) -> Column:
        """Every line, and the whole text, for all templates."""
        breaks = F.filter(F.transform(tokens, lambda x, k: F.when(x == "\n", k)), lambda k: k.isNotNull())
        ends = F.transform(breaks, lambda at, k: at - k)  # in words
        none = F.lit(None)
        each = lambda e: F.transform(F.concat(e, F.array(n)), lambda stop, k: part(F.when(k == 0, 0).otherwise(F.get(e, k - 1)), stop, none))
        return F.concat(_let(ends, each), F.array(part(F.lit(0), n, none)))

    def score(parts: Column, pairs: Column) -> Column:
        def of(p):
            own = F.array_distinct(F.slice(pairs, p["start"] + 1, F.greatest(p["stop"] - p["start"] - 1, F.lit(0))))

            def matches(own):
                n = F.size(own)
                fits = lambda t: (n * (2 - least) >= t["n"] * least) & (t["n"] * (2 - least) >= n * least)
                near = F.filter(sizes, lambda t: (p["k"].isNull() | (p["k"] == t["k"])) & fits(t))
                common = lambda t: F.size(F.array_intersect(own, F.get(known, t["k"])["pairs"]))
                return F.transform(near, lambda t: _let(common(t), lambda c: F.struct(
                    (2 * c / (n + t["n"])).alias("dice"), F.get(known, t["k"])["license"].alias("license"), c.alias("common"),
                    p["start"].alias("start"), p["stop"].alias("stop"),
                )))

            return F.filter(_let(own, matches), lambda m: m["dice"] >= least)

        return F.flatten(F.transform(parts, of))

    def best(found: Column) -> Column:
        def beaten(m):
            middle = (m["start"] + m["stop"]) / 2
            return F.exists(found, lambda o: (
                (o["license"] != m["license"]) & (o["common"] > m["common"]) & (o["start"] <= middle) & (middle < o["stop"])
            ))

        return F.transform(F.filter(found, lambda m: ~beaten(m)), lambda m: F.struct(m["dice"].alias("dice"), m["license"].alias("license")))

    plain = F.regexp_replace(F.lower(F.coalesce(f"`{text}`", F.lit(""))), r"[^\p{L}\p{N}\n]+", " ")
    tokens = F.filter(F.split(F.replace(plain, F.lit("\n"), F.lit(" \n ")), " "), lambda x: x != "")

    def notices(tokens: Column) -> Column:
        words = F.filter(tokens, lambda x: x != "\n")
        pairs = lambda words: F.transform(words, lambda x, k: F.concat_ws(" ", x, F.get(words, k + 1)))

        def found(pairs):
            n = F.size(pairs)
            hits = F.filter(
                F.transform(pairs, lambda x, k: F.when(x.isin(names), F.struct(x.alias("pair"), k.alias("at")))), lambda h: h.isNotNull()
            )
            held = lambda hits: F.when(
                F.size(hits) > 0, _let(score(F.concat(windows(hits, n), lines(tokens, n)), pairs), best)
            )
            return _let(hits, held)

        return _let(_let(words, pairs), found)

    none = F.array().cast("array<struct<dice: double, license: string>>")
    rows = documents.select(*kept, F.sort_array(F.array_distinct(F.coalesce(_let(tokens, notices), none)), asc=False).alias("_found"))
    first = F.filter("_found", lambda m, k: F.array_position(F.transform("_found", lambda x: x["license"]), m["license"]) == k + 1)
    return rows.select(*kept, first.alias("licenses"))
