"""Finding licence notices in documents.

Lines and paragraphs are normalised to lower-case words and compared with
licence templates by the Dice coefficient of their sets of word bigrams. As
``2 * min(a, b) / (a + b)`` bounds it, a template is compared only with
passages of about its own size. Where a passage is no notice as a whole, runs
of its words are compared in the same way. Everything is a DataFrame
expression on the document's row: nothing is shuffled.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.common import text_of

#: Public licence notices by SPDX identifier, as they are commonly written.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
        "SPDX-License-Identifier: MIT",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
}


RUNS = "array<struct<rank:double,shorter:int,first:int,last:int,license:string>>"
WORD = r"[\p{L}\p{N}]"
#: What starts or ends the lines of a comment in common languages.
COMMENT_MARKS = r"(?m)^[^\S\n]*+(?:/?\*++/?|//++|#++|;++|--++|%++|<!--++|\"\"\"|\.\.(?=\s))"


def template_bigrams(text: str) -> list[str]:
    """The distinct word bigrams of a template."""
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _bigrams(passage: Column) -> Column:
    words = F.filter(F.split(F.lower(passage), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = lambda w: F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.flatten(F.transform(F.array(words), pairs)))


def telling_words(known: list[tuple[str, list[str]]], least: float) -> list[str]:
    """Words of which every run as similar as ``least`` to a template has one: without them it lacks too many bigrams."""
    chosen: set[str] = set()
    for _, bigrams in known:
        spare = len(bigrams) * (2 - 2 * least) / (2 - least)
        for word in sorted({w for b in bigrams for w in b.split()}, key=lambda w: (w not in chosen, -len(w), w)):
            if sum(not chosen.isdisjoint(b.split()) for b in bigrams) > spare + 1e-9:
                break
            chosen.add(word)
    return sorted(chosen)


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), then)[0]


def _notices_within(passage: Column, known: list[tuple[str, list[str]]], least: float) -> Column:
    """The notices among the runs of words of a passage, most similar first; none overlaps a better one.

    A run begins and ends with a bigram of its template, as others only make it less similar.
    """

    every = sorted({b for _, bigrams in known for b in bigrams})

    def runs_like(pairs: Column, marked: Column, name: str, bigrams: list[str]) -> Column:
        n = len(bigrams)
        fewest, most = n * least / (2 - least) - 1e-9, n * (2 - least) / least + 1e-9

        def run(first: Column, last: Column) -> Column:
            held = F.array_distinct(F.slice(pairs, first + 1, last - first + 1))
            dice = 2 * F.size(F.array_intersect(held, F.lit(bigrams))) / (F.size(held) + F.lit(n))
            return F.struct((-dice).alias("rank"), (first - last).alias("shorter"), first.alias("first"), last.alias("last"), F.lit(name).alias("license"))

        def from_first(places: Column) -> Column:
            ends = lambda first, k: F.filter(F.slice(places, k + 1 + F.lit(max(0, math.ceil(fewest) - 1)), F.lit(math.ceil(most))), lambda last: last - first < most)
            return F.flatten(F.transform(places, lambda first, k: F.transform(ends(first, k), lambda last: run(first, last))))

        places = F.transform(F.filter(marked, lambda m: F.array_contains(F.lit(bigrams), m["pair"])), lambda m: m["at"])
        enough = lambda at: F.when(F.size(at) >= fewest, from_first(at)).otherwise(F.array().cast(RUNS))
        return F.filter(_let(places, enough), lambda r: r["rank"] <= -least)

    def found(tokens: Column) -> Column:
        words = F.transform(tokens, lambda t: F.lower(F.regexp_extract(t, f"^{WORD}+", 0)))
        pairs = lambda w: F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b))
        marks = lambda p: F.filter(F.transform(p, lambda b, k: F.when(b.isin(every), F.struct(k.alias("at"), b.alias("pair")))), lambda m: m.isNotNull())
        runs = _let(_let(words, pairs), lambda p: _let(marks(p), lambda m: F.array_sort(F.concat(*[runs_like(p, m, *template) for template in known]))))
        apart = lambda kept, r: ~F.exists(kept, lambda k: (k["first"] <= r["last"] + 1) & (r["first"] <= k["last"] + 1))
        best = F.aggregate(runs, F.array().cast(RUNS), lambda kept, r: F.when(apart(kept, r), F.concat(kept, F.array(r))).otherwise(kept))
        text = lambda r: F.regexp_replace(F.array_join(F.slice(tokens, r["first"] + 1, r["last"] - r["first"] + 2), ""), r"\s+$", "")
        return F.transform(best, lambda r: F.struct(text(r).alias("passage"), r["license"].alias("license"), (-r["rank"]).alias("similarity")))

    return _let(F.regexp_extract_all(passage, F.lit(f"{WORD}+[^\\p{{L}}\\p{{N}}]*"), F.lit(0)), found)


def scan_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """The licence notices of every document: ``doc_id, passage, license, similarity``.

    A passage is a line or, where lines follow each other without a blank one,
    also all of them together, without comment marks. Each passage has a row
    for its most similar licence of similarity ``least`` or more, the first by
    name among equals. A passage without one has a row for each notice within
    it instead; one within a single line is given for the line only. Null and
    empty texts and documents without a notice have no row; a repeated row or
    line has its rows again.
    """
    known = [(name, bigrams) for name, texts in sorted(templates.items()) for t in texts if (bigrams := template_bigrams(t))]
    low = min(len(b) for _, b in known) * least / (2 - least)
    text = F.regexp_replace(text_of(docs), r"\r\n?", "\n")
    paragraphs = F.filter(F.split(F.regexp_replace(text, COMMENT_MARKS, ""), r"\n[^\S\n]*\n\s*"), lambda p: F.trim(p).contains("\n"))
    passages = docs.select("doc_id", F.explode(F.concat(F.split(text, "\n"), paragraphs)).alias("passage"))
    # Every bigram but the last takes three characters or more, so shorter passages can't reach the size of any template.
    telling = rf"(?i)(?<!{WORD})(?:{'|'.join(telling_words(known, least))})(?!{WORD})"
    likely = passages.filter((F.length("passage") > 2 * low) & F.col("passage").rlike(telling))
    sized = likely.select("doc_id", F.trim("passage").alias("passage"), F.explode(F.array(_bigrams(F.col("passage")))).alias("bigrams"))
    matches = []
    for name, bigrams in known:
        both = F.size("bigrams") + F.lit(len(bigrams))
        within = 2 * F.least(F.size("bigrams"), F.lit(len(bigrams))) >= least * both
        dice = 2 * F.size(F.array_intersect("bigrams", F.lit(bigrams))) / both
        matches.append(F.when(within, F.struct((-dice).alias("rank"), F.lit(name).alias("license"))))
    best = sized.select("doc_id", "passage", F.explode(F.array(F.array_min(F.array(*matches)))).alias("best"))
    whole = F.array(F.struct("passage", "best.license", (-F.col("best.rank")).alias("similarity")))
    parts = F.filter(_notices_within(F.col("passage"), known, least), lambda n: n["passage"].contains("\n") | ~F.col("passage").contains("\n"))
    return best.select("doc_id", F.explode(F.when(F.col("best.rank") <= -least, whole).otherwise(parts)).alias("notice")).select("doc_id", "notice.*")
