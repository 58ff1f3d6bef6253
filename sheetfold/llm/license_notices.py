"""Find licence notices in texts by their similarity to known notices.

A text is compared as a whole and by its paragraphs, lines and sentences, because
notices stand alone as well as inside other text, on one line or wrapped over
several.  Passages and templates are
normalised to lower-case words; their similarity is the Dice coefficient of
their sets of word pairs.  A similarity of t needs sizes within a factor of
(2 - t) / t, so most templates are ruled out by size alone; texts without any of
the templates' telling words are ruled out before that.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence (SPDX name) and the wording of a notice.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    *(
        notice
        for name, title, version in (
            ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
        )
        for notice in (
            (name, f"This work is licensed under the GNU {title} Public License, version {version}."),
            (name, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."),
        )
    ),
    *(
        notice
        for name, terms in (
            ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for notice in (
            (f"CC-{name}-4.0", f"Licensed under CC {name} 4.0."),
            (f"CC-{name}-4.0", f"This work is licensed under a Creative Commons {terms} 4.0 International License."),
        )
    ),
)
# Words that tell similar licences apart, or turn a notice round: a passage and its template must have the same ones.
DECISIVE = (
    "1", "2", "3", "4", "affero", "lesser", "library", "by", "cc", "nc", "nd", "sa", "commercial", "noncommercial", "noderivatives", "noderivs", "sharealike",
    "not", "never", "neither", "no",
)
# Decisive words that are rare in other text.
RARE = {"affero", "cc", "lesser", "noncommercial", "noderivatives", "noderivs", "sharealike"}
# The text of the second licence has the first one's notice too, and more.
EXTENDED = (("BSD-2-Clause", "BSD-3-Clause"),)


def pairs_of(notice: str) -> set[str]:
    """A template's word pairs, normalised as ``passages`` does."""
    words = re.sub(r"[\W_]+", " ", notice.lower()).split()
    return {f"{a} {b}" for a, b in zip(words, words[1:])}


def decisive_words(words: Column) -> Column:
    """Which of the decisive words a passage has."""
    return F.array_intersect(F.array(*map(F.lit, DECISIVE)), words)


def telling_words(pairs: set[str], least: float) -> list[str]:
    """Words of a template, at least one of which is in every passage that counts for it.

    A decisive word is in all of them, so a rare one will do.  Else long words are
    chosen: a passage that is similar enough has more than ``least`` / (2 - ``least``) of the template's
    pairs, or just as many; so words in more than the rest can't all be missing.
    """
    if rare := RARE & {w for p in pairs for w in p.split()}:
        return [max(rare, key=lambda w: (len(w), w))]
    chosen, missing = [], set(pairs)
    for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (-len(w), w)):
        if len(pairs) - len(missing) > len(pairs) * (1 - least / (2 - least)):
            break
        chosen.append(word)
        missing = {p for p in missing if word not in p.split()}
    return chosen


def passages(text: Column) -> Column:
    """The whole text, its paragraphs, lines and sentences, as lower-case words with single spaces.

    Lines without words, such as empty ones in a comment block, end a paragraph.
    A sentence may go on over several lines, but not into the next paragraph.
    """
    marked = F.regexp_replace(F.lower(text), r"(?<=[.!?])(?=\s)", "\t")  # a tab ends a sentence
    plain = F.regexp_replace(marked, r"[^\p{L}\p{N}\n\t]+", " ")

    def cut(plain: Column) -> Column:
        joined = F.translate(plain, "\t", " ")
        pieces = F.concat(
            F.split(plain, r"[\n\t]"), F.split(joined, r"\n"), F.split(plain, r"\t|\n *\n"), F.split(joined, r"\n *\n"), F.array(joined)
        )
        return F.array_distinct(F.transform(pieces, lambda p: F.trim(F.regexp_replace(F.translate(p, "\n", " "), " {2,}", " "))))

    return F.element_at(F.transform(F.array(plain), cut), 1)


def word_pairs(passage: Column) -> Column:
    """The set of neighbouring words of a normalised passage."""

    def pairs(words: Column) -> Column:
        n = F.greatest(F.size(words) - 1, F.lit(0))
        return F.array_distinct(F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.concat(a, F.lit(" "), b)))

    return F.element_at(F.transform(F.array(F.split(passage, " ")), pairs), 1)


def find_licenses(
    docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None, notices: Sequence[tuple[str, str]] = NOTICES, least: float = 0.8
) -> DataFrame:
    """One row per text: ``doc``, ``license`` and ``matches`` (license, dice, passage).

    Each passage goes to its most similar template, if that reaches ``least``;
    ties go to the later licence name.  A template only counts for passages with
    the same decisive words, such as its version or "not".  ``license`` is that of the best match,
    or null.  A null or empty text has no matches.  ``notices`` is a short list that becomes
    part of the plan; notices of fewer than two words can't match.
    """
    keep = list(docs.columns if keep is None else keep)
    templates = [(name, sorted(pairs_of(notice))) for name, notice in notices]
    templates = sorted({(name, tuple(pairs)) for name, pairs in templates if pairs})
    kind = "array<struct<license:string,dice:double,passage:string>>"
    doc = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc")
    if not templates:
        return docs.select(doc, F.lit(None).cast("string").alias("license"), F.array().cast(kind).alias("matches"))
    factor = (2 - least) / least + 1e-9  # rounding must not rule out a template on the bound
    smallest, largest = min(len(p) for _, p in templates) / factor, max(len(p) for _, p in templates) * factor

    def decisive(pairs: Sequence[str]) -> Column:
        words = {w for p in pairs for w in p.split()}
        return F.array(*[F.lit(w) for w in DECISIVE if w in words]).cast("array<string>")

    known = F.array(*[F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, p)).alias("pairs"), decisive(p).alias("decisive")) for name, p in templates])

    words = sorted({w for _, p in templates for w in telling_words(set(p), least)})
    telling = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(words)})(?![\p{{L}}\p{{N}}])"

    def best(candidate: Column) -> Column:
        size = F.size(candidate["pairs"])
        near = F.filter(known, lambda t: (F.size(t["pairs"]) * factor >= size) & (size * factor >= F.size(t["pairs"])) & (t["decisive"] == candidate["decisive"]))
        scored = F.transform(near, lambda t: F.struct(
            (2.0 * F.size(F.array_intersect(candidate["pairs"], t["pairs"])) / (size + F.size(t["pairs"]))).alias("dice"), t["license"].alias("license")
        ))
        top = F.array_max(scored)
        return F.struct(top["license"].alias("license"), top["dice"].alias("dice"), candidate["passage"].alias("passage"))

    def spaces(passage: Column) -> Column:
        return F.length(passage) - F.length(F.replace(passage, F.lit(" "), F.lit("")))

    def fits(passage: Column) -> Column:
        """False only where no template can be similar: a passage has at least as many word pairs as different words, less one."""
        few = (spaces(passage) <= largest) | (F.size(F.array_distinct(F.split(passage, " "))) - 1 <= largest)
        return (spaces(passage) >= smallest) & passage.rlike(telling) & few

    body = F.col(f"`{text}`")
    long = F.filter(passages(F.when(F.lower(body).rlike(telling), body).otherwise("")), fits)
    paired = F.transform(long, lambda p: F.struct(p.alias("passage"), word_pairs(p).alias("pairs"), decisive_words(F.split(p, " ")).alias("decisive")))
    sized = F.filter(paired, lambda c: F.size(c["pairs"]).between(smallest, largest))
    matches = F.filter(F.transform(sized, best), lambda m: m["dice"] >= least)
    found = docs.select(doc, matches.alias("matches"))
    top = F.array_max(F.transform("matches", lambda m: F.struct(m["dice"].alias("dice"), m["license"].alias("license"))))
    license_ = top["license"]
    for shorter, longer in EXTENDED:
        more = F.exists("matches", lambda m: m["license"] == longer)
        license_ = F.when((license_ == shorter) & more, longer).otherwise(license_)
    return found.select("doc", license_.alias("license"), F.col("matches").cast(kind).alias("matches"))
