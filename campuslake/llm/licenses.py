"""Licence notice detection using a positional index of each template's rarest words.

Each template is indexed by its mandatory words with the highest inverse document frequency (IDF) across templates.
A file's rare words select candidate templates, their postings are shifted by word offset and intersected to give
candidate start positions, and the key phrases are verified there. Uses only built-in functions, with no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, digits

from pyspark.sql import DataFrame

from campuslake.llm.expressions import (
    with_columns_evaluated_once,
    constant,
    regex_matches,
    struct,
    index_range,
)
from campuslake.operators.frames import project

# A word is a run of digits, letters a-z and non-ASCII characters. Separators are listed individually because Java's
# regex engine checks single characters with a lookup table, but checks ranges sequentially.
WORD_PATTERN = "[^{}]+".format(
    "".join(
        rf"\x{code:02X}"
        for code in range(128)
        if chr(code) not in digits + ascii_lowercase
    )
)

ANCHORS_PER_TEMPLATE = 2


@dataclass(frozen=True)
class LicenseTemplate:
    """The text of a licence notice. Key phrases in braces are mandatory; other words only raise the score.

    ``base`` marks the short phrases that are reported separately from all other matches.
    """

    label: str
    wording: str
    base: bool = False

    def words(self) -> list[tuple[str, bool]]:
        """Split the template into ``(word, is_mandatory)`` pairs."""
        parts = re.split("[{}]", self.wording.lower())
        return [
            (word, i % 2 == 1)
            for i, part in enumerate(parts)
            for word in re.findall(WORD_PATTERN, part)
        ]


# Standard notices and opening words of common licences.
TEMPLATES = (
    LicenseTemplate("mit", "{under the MIT license}", base=True),
    LicenseTemplate("apache-2", "{Apache License, Version 2}", base=True),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}", base=True),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person {obtaining a copy}",
    ),
    LicenseTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate("apache-2", "{SPDX-License-Identifier: Apache-2.0}"),
    LicenseTemplate(
        "gpl-2", "licensed under the {GNU General Public License, version 2}"
    ),
    LicenseTemplate(
        "gpl-3", "licensed under the {GNU General Public License, version 3}"
    ),
    LicenseTemplate(
        "gpl-2",
        "{GNU General Public License} as published by the Free Software Foundation; either {version 2}",
    ),
    LicenseTemplate(
        "gpl-3",
        "{GNU General Public License} as published by the Free Software Foundation, either {version 3}",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the {GNU Lesser General Public License}"
    ),
    LicenseTemplate(
        "agpl", "under the terms of the {GNU Affero General Public License}"
    ),
    LicenseTemplate(
        "mpl-2", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    LicenseTemplate("epl", "under the terms of the {Eclipse Public License}"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify, and/or distribute this software} for any purpose",
    ),
    LicenseTemplate(
        "bsl-1", "Distributed under the {Boost Software License}, Version 1.0"
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    LicenseTemplate("cc0", "{CC0 1.0} Universal"),
    LicenseTemplate("cc-by", "licensed under {CC BY 4.0}"),
    LicenseTemplate("cc-by", "{Creative Commons Attribution 4.0} International"),
    LicenseTemplate("cc-by-sa", "licensed under {CC BY-SA}"),
    LicenseTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenseTemplate("cc-by-nd", "licensed under {CC BY-ND}"),
    LicenseTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
)

_WORDS_TYPE = (
    "array<struct<word: string, offset: int, idf: double, mandatory: boolean>>"
)
_INDEX_TYPE = f"array<struct<label: string, base: boolean, anchors: {_WORDS_TYPE}, words: {_WORDS_TYPE}>>"

# The Kelvin sign is the only non-ASCII character that lowercases to plain ASCII. Replace it so it cannot match "k".
_LOWERCASE_TEXT_EXPR = (
    "lower(replace(text, '\N{KELVIN SIGN}', '\N{REPLACEMENT CHARACTER}'))"
)


def scan(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the licence ``notices`` found in the full ``text`` of each input row.

    Each notice has ``word`` (the zero-based position of its first key phrase), ``label``, ``base`` and ``score``
    (the IDF-weighted fraction of template words found at their expected positions). Notices are sorted by word and
    then label, and overlapping ones are all reported. A null or empty text has no words and no notices. Duplicate
    rows and null ids get no special handling. Empty input returns an empty result.
    """
    index = build_index(templates)
    anchor_words = sorted(
        {anchor["word"] for entry in index for anchor in entry["anchors"]}
    )
    words_df = with_columns_evaluated_once(
        project(docs, "doc_id", text="coalesce(text, '')"),
        words=regex_matches(_LOWERCASE_TEXT_EXPR, WORD_PATTERN),
    ).drop("text")
    words_df = with_columns_evaluated_once(
        words_df,
        rare=f"array_intersect(words, {constant(anchor_words, 'array<string>')})",
    )
    candidate_templates_expr = f"filter({constant(index, _INDEX_TYPE)}, t -> forall(t.anchors, a -> array_contains(rare, a.word)))"
    notices_expr = f"sort_array(flatten(transform({candidate_templates_expr}, t -> {_template_notices_expr()})))"
    return project(
        with_columns_evaluated_once(words_df, notices=notices_expr),
        "doc_id",
        n_words="bigint(size(words))",
        notices="notices",
    )


def build_index(templates: Sequence[LicenseTemplate]) -> list[dict]:
    """Index each template's words with their offsets and IDF, choosing its rarest mandatory words as ``anchors``.

    Anchors are mandatory, so looking up only the anchors causes no false negatives.
    """
    doc_freq = Counter(
        word for template in templates for word in dict(template.words())
    )
    index = []
    for template in templates:
        words = [
            {
                "word": word,
                "offset": offset,
                "idf": math.log(1 + len(templates) / doc_freq[word]),
                "mandatory": is_mandatory,
            }
            for offset, (word, is_mandatory) in enumerate(template.words())
        ]
        if not (mandatory_words := [word for word in words if word["mandatory"]]):
            raise ValueError(
                f"The template {template.wording!r} has no key phrase in braces"
            )
        anchors = sorted(
            mandatory_words, key=lambda word: (-word["idf"], -len(word["word"]))
        )[:ANCHORS_PER_TEMPLATE]
        index.append(
            {
                "label": template.label,
                "base": template.base,
                "anchors": anchors,
                "words": words,
            }
        )
    return index


def _template_notices_expr() -> str:
    """Build a SQL expression for the verified matches of template ``t`` in ``words``."""
    positions_expr = f"filter({index_range('size(words)')}, i -> words[i] = a.word)"
    postings_expr = (
        f"transform(t.anchors, a -> transform({positions_expr}, i -> i - a.offset))"
    )
    intersect_lambda = (
        "(agreed, next) -> if(agreed IS NULL, next, array_intersect(agreed, next))"
    )
    candidate_starts_expr = (
        f"aggregate({postings_expr}, cast(NULL AS array<int>), {intersect_lambda})"
    )
    word_matches_expr = "get(words, start + w.offset) <=> w.word"
    verified_starts_expr = f"filter({candidate_starts_expr}, start -> forall(t.words, w -> NOT w.mandatory OR {word_matches_expr}))"

    def idf_sum_expr(condition: str) -> str:
        return (
            f"aggregate(t.words, 0D, (total, w) -> total + if({condition}, w.idf, 0D))"
        )

    notice_expr = struct(
        word="bigint(start + filter(t.words, w -> w.mandatory)[0].offset)",
        label="t.label",
        base="t.base",
        score=f"{idf_sum_expr(word_matches_expr)} / {idf_sum_expr('true')}",
    )
    return f"transform({verified_starts_expr}, start -> {notice_expr})"
