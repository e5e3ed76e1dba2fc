"""Detect license notices with an exact set-similarity join (based on Xiao et al., 2008), using the DataFrame API.

Each text is split into overlapping blocks of words. A block matches a template if it contains a given
fraction of the template's distinct words, in any order. Words are sorted by corpus frequency, rarest
first, and blocks are joined to templates only on a short prefix of that ordering. The prefix, length
and positional filters produce no false negatives, and the remaining candidates are verified exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.llm.corpus import (
    to_exact_fraction,
    select_id_and_text,
    lower_ascii,
    deduplicate_by_id,
)
from shelflens.llm.scratch import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_TEMPLATE_WORDS = 100_000

_PHRASE_MATCHES_TYPE = "array<struct<word: bigint, label: string>>"
_BLOCK_MATCHES_TYPE = "array<struct<word: bigint, label: string, containment: double>>"


class LicenseNotice(NamedTuple):
    label: str
    text: str

    @property
    def words(self) -> list[str]:
        return re.findall(WORD_PATTERN, self.text.encode().lower().decode())


# Phrases that identify a license when their words appear consecutively.
PHRASES = (
    LicenseNotice("mit", "under the mit license"),
    LicenseNotice("apache-2", "apache license version 2"),
    LicenseNotice("cc-by-nc", "cc by nc"),
)

# Standard notice text for common licenses. "gpl" covers the whole GPL family.
TEMPLATES = (
    LicenseNotice("all-rights-reserved", "All rights reserved."),
    LicenseNotice("apache-2", "Licensed under the Apache License, Version 2.0."),
    LicenseNotice(
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    LicenseNotice("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    LicenseNotice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseNotice("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    LicenseNotice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseNotice("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseNotice("gpl", "under the GNU General Public License"),
    LicenseNotice(
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    LicenseNotice("mit", "Released under the MIT License."),
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    LicenseNotice(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseNotice] = TEMPLATES,
    phrases: Sequence[LicenseNotice] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return ``(doc_id, n_words, places, blocks)`` per document, with zero-based word offsets.

    ``places`` lists ``(word, label)`` for the start of each match of ``phrases``. ``blocks`` lists
    ``(word, label, containment)`` for each block that contains at least ``threshold`` of a template with
    that label. The block stride is the word count of the longest template and each block is two strides
    long, so any span of up to one stride is fully contained in some block.

    Texts are never truncated. Null and empty texts have zero words and two empty lists. Rows with a null
    id are dropped, and duplicate ids are deduplicated by keeping the lexicographically greatest text.
    Other columns are ignored, and empty input returns an empty result.
    """
    lengths = [len(notice.words) for notice in (*templates, *phrases)]
    if not templates or min(lengths) == 0 or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"notices need a word each, at most {MAX_TEMPLATE_WORDS} in all, and one must be a template"
        )
    min_containment = to_exact_fraction(threshold)
    word_sets = [(notice.label, frozenset(notice.words)) for notice in templates]
    template_specs = [
        _Template(label, words, math.ceil(min_containment * len(words)))
        for label, words in word_sets
    ]
    stride = max(lengths[: len(templates)])

    words = F.regexp_extract_all(
        lower_ascii(F.col("text")), F.lit(WORD_PATTERN), 0
    ).alias("words")
    tokenized = deduplicate_by_id(select_id_and_text(docs)).select("doc_id", words)
    scanned = tokenized.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        _find_phrase_matches(F.col("words"), phrases).alias("places"),
        _block_tokens(F.col("words"), _build_vocabulary(template_specs), stride).alias(
            "tokens"
        ),
    )
    scanned = materialize(scanned, "license-blocks")

    matches = _join_templates(
        scanned.select("doc_id", F.posexplode("tokens").alias("block", "tokens")),
        template_specs,
    )
    match = F.struct(
        (F.col("block").cast("bigint") * stride).alias("word"), "label", "containment"
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(match)).alias("blocks")
    )
    blocks = F.coalesce("blocks", F.array().cast(_BLOCK_MATCHES_TYPE))
    return (
        scanned.drop("tokens")
        .join(matches_by_doc, "doc_id", "left")
        .withColumn("blocks", blocks)
    )


class _Template(NamedTuple):
    label: str
    tokens: frozenset[str]
    needed: int


def _build_vocabulary(templates: Sequence[_Template]) -> list[str]:
    return sorted({token for template in templates for token in template.tokens})


def _find_phrase_matches(words: Column, phrases: Sequence[LicenseNotice]) -> Column:
    def match_phrase(phrase: LicenseNotice) -> Column:
        phrase_words = phrase.words
        starts = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda pos: reduce(
                and_,
                (
                    F.get(words, pos + offset) == word
                    for offset, word in enumerate(phrase_words)
                ),
            ),
        )
        matches = F.transform(
            starts, lambda pos: F.struct(pos, F.lit(phrase.label))
        ).cast(_PHRASE_MATCHES_TYPE)
        return F.when(
            F.array_contains(words, max(phrase_words, key=len)), matches
        ).otherwise(no_matches)

    no_matches = F.array().cast(_PHRASE_MATCHES_TYPE)
    return F.sort_array(F.concat(no_matches, *map(match_phrase, phrases)))


def _block_tokens(words: Column, vocabulary: list[str], stride: int) -> Column:
    """Return each block's distinct words that are in the template vocabulary; no others can add to an overlap.

    Words are accessed by index because ``slice`` inside a lambda copies the whole array on every call.
    """

    def extract_tokens(start: Column) -> Column:
        block = F.transform(
            F.sequence(start, start + 2 * stride - 1), lambda pos: F.get(words, pos)
        )
        return F.array_distinct(F.filter(block, lambda word: word.isin(vocabulary)))

    return F.transform(
        F.sequence(
            F.lit(0), F.greatest(F.size(words) - stride - 1, F.lit(0)), F.lit(stride)
        ),
        extract_tokens,
    )


def _join_templates(blocks: DataFrame, templates: Sequence[_Template]) -> DataFrame:
    """Join blocks to matching templates, returning ``(doc_id, block, label, containment)``.

    The amount of data collected and broadcast is bounded by the size of the templates.
    """
    token_counts = dict(
        blocks.select(F.explode("tokens")).groupBy("col").count().collect()
    )
    tokens_by_frequency = sorted(
        _build_vocabulary(templates), key=lambda token: -token_counts.get(token, 0)
    )
    token_ranks = {token: rank for rank, token in enumerate(tokens_by_frequency, 1)}

    def to_struct(template: _Template) -> Column:
        ranks = ", ".join(
            map(str, sorted(map(token_ranks.get, template.tokens), reverse=True))
        )
        fields = {
            "label": F.lit(template.label),
            "wanted": F.expr(f"array({ranks})"),
            "needed": F.lit(template.needed),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    template_prefixes = (
        blocks.sparkSession.range(1, numPartitions=1)
        .select(F.inline(F.array(*map(to_struct, templates))))
        .selectExpr(
            "*",
            "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (wanted_at, token)",
        )
    )

    min_overlap = min(template.needed for template in templates)
    token_order = F.split(F.lit(" ".join(tokens_by_frequency)), " ")
    ranks = F.sort_array(
        F.transform(
            "tokens", lambda token: F.array_position(token_order, token).cast("int")
        ),
        asc=False,
    )
    block_prefixes = (
        blocks.filter(F.size("tokens") >= min_overlap)
        .select("doc_id", "block", ranks.alias("held"))
        .selectExpr(
            "*",
            f"posexplode(slice(held, 1, size(held) - {min_overlap} + 1)) AS (held_at, token)",
        )
    )

    length_filter = "size(held) >= needed"
    positional_filter = (
        "least(size(held) - held_at, size(wanted) - wanted_at) >= needed"
    )
    return (
        block_prefixes.join(F.broadcast(template_prefixes), "token")
        .filter(f"{length_filter} AND {positional_filter}")
        .withColumn("overlap", F.size(F.array_intersect("held", "wanted")))
        .filter("overlap >= needed")
        .groupBy("doc_id", "block", "label")
        .agg(F.expr("max(overlap / size(wanted)) AS containment"))
    )
