"""License detection by an exact set-similarity join of text blocks with notice templates, in built-in Spark functions.

A block matches a template if it contains enough of the template's distinct words. With words sorted by ascending
corpus frequency, three filters (Xiao et al., 2008) prune nearly all comparisons without false negatives:

* *length:* a block must contain at least as many template words as the match requires;
* *prefix:* the prefixes of the block and the template must share a word;
* *position:* enough words must follow that shared word on both sides.

Texts are read and tokenized once. Only words in the template vocabulary are materialized for counting and joining.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.arrays import bind_once, index_range, make_struct
from corate.llm import corpus
from corate.llm.expressions import ascii_lower, windows
from corate.plans.scratch import materialize
from corate.sources.tables import create_small_df

# Matches everything except ASCII punctuation, whitespace and control characters. Assumes A-Z are already lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# (label, phrase) pairs that identify a license by an exact match of consecutive words.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# (label, text) pairs with the standard wording of license notices.
TEMPLATES = (
    *PHRASES,
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "apache-2",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("gpl-2", "GNU General Public License version 2"),
    ("gpl-3", "GNU General Public License version 3"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0", "CC0 1.0 Universal"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("all-rights-reserved", "All rights reserved"),
)

# Limits the amount of data collected to the driver and broadcast.
MAX_TEMPLATE_WORDS = 20_000

LabelledTexts = Sequence[tuple[str, str]]
_TokenizedTemplates = list[tuple[str, list[str]]]


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    percent: int = 85,
) -> DataFrame:
    """Label each row with the licenses found by exact phrase matching and block-level template matching.

    Returns ``doc_id``, ``n_words``, ``mentions`` (the ``word`` position and ``label`` of each phrase match, in text
    order), sorted distinct ``labels``, and ``score`` (the maximum containment of a matched template, or 0). Texts are
    never truncated, and null text is treated as empty. Rows with a null or duplicate id are processed like any other.
    Empty input returns no rows.
    """
    tokenized_templates = _tokenize_templates(templates, percent)
    features = _extract_scan_features(docs, tokenized_templates, phrases)
    matches = (
        _match_blocks(features, tokenized_templates, percent)
        .groupBy("row")
        .agg(
            F.collect_set("label").alias("labels"), F.max("containment").alias("score")
        )
    )
    labels = F.sort_array(
        F.array_union("mentions.label", F.coalesce("labels", F.array()))
    )
    return features.join(matches, "row", "left").select(
        "row.doc_id",
        "n_words",
        "mentions",
        labels.alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def find_matching_blocks(
    docs: DataFrame, templates: LabelledTexts = TEMPLATES, percent: int = 85
) -> DataFrame:
    """Find all (block, template) pairs where the block contains at least ``percent``% of the template's words.

    Blocks are twice as long as the longest template and overlap by half, so any notice fits entirely in one block.
    Returns ``doc_id``, the block's ``first_word``, the ``template`` index, its ``label`` and the ``containment``.
    """
    tokenized_templates = _tokenize_templates(templates, percent)
    matches = _match_blocks(
        _extract_scan_features(docs, tokenized_templates), tokenized_templates, percent
    )
    return matches.select(
        "row.doc_id", "first_word", "template", "label", "containment"
    )


def _tokenize_templates(templates: LabelledTexts, percent: int) -> _TokenizedTemplates:
    tokenized_templates = [(label, _tokenize_text(text)) for label, text in templates]
    lengths = [len(words) for _, words in tokenized_templates]
    if (
        not 0 < percent <= 100
        or not all(lengths)
        or not 0 < sum(lengths) <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"percent must be from 1 to 100, and templates need words, in all up to {MAX_TEMPLATE_WORDS}"
        )
    return tokenized_templates


def _extract_scan_features(
    docs: DataFrame, templates: _TokenizedTemplates, phrases: LabelledTexts = ()
) -> DataFrame:
    """Materialize each ``row`` key with ``n_words``, ``mentions`` and ``halves`` (template words per half block)."""
    vocabulary = _build_vocabulary(templates)
    stride = _half_block_size(templates)

    def build_features(words: Column) -> Column:
        empty_mentions = F.array().cast("array<struct<word:bigint,label:string>>")
        mentions = F.concat(
            empty_mentions,
            *[
                _find_mentions(words, label, _tokenize_text(phrase))
                for label, phrase in phrases
            ],
        )
        half_blocks = F.transform(
            windows(words, stride, stride),
            lambda half: F.filter(half, lambda w: w.isin(vocabulary)),
        )
        return make_struct(
            n_words=F.size(words).cast("bigint"),
            mentions=F.sort_array(mentions),
            halves=half_blocks,
        )

    features = corpus.select_texts(docs).select(
        corpus.row_key().alias("row"),
        bind_once(_tokenize_column(), build_features).alias("skimmed"),
    )
    return materialize(features).select("row", "skimmed.*")


def _match_blocks(
    rows: DataFrame, templates: _TokenizedTemplates, percent: int
) -> DataFrame:
    vocabulary = _sort_by_rarity(rows, _build_vocabulary(templates))
    ranks = {word: rank for rank, word in enumerate(vocabulary)}
    prefix_rows = []
    for template_index, (label, words) in enumerate(templates):
        sorted_words = sorted(set(words), key=ranks.get)
        n_required = math.ceil(percent * len(sorted_words) / 100)
        prefix_rows += [
            (word, template_index, label, sorted_words, n_required)
            for word in sorted_words[: len(sorted_words) - n_required + 1]
        ]
    schema = (
        "word string, template int, label string, wanted array<string>, n_needed int"
    )
    prefix_index = create_small_df(rows.sparkSession, prefix_rows, schema)
    min_required = min(entry[-1] for entry in prefix_rows)
    stride = _half_block_size(templates)

    def build_token_set(block: Column) -> Column:
        # array_intersect preserves the order of its first argument, so the tokens are sorted rarest first.
        sorted_tokens = F.array_intersect(F.lit(vocabulary), block)
        return F.when(
            F.exists(
                block, lambda word: word.isin([entry[0] for entry in prefix_rows])
            ),
            sorted_tokens,
        )

    token_sets = F.transform(
        F.transform(windows(F.col("halves"), 2, 1), lambda pair: F.flatten(pair)),
        build_token_set,
    )
    blocks = rows.select("row", F.posexplode(token_sets).alias("block", "tokens"))
    n_tokens = F.size("tokens")
    prefix = F.slice("tokens", 1, n_tokens - min_required + 1)
    probes = blocks.where(n_tokens >= min_required).select(
        "*", F.posexplode(prefix).alias("position", "word")
    )
    candidates = probes.join(F.broadcast(prefix_index), "word").where(
        n_tokens - F.col("position") >= F.col("n_needed")
    )
    overlap = F.array_intersect("wanted", "tokens")
    # A pair can join on several prefix words. Deduplicate by keeping only the match on the first shared word.
    return candidates.where(
        (F.size(overlap) >= F.col("n_needed")) & (F.get(overlap, 0) == F.col("word"))
    ).select(
        "row",
        (F.col("block") * stride).alias("first_word"),
        "template",
        "label",
        (F.size(overlap) / F.size("wanted")).alias("containment"),
    )


def _sort_by_rarity(rows: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the template vocabulary by ascending corpus frequency. Other words cannot contribute to an overlap."""
    counts = dict(
        rows.select(F.explode(F.flatten("halves")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: counts.get(word, 0))


def _build_vocabulary(templates: _TokenizedTemplates) -> list[str]:
    return sorted({word for _, words in templates for word in words})


def _half_block_size(templates: _TokenizedTemplates) -> int:
    return max(len(words) for _, words in templates)


def _find_mentions(words: Column, label: str, phrase: list[str]) -> Column:
    has_all_words = F.forall(F.lit(phrase), lambda word: F.array_contains(words, word))
    starts = index_range(F.when(has_all_words, F.size(words)).otherwise(0))
    starts = F.filter(
        starts, lambda start: F.slice(words, start + 1, len(phrase)) == F.lit(phrase)
    )
    return F.transform(
        starts,
        lambda start: F.struct(
            start.cast("bigint").alias("word"), F.lit(label).alias("label")
        ),
    )


def _tokenize_column() -> Column:
    return F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD_PATTERN), 0)


def _tokenize_text(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())
