"""Detect license text with an exact set-similarity join, using only built-in Spark functions.

Each text is split into blocks that overlap by half and are twice as long as the longest template, so any
template-length passage fits entirely in one block. *Containment* is the fraction of a template's distinct words
present in a block. Blocks and templates are token sets, ordered by ascending document frequency. If they share
``needed`` tokens, the following filters hold:

- prefix filter: the rarest shared token precedes the last ``needed - 1`` tokens of both sets, so only those prefixes
  are joined, and frequent words generate no candidates;
- length filter: the block has at least ``needed`` tokens;
- positional filter: both sets have at least ``needed`` tokens from the rarest shared token onward.

The remaining candidate pairs are verified by counting their shared tokens.
"""

import math
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    lit,
    regexp_extract_all,
    sort_array,
    translate,
)

from wardlake.llm.license_templates import TEMPLATES, LicenseTemplate
from wardlake.workspace import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Capped because the templates are inlined in the query plan and their prefixes are broadcast.
MAX_TEMPLATE_WORDS = 100_000

_MATCH_SCHEMA = (
    "struct<template: int, label: string, start: long, words: int, containment: double>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect licenses, returning ``doc_id``, ``n_words``, ``matches``, ``labels`` and ``score`` for every row.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A match is a block with a
    containment of at least ``threshold`` or, for a verbatim template, an exact occurrence within such a block. Each
    match records its ``template`` index, ``label``, ``start``, length in ``words`` and ``containment``.
    ``labels`` are sorted and distinct, and ``score`` is the highest containment, or 0 if nothing matches.

    A null or empty text has no words and no matches. Rows with null or duplicate ids each get their own result.
    """
    lowercase_table = str.maketrans(ascii_uppercase, ascii_lowercase)
    template_words = [
        re.findall(WORD_PATTERN, template.text.translate(lowercase_table))
        for template in templates
    ]
    if not (
        template_words
        and all(template_words)
        and sum(map(len, template_words)) <= MAX_TEMPLATE_WORDS
        and 0 < threshold <= 1
    ):
        raise ValueError(
            f"give templates of 1 to {MAX_TEMPLATE_WORDS} words in all, and a threshold in (0, 1]"
        )
    # Spark scans arrays linearly, so put short words first, as they are the most frequent.
    vocabulary = sorted(
        {word for words in template_words for word in words},
        key=lambda word: (len(word), word),
    )
    word_to_code = {word: code for code, word in enumerate(vocabulary, 1)}

    encoded_df = materialize(_encode_words(docs, vocabulary))
    ranks = _rank_by_document_frequency(encoded_df, len(vocabulary))
    template_prefixes = _build_template_prefixes(
        encoded_df,
        templates,
        [[word_to_code[w] for w in words] for words in template_words],
        ranks,
        threshold,
    )
    min_overlap = min(
        _min_overlap(template, set(words), threshold)
        for template, words in zip(templates, template_words)
    )
    block_prefixes = _build_block_prefixes(
        encoded_df, ranks, max(map(len, template_words)), min_overlap
    )

    candidates = (
        block_prefixes.join(broadcast(template_prefixes), "token")
        .filter("size(tokens) >= needed")
        .filter(
            "least(size(tokens) - position, size(template_tokens) - template_position) >= needed"
        )
        .withColumn("common", array_intersect("template_tokens", "tokens"))
    )
    # The join emits a pair once per shared prefix token. Deduplicate by keeping only the row for the first one.
    verified_df = candidates.filter("size(common) >= needed AND common[0] = token")
    matches_df = (
        _locate_matches(verified_df)
        .groupBy("row")
        .agg(sort_array(collect_set("match")).alias("matches"))
    )
    return (
        encoded_df.join(matches_df, "row", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            f"coalesce(matches, CAST(array() AS array<{_MATCH_SCHEMA}>)) AS matches",
        )
        .withColumn("labels", sort_array(array_distinct("matches.label")))
        .withColumn("score", coalesce(array_max("matches.containment"), lit(0.0)))
    )


def _encode_words(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Encode each text as an array of word codes. Out-of-vocabulary words never add to an overlap and map to 0."""
    lowercased = translate(coalesce("text", lit("")), ascii_uppercase, ascii_lowercase)
    vocab_sql = ", ".join(f"'{word}'" for word in vocabulary)
    return docs.select(
        "doc_id", regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")
    ).selectExpr(
        "monotonically_increasing_id() AS row",
        "doc_id",
        "bigint(size(words)) AS n_words",
        f"transform(words, word -> if(word IN ({vocab_sql}), int(array_position(array({vocab_sql}), word)), 0)) AS codes",
    )


def _rank_by_document_frequency(
    encoded_df: DataFrame, vocabulary_size: int
) -> list[int]:
    """Map each word code to its token, which is its rank by ascending document frequency."""
    doc_freq = dict(
        encoded_df.selectExpr("explode(array_distinct(codes)) AS code")
        .groupBy("code")
        .count()
        .collect()
    )
    sorted_codes = sorted(
        range(vocabulary_size + 1), key=lambda code: (doc_freq.get(code, 0), code)
    )
    return sorted(range(len(sorted_codes)), key=sorted_codes.__getitem__)


def _min_overlap(template: LicenseTemplate, tokens: set, threshold: float) -> int:
    return (
        len(tokens)
        if template.verbatim
        else max(1, math.ceil(round(threshold * len(tokens), 9)))
    )


def _build_template_prefixes(
    encoded_df: DataFrame,
    templates: Sequence[LicenseTemplate],
    template_codes: list[list[int]],
    ranks: list[int],
    threshold: float,
) -> DataFrame:
    rows = []
    for template_idx, (template, codes) in enumerate(zip(templates, template_codes)):
        tokens = {ranks[code] for code in codes}
        phrase_sql = _int_array_sql(codes if template.verbatim else [])
        min_overlap = _min_overlap(template, tokens, threshold)
        rows.append(
            f"({template_idx}, {phrase_sql}, {_int_array_sql(sorted(tokens))}, {min_overlap})"
        )
    prefixes = encoded_df.sparkSession.sql(
        f"""SELECT *,
            posexplode(slice(template_tokens, 1, size(template_tokens) - needed + 1)) AS (template_position, token)
        FROM VALUES {", ".join(rows)} AS templates(template, phrase, template_tokens, needed)"""
    )
    return prefixes.withColumn(
        "label", lit([template.label for template in templates])[col("template")]
    )


def _build_block_prefixes(
    encoded_df: DataFrame, ranks: list[int], stride: int, min_overlap: int
) -> DataFrame:
    starts = f"sequence(0, greatest(0, size(codes) - {stride} - 1), {stride})"
    blocks = f"inline(transform({starts}, at -> struct(at AS start, slice(codes, at + 1, {2 * stride}) AS block)))"
    tokens = f"sort_array(transform(array_distinct(array_remove(block, 0)), code -> {_int_array_sql(ranks)}[code]))"
    prefix = f"slice(tokens, 1, greatest(0, size(tokens) - {min_overlap} + 1))"
    blocks = encoded_df.selectExpr("row", blocks).selectExpr("*", f"{tokens} AS tokens")
    return blocks.selectExpr("*", f"posexplode({prefix}) AS (position, token)")


def _locate_matches(verified_df: DataFrame) -> DataFrame:
    """Return one ``match`` per verified block or, for verbatim templates, per exact occurrence in the block."""
    phrase_offsets = "filter(sequence(0, size(block) - 1), at -> slice(block, at + 1, size(phrase)) = phrase)"
    match_expr = """struct(
        template,
        label,
        bigint(start + at) AS start,
        size(if(size(phrase) > 0, phrase, block)) AS words,
        size(common) / size(template_tokens) AS containment
    ) AS match"""
    return verified_df.selectExpr(
        "*", f"explode(if(size(phrase) > 0, {phrase_offsets}, array(0))) AS at"
    ).selectExpr("row", match_expr)


def _int_array_sql(values: Sequence[int]) -> str:
    return f"CAST(array({', '.join(map(str, values))}) AS array<int>)"
