"""License detection by n-gram diagonal voting, using only built-in SQL functions.

Each word n-gram in a document is hashed and joined to an index of template n-grams. Every hit votes
for a *diagonal*: its position in the document minus its position in the template. A verbatim copy
puts all its votes on one diagonal, while insertions and deletions shift later votes to a nearby
one. Nearby diagonals are therefore merged into bands, and bands with enough votes are verified.

Text is scanned once and never shuffled. Only the hits and one extra narrow row per document are.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.text import quoted
from tallyhouse.llm.corpus import DOCUMENT_KEY, let
from tallyhouse.llm.license_texts import TEMPLATES, LicenseTemplate
from tallyhouse.plans.relations import aggregate, broadcast_if_small

# After lowercasing A-Z, a word is a sequence of letters, digits and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and ``licenses`` (matches sorted by position).

    A match has ``start`` and ``end`` (zero-based word offsets, end exclusive), ``label``,
    ``template`` (its index) and ``similarity``: the number of aligned words divided by the longer
    of the span and the template. Diagonals are merged if their gap is at most ``max_drift`` words
    and at most a quarter of the template length. A template shorter than ``ngram_size`` is matched
    as a single n-gram. Text shared between licenses is attributed to the license with the most
    matched words in the document, with ties going to the earlier template.

    Documents are never truncated. Null or empty text yields no words and no matches. Rows are
    deduplicated on ID and text; a null ID is treated like any other ID.
    """
    template_lengths = [
        len(re.findall(_WORD, template.text.lower())) for template in templates
    ]
    if not min(template_lengths, default=0):
        raise ValueError("there must be templates, and each must have a word")
    index = _build_template_index(
        documents.sparkSession, templates, ngram_size, max_drift
    )
    ngrams = _extract_ngrams(
        documents, sorted({min(ngram_size, n) for n in template_lengths})
    )
    joined = ngrams.join(
        broadcast_if_small(index, sum(template_lengths)), "gram_hash", "left"
    )
    # Keep each document's first n-gram even if unmatched, so every document appears in the output.
    hits = joined.filter("template IS NOT NULL OR place = 0")
    match_sql = (
        "struct(chain.start AS start, chain.end AS end, template.label AS label,"
        " template.number AS template, similarity)"
    )
    return aggregate(
        _score_alignments(_group_hits_by_band(hits)),
        ["key", "n_words"],
        f"sort_array(collect_list({match_sql}) FILTER (WHERE similarity >= template.min_similarity))"
        " AS licenses",
    ).selectExpr(
        "key.doc_id", "n_words", f"{_resolve_shared_matches_sql(templates)} AS licenses"
    )


def _resolve_shared_matches_sql(templates: Sequence[LicenseTemplate]) -> str:
    """Build SQL that drops shared-text matches outranked by an overlapping one of another label."""
    shared_ids = ", ".join(
        str(i) for i, template in enumerate(templates) if template.is_shared
    )
    if not shared_ids:
        return "licenses"
    score_sql = (
        "aggregate(filter(licenses, one -> one.label = label), 0D,"
        " (total, one) -> total + one.similarity * (one.end - one.start))"
    )
    is_outranked = """exists(rivals, other ->
        other.label <> one.label AND other.start < one.end AND one.start < other.end
        AND array(claims[other.label], -other.template) > array(claims[one.label], -one.template)
    )"""
    labels_sql = "array_distinct(rivals.label)"
    return let(
        f"filter(licenses, one -> one.template NOT IN ({shared_ids}) OR NOT {is_outranked})",
        rivals=f"filter(licenses, one -> one.template IN ({shared_ids}))",
        claims=f"map_from_entries(transform({labels_sql}, label -> struct(label, {score_sql})))",
    )


def _words_sql(text_sql: str) -> str:
    lowercase_sql = (
        f"translate(coalesce({text_sql}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowercase_sql}, {quoted(_WORD)}, 0)"


def _build_template_index(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    ngram_size: int,
    max_drift: int,
) -> DataFrame:
    """Build the n-gram lookup table, with one row per template and n-gram position."""
    structs_sql = ", ".join(
        f"struct({i} AS number, {quoted(template.label)} AS label,"
        f" {template.min_similarity}D AS min_similarity, {quoted(template.text)} AS text)"
        for i, template in enumerate(templates)
    )
    templates_df = spark.range(1, numPartitions=1).selectExpr(
        f"inline(array({structs_sql}))"
    )
    tokenized = templates_df.selectExpr(
        "*", f"{_words_sql('text')} AS words"
    ).selectExpr(
        "words",
        f"struct(number, label, min_similarity, size(words) AS length,"
        f" least(size(words), {ngram_size}) AS gram_words,"
        f" least(size(words) div 4, {max_drift}) AS drift) AS template",
    )
    exploded = tokenized.selectExpr(
        "*",
        "explode(sequence(0, template.length - template.gram_words)) AS template_place",
    )
    ngram_sql = "array_join(slice(words, template_place + 1, template.gram_words), ' ')"
    return exploded.selectExpr(
        "template",
        "template_place",
        f"{ngram_sql} AS template_gram",
        f"xxhash64({ngram_sql}) AS gram_hash",
    )


def _extract_ngrams(documents: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Return one row per document, n-gram size and position. Incomplete n-grams are null."""
    ngram_arrays = []
    for size in ngram_sizes:
        concat_args = ", ' ', ".join(
            f"get(words, at + {offset})" for offset in range(size)
        )
        ngram_arrays.append(f"transform(words, (word, at) -> concat({concat_args}))")
    ngrams_sql = let(
        f"struct(bigint(size(words)) AS n_words, concat({', '.join(ngram_arrays)}) AS grams)",
        words=_words_sql("text"),
    )
    return (
        documents.selectExpr(
            f"{DOCUMENT_KEY} AS key", f"inline_outer(array({ngrams_sql}))"
        )
        .selectExpr("key", "n_words", "posexplode_outer(grams) AS (number, gram)")
        .selectExpr(
            "key",
            "n_words",
            "IF(n_words = 0, 0, number % n_words) AS place",
            "gram",
            "xxhash64(gram) AS gram_hash",
        )
    )


def _group_hits_by_band(hits: DataFrame) -> DataFrame:
    """Collect the votes for each band of nearby diagonals, excluding hash collisions."""
    diagonals = aggregate(
        hits,
        ["key", "n_words", "template", "place - template_place AS diagonal"],
        "collect_set(struct(place, template_place)) FILTER (WHERE gram = template_gram) AS votes",
    )
    window = "OVER (PARTITION BY key, template ORDER BY diagonal)"
    banded = (
        diagonals.repartition("key")
        .selectExpr("*", f"diagonal - lag(diagonal) {window} > template.drift AS apart")
        .selectExpr("*", f"count_if(apart) {window} AS band")
    )
    return aggregate(
        banded,
        ["key", "n_words", "template", "band"],
        "flatten(collect_list(votes)) AS votes",
    )


def _score_alignments(bands: DataFrame) -> DataFrame:
    """Add each band's greedy in-order alignment (``chain``) and its ``similarity``."""
    ngram_size_col = "template.gram_words"
    extend_chain_sql = let(
        "IF(gain <= 0, chain, struct(IF(chain.shared = 0, vote.place, chain.start) AS start,"
        f" vote.place + {ngram_size_col} AS end, vote.template_place + {ngram_size_col} AS template_end,"
        " chain.shared + gain AS shared))",
        gain=f"{ngram_size_col} + least(0, vote.place - chain.end, vote.template_place - chain.template_end)",
    )
    empty_chain_sql = "struct(0L AS start, 0L AS end, 0 AS template_end, 0L AS shared)"
    chain_sql = f"aggregate(sort_array(votes), {empty_chain_sql}, (chain, vote) -> {extend_chain_sql})"
    is_candidate = (
        f"size(votes) * {ngram_size_col} / template.length >= template.min_similarity"
    )
    return bands.selectExpr(
        "*", f"IF({is_candidate}, {chain_sql}, NULL) AS chain"
    ).selectExpr(
        "*",
        "chain.shared / greatest(template.length, chain.end - chain.start) AS similarity",
    )
