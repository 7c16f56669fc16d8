"""Predefined corpus queries over a directory of tables, with DuckDB equivalents where possible."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.text import quoted
from tallyhouse.llm import recipe
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.cross_entropy import fit_model_pair, score_cross_entropy
from tallyhouse.llm.license_texts import BASE_PHRASES, TEMPLATES
from tallyhouse.llm.licenses import find_licenses
from tallyhouse.llm.minmax import MinMaxHash
from tallyhouse.llm.near_duplicates import group_near_duplicates
from tallyhouse.llm.packing import pack_documents, explode_sequence_pieces
from tallyhouse.llm.quality import assess_quality
from tallyhouse.llm.secrets import BASE_RULES, find_secrets
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tallyhouse.plans.relations import broadcast_if_small
from tallyhouse.plans.workspace import counted

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on two-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return group_near_duplicates(documents, 0.8, MinMaxHash(shingle_words=2))


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingled AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, unnest(list_transform(
            range(1, greatest(len(words), 2)),
            lambda place: array_to_string(words[place:place + 1], ' '))) AS shingle
        FROM worded WHERE len(words) > 0)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingled),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, (SELECT count(*) FROM shingled WHERE shingled.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, min(other) = doc_id AS kept
FROM reached GROUP BY doc_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix uses per document, with its source's target."""
    return recipe.build_standard_mix(read_table(spark, data_dir, "documents")).usage()


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how much closer each document is to those labelled high quality than to the corpus."""
    documents = read_table(spark, data_dir, "documents")
    target_ids_and_count = counted(
        recipe.read_training_labels(spark, data_dir)
        .filter("quality = 1")
        .select("doc_id")
    )
    target = documents.join(
        broadcast_if_small(*target_ids_and_count), "doc_id", "left_semi"
    )
    return score_cross_entropy(documents, fit_model_pair(target, documents))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for the base rules."""
    kinds = [quoted(rule.kind) for rule in BASE_RULES]
    spans_template = "array_join(transform({}, one -> concat_ws(':', one.kind, one.start, one.end)), ',')"
    base_spans = spans_template.format(
        f"filter(secrets, one -> one.kind IN ({', '.join(kinds)}))"
    )
    return find_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, one -> one.kind = {kind}))) AS n_{rule.kind}"
            for rule, kind in zip(BASE_RULES, kinds)
        ),
        f"sha2({base_spans}, 256) AS base_sha256",
        f"{spans_template.format('secrets')} AS spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source's rules."""
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "outliers",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"), recipe.get_tokenizer_path()
    )
    return explode_sequence_pieces(sequences).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, recipe.read_training_labels(spark, data_dir))
    return score_toxicity(documents, model).selectExpr(
        "doc_id",
        f"{recipe.IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "passages",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with the positions of base phrases."""
    base_template_ids = ", ".join(
        str(TEMPLATES.index(phrase)) for phrase in BASE_PHRASES
    )
    matches = find_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "*", f"filter(licenses, one -> one.template IN ({base_template_ids})) AS base"
    )
    labels_template = "array_join(sort_array(array_distinct({}.label)), ',')"
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        f"{labels_template.format('base')} AS base_labels",
        f"{labels_template.format('licenses')} AS labels",
        "coalesce(array_max(licenses.similarity), 0) AS score",
        "licenses",
    )
