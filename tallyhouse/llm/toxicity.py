"""Detect toxic passages as the maximal-scoring segments of a text's per-word log-odds.

Averaging over the text would hide one abusive paragraph in a long document, while summing would
flag every long document. Instead, each segment is compared with the null distribution for clean
texts of that length, and the segments' surprisal is mapped to a probability. Scoring requires no
shuffle.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, exp, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.llm.corpus import broadcast_model, select_texts
from tallyhouse.llm.lexicon import (
    AS_COUNTED,
    Lexicon,
    LexiconPriors,
    fit_lexicon,
    normalize_texts,
)
from tallyhouse.llm.segments import ExtremeValueLaw, find_maximal_segments
from tallyhouse.llm.words import EncodedWords, iter_chunk_bounds
from tallyhouse.plans.relations import aggregate, broadcast_if_small, top_n_per_group
from tallyhouse.plans.workspace import measured, scratch_scope, store

_SCAN_SCHEMA = (
    "struct<n_words long, segments array<struct<start long, end long, score double>>>"
)

# Words weighted below a segment's maximum divided by this factor add to its score but do not
# extend its span.
_FAINTNESS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, the null distribution of segment scores, and a logistic calibration.

    A zero-weight word incurs a penalty of ``drift``, which eventually ends a passage. A segment is
    reported as a passage if its p-value relative to clean texts is at most ``significance``.
    """

    lexicon: Lexicon
    drift: float
    significance: float
    chance: ExtremeValueLaw = ExtremeValueLaw(1.0, 0.0)
    slope: float = 0.0
    intercept: float = -math.inf


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    priors: LexiconPriors = LexiconPriors(),
    drift: float = 0.01,
    significance: float = 0.01,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` of the ``(doc_id, toxic)`` labels, sampled by hash.

    Calibration uses leave-one-out counts. Texts are deduplicated, null labels are ignored, and
    conflicting labels resolve to toxic. Unless both classes are present, the model scores every
    text 0.
    """
    doc_labels = aggregate(
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL"),
        ["doc_id"],
        "max(int(int(toxic) <> 0)) AS label",
    )
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = select_texts(documents).join(
        broadcast_if_small(sample, max_examples), "doc_id"
    )
    deduplicated = top_n_per_group(labelled, 1, "xxhash64(text)", "label DESC").select(
        "text", "label"
    )
    with scratch_scope(documents.sparkSession):
        examples, counts = measured(
            deduplicated,
            "count_if(label = 1) AS toxic",
            "count(*) AS total",
            keep=store,
        )
        lexicon = fit_lexicon(
            examples, (counts["toxic"] + 1) / (counts["total"] + 2), priors
        )
        model = ToxicityModel(lexicon, drift, significance)
        return (
            _calibrate(model, examples)
            if 0 < counts["toxic"] < counts["total"]
            else model
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and all significant ``passages``.

    A passage has ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``score``
    and ``surprise``. A row's score depends only on its full text, so identical texts get the same
    score. A null or empty text scores the same as any other text with no weighted words.
    """
    return _with_score(select_texts(documents), model).select(
        "doc_id", "score", "passages"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, with all their columns."""
    scored = _with_score(select_texts(documents, "struct(*) AS row"), model)
    return scored.where(f"score < {threshold}D").select("row.*")


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    scanned = store(_scan_texts(examples, model, col("label")).drop("text"))
    clean_stats = scanned.where("label = 0").selectExpr(
        "coalesce(array_max(scan.segments.score), 0)", "scan.n_words"
    )
    model = replace(
        model, chance=ExtremeValueLaw.fit(*_collect_sorted_columns(clean_stats))
    )
    slope, intercept = _fit_logistic_regression(
        *_collect_sorted_columns(
            _with_evidence(scanned, model).select("evidence", "label")
        )
    )
    return replace(model, slope=slope, intercept=intercept)


def _with_score(df: DataFrame, model: ToxicityModel) -> DataFrame:
    features = _with_evidence(_scan_texts(df, model, lit(AS_COUNTED)), model)
    log_odds = col("evidence") * model.slope + model.intercept
    return features.withColumn("score", 1 / (1 + exp(-log_odds)))


def _with_evidence(scanned: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``passages`` and ``evidence``, the log1p of their total surprisal.

    Falls back to the best segment's surprisal when there are no passages.
    """
    surprisal = model.chance.surprise("one.score", "scan.n_words")
    fields = ", ".join(f"one.{name} AS {name}" for name in ("start", "end", "score"))
    segment_struct = f"struct({fields}, {surprisal} AS surprise)"
    is_significant = f"one.surprise >= {-math.log(model.significance)}D"
    total_surprisal = "aggregate(passages.surprise, 0D, (sum, more) -> sum + more)"
    return (
        scanned.selectExpr(
            "*", f"transform(scan.segments, one -> {segment_struct}) AS rated"
        )
        .selectExpr("*", f"filter(rated, one -> {is_significant}) AS passages")
        .selectExpr(
            "*",
            f"log1p(greatest({total_surprisal}, array_max(rated.surprise))) AS evidence",
        )
    )


def _scan_texts(df: DataFrame, model: ToxicityModel, weight_row: Column) -> DataFrame:
    """Add ``scan`` (word count and maximal segments), using the given row of the weight table."""
    lexicon = broadcast_model(df.sparkSession, model.lexicon)
    drift = model.drift
    arrow_type = to_arrow_type(DataType.fromDDL(_SCAN_SCHEMA))

    @arrow_udf(_SCAN_SCHEMA)
    def scan_segments(column: pa.Array, weight_rows: pa.Array) -> pa.Array:
        results = []
        for start, end in iter_chunk_bounds(column):
            normalized = normalize_texts(column[start:end])
            words = EncodedWords.of(normalized)
            word_weight_rows = weight_rows[start:end].to_numpy()[words.rows]
            weights = lexicon.value.weights(words.distinct)[
                word_weight_rows, words.codes
            ]
            # Ignore consecutive repeats of a word, since they add no new evidence.
            weights[1:][(np.diff(words.codes) == 0) & (np.diff(words.rows) == 0)] = 0
            for text, (word_start, word_end) in zip(
                normalized, pairwise(words.offsets.tolist())
            ):
                results.append(
                    (
                        word_end - word_start,
                        _find_segment_spans(text, weights[word_start:word_end], drift),
                    )
                )
        return pa.array(results, arrow_type)

    return df.withColumn("scan", scan_segments("text", weight_row))


def _find_segment_spans(
    text: pa.Scalar, weights: np.ndarray, drift: float
) -> list[tuple[int, int, float]]:
    positions = np.flatnonzero(weights)
    if not len(positions):
        return []
    in_word = np.frombuffer(f" {text.as_py()} ".encode("utf-32-le"), "<u4") != ord(" ")
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    spans = []
    for segment in find_maximal_segments(
        zip(positions.tolist(), weights[positions].tolist()), drift
    ):
        segment_weights = weights[segment.first : segment.last + 1]
        strong_positions = segment.first + np.flatnonzero(
            segment_weights >= segment_weights.max() / _FAINTNESS
        )
        spans.append(
            (
                starts[strong_positions[0]],
                ends[strong_positions[-1]],
                segment.after - segment.before,
            )
        )
    return spans


def _collect_sorted_columns(example_stats: DataFrame) -> list[np.ndarray]:
    """Collect a few values per training example, sorted so the fit is partition-independent."""
    table = example_stats.toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [column.to_numpy() for column in sorted_table.columns]


def _fit_logistic_regression(evidence: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit the slope and intercept by Newton's method.

    A small ridge penalty keeps them finite when the classes are perfectly separable.
    """
    features = np.column_stack([evidence, np.ones(len(evidence))])
    ridge, coefs = 0.01 * np.eye(2), np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge
        coefs += np.linalg.solve(hessian, features.T @ (labels - probs) - ridge @ coefs)
    return coefs.tolist()
