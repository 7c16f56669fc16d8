"""Word-label association weights, computed as log-odds under hierarchical Dirichlet priors.

Each stem's positive rate is shrunk towards the global rate, and each word's towards its stem's.
Rare words therefore get little weight, and unseen forms of a predictive stem inherit its weight.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tallyhouse.llm.words import EncodedWords, iter_chunks, find_sorted, hash_strings
from tallyhouse.plans.relations import aggregate, skew_join
from tallyhouse.plans.workspace import store

# Row indices of a weight table. Training texts are scored with leave-one-out counts.
WITHOUT_ONE_NEGATIVE, WITHOUT_ONE_POSITIVE, AS_COUNTED = range(3)


@dataclass(frozen=True)
class LexiconPriors:
    """Lexicon hyperparameters. Prior strengths are document pseudo-counts.

    Only log-odds above ``margin`` contribute, which stops words that merely correlate with a topic
    or language from accumulating weight in long texts. A stem is a word's first ``stem_letters``
    characters. The model keeps the top ``max_terms`` terms by weight.
    """

    stem_strength: float = 4.0
    word_strength: float = 10.0
    margin: float = 1.25
    stem_letters: int = 4
    max_terms: int = 500_000


@dataclass(frozen=True)
class Lexicon:
    """Sorted stem and word hashes, each with a column of weights. Other terms have zero weight."""

    stem_letters: int
    stems: np.ndarray
    stem_weights: np.ndarray
    words: np.ndarray
    word_weights: np.ndarray

    def weights(self, words: pa.Array) -> np.ndarray:
        """Return the weight table for ``words``, falling back to stem weights for unknown words."""
        word_indices = find_sorted(self.words, hash_strings(words))
        stem_indices = find_sorted(self.stems, _hash_stems(words, self.stem_letters))
        is_known = word_indices < len(self.words)
        return np.where(
            is_known,
            self.word_weights[:, word_indices],
            self.stem_weights[:, stem_indices],
        )


def fit_lexicon(
    examples: DataFrame, positive_rate: float, priors: LexiconPriors
) -> Lexicon:
    """Fit a lexicon from stem and word document frequencies for each ``label`` (0 or 1)."""
    counts_df = store(_count_document_frequencies(examples, priors.stem_letters))
    stems_df = counts_df.filter("word IS NULL").selectExpr(
        "stem", "positives AS stem_positives", "texts AS stem_texts"
    )
    threshold = math.log(positive_rate / (1 - positive_rate)) + priors.margin
    word_exprs, stem_exprs = [], []
    for held_out_positives, held_out_texts in ((0, 1), (1, 1), (0, 0)):
        stem_rate = _smoothed_rate_sql(
            "stem_",
            held_out_positives,
            held_out_texts,
            f"{positive_rate}D",
            priors.stem_strength,
        )
        word_rate = _smoothed_rate_sql(
            "", held_out_positives, held_out_texts, stem_rate, priors.word_strength
        )
        for weights, rate in ((word_exprs, word_rate), (stem_exprs, stem_rate)):
            weights.append(f"greatest(ln({rate} / (1 - {rate})) - {threshold}D, 0)")
    weights_df = skew_join(counts_df, stems_df, "stem").selectExpr(
        "word IS NULL AS is_stem",
        "coalesce(word, stem) AS term",
        f"IF(word IS NULL, array({', '.join(stem_exprs)}), array({', '.join(word_exprs)})) AS weights",
        f"greatest({stem_exprs[0]}, IF(word IS NULL, 0, {word_exprs[0]})) AS reach",
    )
    ranked_df = weights_df.filter("reach > 0").orderBy(desc("reach"), "term", "is_stem")
    terms = ranked_df.limit(priors.max_terms).toArrow().sort_by("term")
    arrays = []
    for is_stem in (True, False):
        subset = terms.filter(pc.equal(terms["is_stem"], is_stem))
        weights = pc.list_flatten(subset["weights"]).to_numpy().reshape(-1, 3).T
        arrays += [subset["term"].to_numpy(), np.pad(weights, ((0, 0), (0, 1)))]
    return Lexicon(priors.stem_letters, *arrays)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-alphanumerics with spaces, preserving code point offsets."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]", " ")


def _hash_stems(words: pa.Array, stem_letters: int) -> np.ndarray:
    stems = pc.utf8_slice_codeunits(words, 0, stem_letters).dictionary_encode()
    return hash_strings(stems.dictionary)[stems.indices.to_numpy()]


def _smoothed_rate_sql(
    prefix: str,
    held_out_positives: int,
    held_out_texts: int,
    prior: str,
    strength: float,
) -> str:
    """Return SQL for the posterior positive rate, excluding the held-out counts."""
    num_texts = f"({prefix}texts - {held_out_texts})"
    num_positives = (
        f"least(greatest({prefix}positives - {held_out_positives}, 0), {num_texts})"
    )
    return f"(({num_positives} + {strength}D * {prior}) / ({num_texts} + {strength}D))"


def _count_document_frequencies(examples: DataFrame, stem_letters: int) -> DataFrame:
    """Count ``positives`` and ``texts`` per ``stem`` and ``word`` (null for stem-level counts)."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = EncodedWords.of(normalize_texts(chunk["text"]))
            labels = chunk["label"].to_numpy()
            word_stems = _hash_stems(words.distinct, stem_letters)
            stems, stem_codes = np.unique(word_stems, return_inverse=True)
            for stem, word, codes in (
                (word_stems, hash_strings(words.distinct), words.codes),
                (stems, pa.nulls(len(stems), pa.int64()), stem_codes[words.codes]),
            ):
                term_doc_keys = np.sort(
                    codes.astype(np.int64) * len(labels) + words.rows
                )
                terms, rows = np.divmod(
                    term_doc_keys[np.diff(term_doc_keys, prepend=-1) > 0], len(labels)
                )
                positives = np.bincount(terms[labels[rows] == 1], minlength=len(stem))
                yield pa.record_batch(
                    dict(
                        stem=stem,
                        word=word,
                        positives=positives,
                        texts=np.bincount(terms),
                    )
                )

    return aggregate(
        examples.mapInArrow(
            count_terms, "stem long, word long, positives long, texts long"
        ),
        ["stem", "word"],
        "sum(positives) AS positives",
        "sum(texts) AS texts",
    )
