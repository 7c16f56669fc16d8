"""Score documents by cross-entropy difference (Moore and Lewis, ACL 2010).

One bigram model is fitted on a target corpus and another on a background corpus. They share a
vocabulary and smoothing method, and the larger corpus's counts are scaled down to the size of the
smaller to avoid corpus size bias. A document's score is its per-token loss under the target model
minus its per-token loss under the background model.

Exact word and bigram counts are stored in distributed tables. Frequent entries use map-side
lookups and only the rest are joined, so the joins have no hot keys.
"""

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.vocabulary import (
    COUNTING_CHUNK_BYTES,
    MAX_FREQUENT_WORDS,
    TokenBatch,
    Vocabulary,
    find_sorted_bulk,
)
from tallyhouse.plans.relations import aggregate, skew_join, union_by_name
from tallyhouse.plans.workspace import materialize, measured, scratch_scope, store

# A bigram is frequent if its relative frequency is at least 1/N, so at most N bigrams qualify.
MAX_FREQUENT_BIGRAMS = 4_000_000

_MODELS = ("target", "background")
# Losses are stored as integer millionths of a bit, so totals do not depend on summation order.
_UNITS_PER_BIT = 1_000_000


@dataclass(frozen=True)
class ModelPair:
    """Two bigram models with interpolated absolute discounting, stored as one column per model.

    Each token in a text is predicted once and used as context once, so ``vocabulary`` stores its
    unigram loss plus its backoff loss. A text's loss is the sum of these values minus the gains
    stored in ``bigrams`` for its token pairs.
    """

    vocabulary: Vocabulary
    bigrams: DataFrame
    tokens_counted: int


def fit_model_pair(
    target: DataFrame,
    background: DataFrame,
    min_uses: int = 2,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> ModelPair:
    """Fit both models on the full ``text`` of every row, including duplicates.

    The vocabulary contains every word occurring at least ``min_uses`` times in the target, with no
    size limit. All other words map to one unknown token, which gives unseen words a probability.
    Words are split on ASCII whitespace, with A-Z lowercased. An empty corpus produces a uniform
    model. ``max_frequent_words`` affects only performance.
    """
    spark = target.sparkSession
    with scratch_scope(spark):
        vocabulary = Vocabulary.of(target, min_uses)
        if vocabulary.size > isqrt(2**63):
            raise OverflowError(
                f"the bigrams of {vocabulary.size} tokens do not fit 64 bits"
            )
        partial_counts_df = union_by_name(
            *(
                _count_bigrams(df, vocabulary, max_frequent_words).toDF("bigram", model)
                for model, df in zip(_MODELS, (target, background))
            )
        )
        sum_exprs = [f"coalesce(sum({model}), 0) AS {model}" for model in _MODELS]
        # Chunks within a task share few bigrams, so map-side aggregation would save little.
        summed_df = aggregate(
            partial_counts_df.repartition("bigram"), ["bigram"], *sum_exprs
        )
        counts_df, corpus_sizes = measured(summed_df, *sum_exprs, keep=store)
        # Discounting by the size ratio is equivalent to scaling down and then discounting by one.
        min_size = min(corpus_sizes.values()) or max(corpus_sizes.values()) or 1
        discounts = {model: max(corpus_sizes[model] / min_size, 1) for model in _MODELS}
        unigrams_df = store(
            _compute_unigram_stats(counts_df, vocabulary, corpus_sizes, discounts)
        )
        return ModelPair(
            Vocabulary(
                materialize(_compute_token_losses(unigrams_df)), vocabulary.size
            ),
            materialize(
                _compute_bigram_gains(
                    counts_df, unigrams_df, vocabulary.size, discounts
                )
            ),
            sum(corpus_sizes.values()),
        )


def score_cross_entropy(
    documents: DataFrame,
    models: ModelPair,
    max_frequent: int = MAX_FREQUENT_BIGRAMS,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Compute ``target_loss``, ``background_loss`` and their difference for each ``doc_id``.

    Losses are in bits per token, and a lower ``score`` means more similar to the target.
    ``n_backoffs`` counts the tokens, out of ``n_tokens``, where both models back off to unigrams.
    End-of-text counts as a token, so a null or empty text has one. Rows with the same id, including
    null, are scored as one document. ``max_frequent`` and ``max_frequent_words`` affect only
    performance.
    """
    vocab_size = models.vocabulary.size
    is_frequent = f"uses >= {-(-models.tokens_counted // max_frequent)}"
    frequent = (
        models.bigrams.filter(is_frequent).drop("uses").toArrow().sort_by("bigram")
    )
    broadcast_gains = documents.sparkSession.sparkContext.broadcast(
        (
            frequent["bigram"].to_numpy(),
            {m: np.append(frequent[m].to_numpy(), 0) for m in _MODELS},
        )
    )

    def compute_partial_scores(tokens: TokenBatch) -> pa.RecordBatch:
        frequent_bigrams, gains = broadcast_gains.value
        bigrams = _encode_bigrams(tokens, vocab_size)
        offsets = tokens.offsets
        indices = find_sorted_bulk(frequent_bigrams, bigrams)
        losses = (
            tokens.figures[model][1:] - gains[model][indices] for model in _MODELS
        )
        rare_indices = np.flatnonzero(indices == len(frequent_bigrams))
        return pa.record_batch(
            [
                tokens.doc_ids,
                np.diff(offsets),
                *(np.add.reduceat(loss, offsets[:-1]) for loss in losses),
                pa.ListArray.from_arrays(
                    rare_indices.searchsorted(offsets), bigrams[rare_indices]
                ),
            ],
            ["doc_id", "n_tokens", *_MODELS, "rare"],
        )

    partial_scores_df = store(
        models.vocabulary.map_tokens(
            documents,
            compute_partial_scores,
            "doc_id long, n_tokens long, target long, background long, rare array<long>",
            max_frequent_words,
        )
    )
    rare_gains_df = (
        partial_scores_df.selectExpr("doc_id", "explode(rare) AS bigram")
        .join(
            models.bigrams.filter(f"NOT {is_frequent}").hint("shuffle_hash"),
            "bigram",
            "left",
        )
        .selectExpr("doc_id", *(f"-{model} AS {model}" for model in _MODELS))
    )
    return aggregate(
        union_by_name(partial_scores_df.drop("rare"), rare_gains_df),
        ["doc_id"],
        "sum(n_tokens) AS n_tokens",
        "count_if(target IS NULL) AS n_backoffs",
        *(
            f"sum({model}) / sum(n_tokens) / {_UNITS_PER_BIT} AS {model}_loss"
            for model in _MODELS
        ),
    ).selectExpr("*", "target_loss - background_loss AS score")


def _encode_bigrams(tokens: TokenBatch, vocab_size: int) -> np.ndarray:
    """Encode each bigram as ``context * vocab_size + token``, including end-of-text tokens."""
    token_ids = tokens.figures["token"]
    return token_ids[:-1] * vocab_size + token_ids[1:]


def _count_bigrams(
    documents: DataFrame, vocabulary: Vocabulary, max_frequent: int
) -> DataFrame:
    vocab_size = vocabulary.size

    def count_bigrams(tokens: TokenBatch) -> pa.RecordBatch:
        bigrams, counts = np.unique(
            _encode_bigrams(tokens, vocab_size), return_counts=True
        )
        return pa.record_batch({"bigram": bigrams, "uses": counts})

    return vocabulary.map_tokens(
        documents,
        count_bigrams,
        "bigram long, uses long",
        max_frequent,
        COUNTING_CHUNK_BYTES,
    )


def _compute_unigram_stats(
    counts_df: DataFrame,
    vocabulary: Vocabulary,
    corpus_sizes: dict[str, int],
    discounts: dict[str, float],
) -> DataFrame:
    """Compute each token's count, unigram probability and reserved backoff mass for each model."""
    sum_exprs, probability_exprs = [], []
    for model, discount in discounts.items():
        above_discount = f"{model} > {discount}D"
        reserved_mass = f"count_if({above_discount}) * {discount}D + sum(IF({above_discount}, 0, {model}))"
        sum_exprs += [
            f"sum({model}) AS {model}_seen",
            f"{reserved_mass} AS {model}_reserved",
        ]
        denominator = corpus_sizes[model] + vocabulary.size * discount
        probability_exprs.append(
            f"(coalesce({model}_seen, 0) + {discount}D) / {denominator}D AS {model}_alone"
        )
    contexts_df = aggregate(
        counts_df, [f"bigram div {vocabulary.size} AS token"], *sum_exprs
    )
    return vocabulary.table.join(contexts_df, "token", "left").selectExpr(
        "*", *probability_exprs
    )


def _compute_token_losses(unigrams_df: DataFrame) -> DataFrame:
    loss_exprs = []
    for model in _MODELS:
        backoff = f"IF({model}_seen > 0, {model}_reserved / {model}_seen, 1)"
        loss_exprs.append(
            f"{_loss_sql(f'{model}_alone')} + {_loss_sql(backoff)} AS {model}"
        )
    return unigrams_df.selectExpr("word", "token", *loss_exprs)


def _compute_bigram_gains(
    counts_df: DataFrame,
    unigrams_df: DataFrame,
    vocab_size: int,
    discounts: dict[str, float],
) -> DataFrame:
    """Compute each model's gain over backoff for bigrams whose count exceeds either discount."""
    above_discount = " OR ".join(
        f"{model} > {discount}D" for model, discount in discounts.items()
    )
    bigrams_df = counts_df.filter(above_discount).selectExpr(
        "*", f"bigram div {vocab_size} AS context", f"bigram % {vocab_size} AS token"
    )
    contexts_df = unigrams_df.selectExpr(
        "token AS context", *(f"{model}_reserved" for model in _MODELS)
    )
    tokens_df = unigrams_df.select("token", *(f"{model}_alone" for model in _MODELS))
    gain_exprs = []
    for model, discount in discounts.items():
        ratio = f"1 + ({model} - {discount}D) / ({model}_reserved * {model}_alone)"
        gain_exprs.append(
            f"IF({model} > {discount}D, -{_loss_sql(ratio)}, 0) AS {model}"
        )
    return skew_join(
        skew_join(bigrams_df, contexts_df, "context"), tokens_df, "token"
    ).selectExpr("bigram", f"{' + '.join(_MODELS)} AS uses", *gain_exprs)


def _loss_sql(probability: str) -> str:
    return f"bigint(rint(-log2({probability}) * {_UNITS_PER_BIT}))"
