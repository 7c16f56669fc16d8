"""Weighted mixing of data sources on a low-discrepancy schedule.

Each source's documents are shuffled once per epoch, concatenated and split into blocks with a fixed
word count. Training reads one block per *slot*. Slots are assigned to sources by mapping van der
Corput points through the sources' cumulative weights, and a source's n-th slot gets its n-th block.
Each source is therefore within a few blocks of its target share over any contiguous range of the
schedule, and matches it exactly over the full schedule.

Planning shuffles only IDs and sizes, and never collects an entire source into one task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.llm.corpus import DOCUMENT_KEY, WORD, deduplicate_by_key, repeated
from tallyhouse.plans.ordered import Timelines, number_rows, running_sum
from tallyhouse.plans.relations import aggregate, broadcast_if_small, skew_join
from tallyhouse.plans.workspace import materialize, measured, store

# Wrapping the source in a struct makes the join key null-safe.
_SOURCE_KEY = "struct(source)"
_MEMBER_KEY = f"struct({DOCUMENT_KEY} AS document, {_SOURCE_KEY} AS origin)"
_CELL_POINTS = 256


@dataclass(frozen=True)
class Mix:
    """A data mixing plan.

    ``pieces`` is the schedule. Each row places ``n_words`` words of document ``doc_id``, starting
    at ``first_word``, at word offset ``block_offset`` of the block in ``slot`` (zero-based).
    """

    members: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, words ``taken``, and source size and ``target``."""
        usage_stats = aggregate(
            self.pieces,
            ["key", "copy"],
            "sum(n_words) AS taken",
            "min(slot) AS first_slot",
        )
        return self.members.join(usage_stats, ["key", "copy"], "left").selectExpr(
            "key.document.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "origin.source",
            "first_slot",
        )

    def whole_documents(self, documents: DataFrame) -> DataFrame:
        """Return the sampled documents with all their columns, one row per occurrence in the mix.

        A document truncated by its source's target is included if at least half of it is sampled.
        """
        samples = aggregate(
            self.pieces, ["key", "copy", "epoch", "size"], "sum(n_words) AS taken"
        )
        sample_counts = aggregate(
            samples.filter("2 * taken >= size"), ["key"], "count(*) AS times"
        )
        selected = deduplicate_by_key(documents, _MEMBER_KEY).join(sample_counts, "key")
        return repeated(selected, "times", "use").select("row.*")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` times the corpus word count, allocated by ``(source, weight)`` rows.

    Each source is capped at ``max_epochs`` times its word count, and any shortfall is redistributed
    to the other sources by weight. Targets are rounded to the nearest word, so a source's last
    block may be partial. The plan is deterministic for the same rows and seed.

    Reads ``doc_id``, ``text`` and ``source``. Null or empty text has size 0 and is never sampled;
    long documents span multiple blocks. A null source is treated as its own source, and sources
    without a positive weight contribute nothing. Duplicate rows are counted separately, and
    duplicate weights are summed. Empty input produces an empty plan.
    """
    if budget < 0 or max_epochs < 0 or block_words < 1:
        raise ValueError(
            "budget and max_epochs must not be negative, nor block_words below 1"
        )
    doc_sizes = documents.selectExpr(
        f"{_MEMBER_KEY} AS key",
        f"bigint(regexp_count(coalesce(text, ''), {WORD})) AS size",
    )
    unique_docs = store(aggregate(doc_sizes, ["key", "size"], "count(*) AS copies"))
    rows = repeated(unique_docs, "copies", "copy").selectExpr(
        "key", "copy", "size", "key.origin"
    )
    sources, totals = measured(
        _with_targets(
            _compute_source_stats(unique_docs, weights), budget, max_epochs
        ).selectExpr("*", f"(quota + {block_words - 1}) div {block_words} AS blocks"),
        "count(*) AS sources",
        "coalesce(sum(blocks), 0) AS blocks",
    )
    members = skew_join(
        rows, broadcast_if_small(sources, totals["sources"]), "origin", "inner"
    )
    slots = build_schedule(sources, totals["sources"], totals["blocks"])
    return Mix(
        members,
        _split_into_blocks(members, block_words, seed).join(slots, ["origin", "block"]),
    )


def assign_cyclic_weights(
    documents: DataFrame, weights: tuple[float, ...]
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = documents.selectExpr("source IS NULL AS unnamed", "source").distinct()
    numbered, _ = number_rows(sources, ["unnamed", "source"], "place")
    weights_sql = ", ".join(f"{weight}D" for weight in weights)
    return numbered.selectExpr(
        "source", f"array({weights_sql})[int((place - 1) % {len(weights)})] AS weight"
    )


def build_schedule(sources: DataFrame, source_count: int, slot_count: int) -> DataFrame:
    """Map each ``slot`` to a source (``origin``) and a ``block`` index within that source.

    The n-th van der Corput point is n with its bits reversed. Each source is assigned a contiguous
    range of ``blocks`` points, and points beyond the last range are skipped.
    """
    bits = max(1, (slot_count - 1).bit_length())
    reversed_bits = " | ".join(
        f"shiftleft(shiftright(id, {bit}) & 1, {bits - 1 - bit})" for bit in range(bits)
    )
    points = sources.sparkSession.range(1 << bits).selectExpr(
        "id", f"{reversed_bits} AS point"
    )
    active_sources = sources.filter("blocks > 0").selectExpr(
        "origin", "blocks", "blocks > 0 AS gives"
    )
    ranges = (
        Timelines.of(active_sources, ["gives"], ["origin"])
        .running(high=running_sum("blocks"))
        .rows
    )
    # Bin the ranges into fixed-size cells to turn the range join into an equi-join.
    binned_ranges = repeated(
        ranges.selectExpr("origin", "high - blocks AS low", "high"),
        f"(high - 1) div {_CELL_POINTS} - low div {_CELL_POINTS} + 1",
        "step",
    ).selectExpr("origin", "low", "high", f"low div {_CELL_POINTS} + step AS cell")
    joined = points.selectExpr("*", f"point div {_CELL_POINTS} AS cell").join(
        broadcast_if_small(binned_ranges, source_count + slot_count // _CELL_POINTS),
        "cell",
    )
    return joined.filter("point >= low AND point < high").selectExpr(
        f"{_count_earlier_points_below_sql(f'{slot_count}L', bits)} AS slot",
        "origin",
        f"{_count_earlier_points_below_sql('high', bits)} - {_count_earlier_points_below_sql('low', bits)} AS block",
    )


def _count_earlier_points_below_sql(bound: str, bits: int) -> str:
    """Build SQL that counts the points before index ``id`` that are less than ``bound``.

    This gives a rank without sorting: each set bit of ``id`` corresponds to a range of earlier
    indexes whose points are evenly spaced.
    """
    terms = []
    for bit in range(bits):
        spacing = 1 << (bits - bit)
        count_sql = (
            f"({bound} - point % {spacing // 2}L + {spacing - 1}L) div {spacing}L"
        )
        terms.append(f"getbit(id, {bit}) * ({count_sql})")
    return f"({' + '.join(terms)})"


def _compute_source_stats(unique_docs: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = aggregate(
        unique_docs,
        ["key.origin AS origin"],
        "sum(size * copies) AS source_size",
        "sum(copies) AS source_rows",
    )
    source_weights = aggregate(
        weights, [f"{_SOURCE_KEY} AS origin"], "double(sum(weight)) AS weight"
    )
    return source_sizes.join(source_weights, "origin", "left").selectExpr(
        "* EXCEPT (weight)", "greatest(weight, 0) AS weight"
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by water-filling, adding ``target`` and integer ``quota`` columns."""
    sources = materialize(
        sources.selectExpr("*", f"{max_epochs}D * source_size AS most")
    )
    words_per_weight = 0.0
    while True:
        is_capped = f"most < {words_per_weight}D * weight"
        remaining_budget = (
            f"{budget}D * sum(source_size) - sum(IF({is_capped}, most, 0))"
        )
        uncapped_weight = f"sum(IF({is_capped}, 0, weight))"
        (estimate,) = sources.selectExpr(
            f"try_divide({remaining_budget}, {uncapped_weight})"
        ).first()
        if estimate is None or estimate <= words_per_weight:
            break
        words_per_weight = estimate
    return sources.selectExpr(
        "*", f"least(most, {words_per_weight}D * weight) AS target"
    ).selectExpr(
        "* EXCEPT (most, weight)", "least(bigint(rint(target)), floor(most)) AS quota"
    )


def _split_into_blocks(members: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle each source's documents and split them at block boundaries, up to its quota.

    A source with n rows is hashed into sqrt(n) buckets, which keeps the running-sum windows small
    both within and across buckets.
    """
    epoch_count_sql = "(quota + source_size - 1) div greatest(source_size, 1)"
    bucketed = (
        repeated(members.filter("size > 0"), epoch_count_sql, "epoch")
        .selectExpr("*", f"xxhash64({seed}L, key, copy, epoch) AS draw")
        .selectExpr("*", "pmod(draw, ceil(sqrt(source_rows))) AS lot")
    )
    bucket_keys = ["origin", "epoch", "lot"]
    bucket_offsets = aggregate(bucketed, bucket_keys, "sum(size) AS words").selectExpr(
        *bucket_keys,
        "sum(words) OVER (PARTITION BY origin, epoch ORDER BY lot) - words AS lot_start",
    )
    window = f"PARTITION BY {', '.join(bucket_keys)} ORDER BY draw, key, copy ROWS UNBOUNDED PRECEDING"
    doc_offsets = bucketed.join(bucket_offsets, bucket_keys).selectExpr(
        "*",
        f"epoch * source_size + lot_start + sum(size) OVER ({window}) - size AS start",
    )
    clipped = doc_offsets.filter("start < quota").selectExpr(
        "*", "least(start + size, quota) AS end"
    )
    pieces = clipped.selectExpr(
        "*",
        f"explode(sequence(start div {block_words}, (end - 1) div {block_words})) AS block",
    ).selectExpr("*", f"greatest(start, block * {block_words}) AS piece_start")
    return pieces.selectExpr(
        "origin",
        "block",
        f"piece_start - block * {block_words} AS block_offset",
        "key.document.doc_id",
        "piece_start - start AS first_word",
        f"least(end, (block + 1) * {block_words}) - piece_start AS n_words",
        "epoch",
        "size",
        "key",
        "copy",
    )
