"""Near-duplicate detection using locality-sensitive hashing (LSH) of min-max signatures.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Nodes that match on a band share a bucket. Each node's full shingle set is compared only with
   that of the bucket's *pivot*, so a million near-duplicates need about a million comparisons.
3. If a bucket's non-pivot members still span several components, edges between them may have been
   missed. An exact prefix filter finds those edges, again without an all-pairs comparison.

Buckets are never capped or collected into one task. Candidate texts are filtered during the scan if
their keys are small enough to broadcast; otherwise the texts are shuffled once.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.llm.corpus import DOCUMENT_KEY, deduplicate_by_key, select_texts
from tallyhouse.llm.minmax import MinMaxHash
from tallyhouse.plans.components import connected_components, relabel
from tallyhouse.plans.relations import (
    aggregate,
    broadcast_if_small,
    skew_join,
    top_n_per_group,
)
from tallyhouse.plans.workspace import counted, materialize, scratch_scope, store


def group_near_duplicates(
    documents: DataFrame, similarity: float = 0.8, hashing: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least
    ``similarity``. Each connected component is labeled with its smallest ID, which is the one kept.

    Text is split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle produces a
    single shingle, and text that is null or has no words matches nothing. Rows with the same ID are
    each grouped by their own text. A null ID labels a component only if it has no non-null ID.
    """
    return _assign_groups(documents, similarity, hashing).selectExpr(
        "key.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "key.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: float = 0.8, hashing: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Keep exactly one full row per :func:`group_near_duplicates` group, even if rows repeat."""
    representatives = _assign_groups(documents, similarity, hashing).filter(
        "key = leader"
    )
    keys_to_keep = representatives.select("key").distinct()
    return (
        deduplicate_by_key(documents, DOCUMENT_KEY)
        .join(keys_to_keep, "key", "left_semi")
        .select("row.*")
    )


def _assign_groups(
    documents: DataFrame, similarity: float, hashing: MinMaxHash
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and group representative's key (``leader``)."""
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    texts = select_texts(documents, f"{DOCUMENT_KEY} AS key").drop("doc_id")
    with scratch_scope(documents.sparkSession):
        signatures = store(hashing.sign(texts))
        unique_signatures = aggregate(
            signatures.filter("n_shingles > 0"),
            ["digest"],
            "min(key) AS key",
            "any_value(buckets) AS buckets",
        )
        nodes = store(
            unique_signatures.selectExpr("*", "monotonically_increasing_id() AS node")
        )
        representatives = nodes.join(
            _find_representatives(nodes, texts, threshold, hashing), "node", "left"
        ).selectExpr("digest", "coalesce(leader, key) AS leader")
        return materialize(
            skew_join(signatures, representatives, "digest").selectExpr(
                "key", "n_shingles", "coalesce(leader, key) AS leader"
            )
        )


def _find_representatives(
    nodes: DataFrame, texts: DataFrame, threshold: Fraction, hashing: MinMaxHash
) -> DataFrame:
    """Map each ``node`` that shares a bucket to the smallest key in its component (``leader``)."""
    node_buckets = nodes.selectExpr("node", "explode(buckets) AS bucket")
    bucket_sizes = aggregate(node_buckets, ["bucket"], "count(*) AS crowd")
    shared_buckets, bucket_count = counted(bucket_sizes.filter("crowd > 1"))
    bucket_hint = partial(broadcast_if_small, row_count=bucket_count)
    members = store(
        skew_join(node_buckets, bucket_hint(shared_buckets), "bucket", "inner")
    )
    collision_counts = aggregate(members, ["node"], "sum(crowd) AS company")
    candidate_nodes, node_count = counted(
        nodes.select("node", "key").join(collision_counts, "node")
    )
    node_hint = partial(broadcast_if_small, row_count=node_count)
    candidate_texts = texts.join(node_hint(candidate_nodes), "key").select(
        "node", "text"
    )
    sets = store(hashing.shingle(top_n_per_group(candidate_texts, 1, "node", "node")))

    # Use the member with the most bucket collisions as the pivot: it is the most likely original,
    # and so the most likely to match all the others.
    scored_members = members.join(node_hint(candidate_nodes), "node")
    pivots = aggregate(
        scored_members, ["bucket"], "max(struct(company, node)).node AS pivot"
    )
    pivot_pairs = skew_join(members, bucket_hint(pivots), "bucket", "inner").filter(
        "node <> pivot"
    )
    edges = _confirmed(
        pivot_pairs.selectExpr("node AS a", "pivot AS b"), sets, threshold
    )
    components = _merge_components(
        candidate_nodes.selectExpr("node", "key", "node AS component"), edges, node_hint
    )

    labeled = pivot_pairs.filter("crowd > 2").join(node_hint(components), "node")
    bucket_stats = aggregate(
        labeled, ["bucket"], "min(component) <> max(component) AS mixed"
    )
    unresolved = skew_join(
        labeled, bucket_hint(bucket_stats.filter("mixed")), "bucket", "left_semi"
    )
    unresolved_nodes, unresolved_count = counted(
        unresolved.select("node", "component").distinct()
    )
    if unresolved_count:
        candidate_pairs = _find_prefix_candidates(
            sets.join(node_hint(unresolved_nodes), "node"), threshold
        )
        components = _merge_components(
            components, _confirmed(candidate_pairs, sets, threshold), node_hint
        )
    representatives = aggregate(components, ["component"], "min(key) AS leader")
    return node_hint(
        skew_join(components, node_hint(representatives), "component").select(
            "node", "leader"
        )
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep pairs whose exact Jaccard similarity meets the threshold. ``b`` may be highly skewed."""
    pairs = pairs.distinct()
    for side in "ab":
        shingles = sets.selectExpr(f"node AS {side}", f"shingles AS of_{side}")
        pairs = skew_join(pairs, shingles, side, "inner")
    overlap_sql = "size(array_intersect(of_a, of_b))"
    return pairs.filter(
        _meets_jaccard_threshold_sql(overlap_sql, "size(of_a) + size(of_b)", threshold)
    ).select("a", "b")


def _merge_components(
    components: DataFrame, edges: DataFrame, node_hint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge the components connected by ``edges`` and return the updated node assignments."""
    edges, edge_count = counted(edges)
    if not edge_count:
        return components
    component_edges = relabel(
        relabel(edges, node_hint(components), "a"), node_hint(components), "b"
    )
    return store(
        relabel(
            components,
            node_hint(connected_components(component_edges, "a", "b")),
            "component",
        )
    )


def _find_prefix_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Use prefix filtering to find a superset of the similar pairs that span two components.

    Shingles are ordered rarest first, excluding those found in only one component. The overlap of
    two sets is bounded by the number of shingles each has ``left`` from their first common shingle
    onward, so similar sets must share one of their rarest shingles (Xiao et al., WWW 2008). Common
    boilerplate sorts last and generates no candidates.
    """
    postings = sets.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shingle_stats = aggregate(
        postings,
        ["shingle"],
        "count(*) AS holders",
        "min(component) <> max(component) AS mixed",
    )
    ranked = skew_join(
        postings, shingle_stats.filter("mixed"), "shingle", "inner"
    ).selectExpr(
        "* EXCEPT (holders, mixed)",
        "row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle DESC) AS left",
    )
    prefixes = store(
        ranked.filter(_meets_jaccard_threshold_sql("left", "size + left", threshold))
    )
    prefix_index = prefixes.filter(
        _meets_jaccard_threshold_sql("left", "2 * size", threshold)
    ).selectExpr(
        "struct(shingle, component) AS place",
        "node AS b",
        "size AS b_size",
        "left AS b_left",
    )
    # Join through (shingle, component) keys first to avoid generating pairs within a component.
    index_keys = prefix_index.selectExpr("place", "place.shingle").distinct()
    probes = skew_join(prefixes, index_keys, "shingle", "inner").filter(
        "component <> place.component"
    )
    is_candidate = _meets_jaccard_threshold_sql(
        "least(left, b_left)", "size + b_size", threshold
    )
    pairs = skew_join(probes, prefix_index, "place", "inner").filter(
        f"b_size <= size AND {is_candidate}"
    )
    return pairs.selectExpr("node AS a", "b")


def _meets_jaccard_threshold_sql(
    overlap: str, size_sum: str, threshold: Fraction
) -> str:
    """Build SQL for ``overlap / (size_sum - overlap) >= threshold`` using integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"{numerator + denominator}L * {overlap} >= {numerator}L * ({size_sum})"
