"""Fingerprints for paragraph-level diffs between versions, using only built-in SQL functions.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011): each
paragraph's digest is added to one cell in each of three rows of ``width`` cells. Subtracting two
tables cancels out any number of shared paragraphs. A *pure* cell holds a single digest, which can
be recovered and removed to expose more pure cells. This *peeling* decodes up to about
``2 * width`` differing paragraphs.

A paragraph is a line with surrounding whitespace trimmed. Blank lines, order and duplicates are
ignored, and null text is treated as empty. Tables are built and peeled per row, in ``O(n log n)``
time for ``n`` paragraphs, so duplicate rows get identical results. An existing output column is
overwritten. Only :func:`compare_corpora` shuffles, and it shuffles fingerprints rather than texts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.text import quoted
from tallyhouse.llm.corpus import let
from tallyhouse.plans.relations import aggregate, prefilter_by_keys, union_by_name
from tallyhouse.plans.workspace import counted, store

DEFAULT_WIDTH = 16

_NUM_HASHES = 3
_MAX_PEELING_PASSES = 24
# Each retry quadruples the width. Tables are sparse, so empty cells add no cost.
_MAX_RETRIES = 20
_PARAGRAPH = quoted(r"\S(?:[^\n]*\S)?")
_EMPTY_DIGESTS = "CAST(array() AS array<bigint>)"


def paragraphs_sql(text: str) -> str:
    """Return SQL that splits a text into paragraphs. A paragraph's digest is its ``xxhash64``."""
    return f"regexp_extract_all(coalesce({text}, ''), {_PARAGRAPH}, 0)"


def add_fingerprint(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add a fingerprint column: a string encoding the width and at most ``3 * width`` cells."""
    cell = "concat_ws(':', cell.place, cell.count, hex(cell.digest), hex(cell.proof))"
    fingerprint_expr = let(
        f"concat_ws(';', '{width}', transform({_build_table_sql('digests', f'{width}L')}, cell -> {cell}))",
        digests=_digests_sql(text_col),
    )
    return df.withColumn(output_col, expr(fingerprint_expr))


def compare_fingerprints(
    df: DataFrame, old_col: str, new_col: str, output_col: str = "difference"
) -> DataFrame:
    """Add the diff of two fingerprint columns, without reading the original texts.

    The result is a struct of ``decoded``, ``width``, the sorted ``removed`` and ``added`` digests,
    and ``likeness``: the Jaccard similarity of the paragraph sets, or 1 if both are empty. If the
    versions differ too much or the widths differ, ``decoded`` is false and ``likeness`` is null.
    """
    diff_expr = let(
        _difference_sql(
            _parse_cells_sql("both[0]"),
            _parse_cells_sql("both[1]"),
            "width",
            "both[0][0] = both[1][0]",
        ),
        both=f"array(split({old_col}, ';'), split({new_col}, ';'))",
        width="bigint(both[0][0])",
    )
    return df.withColumn(
        output_col,
        expr(f"IF({old_col} IS NULL OR {new_col} IS NULL, NULL, {diff_expr})"),
    )


def compare_versions(
    df: DataFrame,
    old_col: str,
    new_col: str,
    output_col: str = "difference",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add the diff of two text columns, in the same format as :func:`compare_fingerprints`.

    Starts with fingerprints of the given ``width`` and retries with wider ones until they decode.
    """
    attempt_expr = let(
        _difference_sql(
            _build_table_sql("both[0]", "width"),
            _build_table_sql("both[1]", "width"),
            "width",
        ),
        width=f"shiftleft({width}L, 2 * retry)",
    )
    null_diff = (
        "CAST(NULL AS struct<decoded boolean, width bigint, removed array<bigint>,"
        " added array<bigint>, likeness double>)"
    )
    diff_expr = let(
        f"aggregate(sequence(0, {_MAX_RETRIES}), {null_diff},"
        f" (found, retry) -> IF(found.decoded, found, {attempt_expr}))",
        both=f"array({_digests_sql(old_col)}, {_digests_sql(new_col)})",
    )
    return df.withColumn(output_col, expr(diff_expr))


def compare_corpora(
    old_df: DataFrame, new_df: DataFrame, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Return ``doc_id`` and ``difference`` for each document that changed between two snapshots.

    Versions are compared by fingerprint, whose size does not grow with the text. Documents that
    fail to decode are retried at four times the width until all succeed.

    A document missing from one snapshot is treated as empty there, and two empty snapshots produce
    no rows. For duplicate ids, including null, the row with the highest text hash is used.
    """
    versions_df = union_by_name(
        *(
            documents.selectExpr("struct(doc_id) AS key", "text", f"'{side}' AS side")
            for side, documents in (("old", old_df), ("new", new_df))
        )
    )
    changed_df = _find_changed_fingerprints(versions_df, width)
    decoded_dfs = []
    while True:
        diff_df, num_failures = counted(
            compare_fingerprints(changed_df, "old", "new").select("key", "difference"),
            "NOT difference.decoded",
            keep=store,
        )
        decoded_dfs.append(diff_df.filter("difference.decoded"))
        if not num_failures:
            return union_by_name(*decoded_dfs).select("key.doc_id", "difference")
        failed_keys_df = diff_df.filter("NOT difference.decoded").select("key")
        width = 4 * width
        retry_df = _find_changed_fingerprints(
            prefilter_by_keys(versions_df, failed_keys_df, num_failures), width
        )
        changed_df = retry_df.join(failed_keys_df, "key", "left_semi")


def _find_changed_fingerprints(versions_df: DataFrame, width: int) -> DataFrame:
    """Return the ``old`` and ``new`` fingerprints for each ``key`` where they differ."""
    fingerprints_df = add_fingerprint(versions_df, width=width).selectExpr(
        "key", "side", "struct(xxhash64(text), fingerprint) AS version"
    )
    side_exprs = (
        f"coalesce(max(IF(side = '{side}', version, NULL)).fingerprint, '{width}') AS {side}"
        for side in ("old", "new")
    )
    return aggregate(fingerprints_df, ["key"], *side_exprs).filter("old <> new")


def _digests_sql(text: str) -> str:
    return f"array_distinct(transform({paragraphs_sql(text)}, paragraph -> xxhash64(paragraph)))"


def _cell_sql(index: str, count: str, digest: str, checksum: str) -> str:
    """Return SQL for a cell: its index, count, XOR of digests and checksum.

    The checksum is the XOR of the digests' hashes and is used to detect pure cells.
    """
    return f"struct({index} AS place, {count} AS count, {digest} AS digest, {checksum} AS proof)"


def _cell_updates_sql(digests: str, width: str, count: int) -> str:
    """Return SQL for the cell updates that insert (count 1) or delete (count -1) digests."""
    cells = (
        _cell_sql(
            f"{row} * {width} + pmod(xxhash64(digest, {row}, {width}), {width})",
            str(count),
            "digest",
            "xxhash64(digest)",
        )
        for row in range(_NUM_HASHES)
    )
    return f"flatten(transform({digests}, digest -> array({', '.join(cells)})))"


def _merge_cells_sql(*entries: str) -> str:
    """Return SQL that merges entries by cell index and drops cells that cancel out."""
    merge_expr = _cell_sql(
        "sum.place",
        "sum.count + one.count",
        "sum.digest ^ one.digest",
        "sum.proof ^ one.proof",
    )
    run_tail = "slice(sorted, head + 2, coalesce(get(heads, run + 1), size(sorted)) - head - 1)"
    merged_cell = f"aggregate({run_tail}, sorted[head], (sum, one) -> {merge_expr})"
    is_run_start = (
        "at < size(sorted) AND NOT sorted[at].place <=> get(sorted, at - 1).place"
    )
    is_nonempty = "cell.count <> 0 OR cell.proof <> 0"
    return let(
        f"filter(transform(heads, (head, run) -> {merged_cell}), cell -> {is_nonempty})",
        sorted=f"sort_array(concat({', '.join(entries)}))",
        heads=f"filter(sequence(0, size(sorted)), at -> {is_run_start})",
    )


def _build_table_sql(digests: str, width: str) -> str:
    return _merge_cells_sql(_cell_updates_sql(digests, width, 1))


def _parse_cells_sql(parts: str) -> str:
    digest, checksum = (f"bigint(conv(fields[{index}], 16, -10))" for index in (2, 3))
    cell_struct = _cell_sql("bigint(fields[0])", "int(fields[1])", digest, checksum)
    cell = let(cell_struct, fields="split(part, ':')")
    return f"transform(slice({parts}, 2, size({parts})), part -> {cell})"


def _difference_sql(
    old_table: str, new_table: str, width: str, is_comparable: str = "true"
) -> str:
    negated_cell = _cell_sql("cell.place", "-cell.count", "cell.digest", "cell.proof")
    diff_cells = _merge_cells_sql(
        "tables[0]", f"transform(tables[1], cell -> {negated_cell})"
    )
    is_decoded = f"size(peeled.cells) = 0 AND {is_comparable}"
    similarity = let(
        "coalesce(try_divide(before - size(peeled.removed), before + size(peeled.added)), 1D)",
        before=f"aggregate(tables[0], 0L, (sum, cell) -> sum + cell.count) div {_NUM_HASHES}",
    )
    return let(
        f"struct({is_decoded} AS decoded, {width} AS width, sort_array(peeled.removed) AS removed,"
        f" sort_array(peeled.added) AS added, IF({is_decoded}, {similarity}, NULL) AS likeness)",
        tables=f"array({old_table}, {new_table})",
        peeled=_peel_cells_sql(diff_cells, width),
    )


def _peel_cells_sql(cells: str, width: str) -> str:
    """Return SQL that peels all pure cells in each pass, until none remain or passes run out."""

    def pure_digests_sql(count: int) -> str:
        is_pure = f"cell.count = {count} AND cell.proof = xxhash64(cell.digest)"
        return f"array_distinct(filter(state.cells, cell -> {is_pure}).digest)"

    remaining = _merge_cells_sql(
        "state.cells",
        _cell_updates_sql("lone[0]", width, -1),
        _cell_updates_sql("lone[1]", width, 1),
    )
    next_state = let(
        f"struct({remaining} AS cells, concat(state.removed, lone[0]) AS removed,"
        " concat(state.added, lone[1]) AS added, size(flatten(lone)) = 0 AS stuck)",
        lone=f"array({pure_digests_sql(1)}, {pure_digests_sql(-1)})",
    )
    initial_state = (
        f"struct({cells} AS cells, {_EMPTY_DIGESTS} AS removed, {_EMPTY_DIGESTS} AS added,"
        " false AS stuck)"
    )
    return (
        f"aggregate(sequence(1, {_MAX_PEELING_PASSES}), {initial_state},"
        f" (state, pass) -> IF(state.stuck OR size(state.cells) = 0, state, {next_state}))"
    )
