"""Per-cell scan that matches each incoming transfer to the first qualifying outgoing transfer."""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

# A row is either an outgoing transfer or a probe: an incoming transfer searching for the first
# later outgoing amount that is at most its own (AT_MOST) or at least 90% of it (AT_LEAST).
OUTGOING, AT_MOST, AT_LEAST = range(3)

RECORD_SCHEMAS = {
    "match": "in_transaction_id long, card_id long, in_amount long,"
    " out_at long, out_transaction_id long, out_amount long",
    "sent_on": "card_id long, period long, band int, slice int, at long, role int, id long,"
    " amount long",
}


def first_matches(
    rows: Iterable[tuple], window: int, extremes: Mapping[tuple, list[tuple]]
) -> Iterator[tuple[str, tuple]]:
    """Yield each probe's first matching outgoing transfer within ``window``.

    ``rows`` are ``(card, period, band, slice, at, role, id, amount)`` tuples, sorted latest first
    within each slice. A transfer can be the first at or below a bound only if no earlier one is as
    small, so the candidates form a monotonic stack. Lower bounds use negated amounts.

    ``extremes`` maps each split cell to its ``(slice, min_amount, max_amount)`` tuples, latest
    first. A probe with no candidate in its own slice is forwarded, as a ``sent_on`` record, to the
    first later slice with a qualifying amount.
    """
    for (*cell, current_slice), slice_rows in groupby(rows, itemgetter(0, 1, 2, 3)):
        stacks = {AT_MOST: [], AT_LEAST: []}
        for slice_id, min_amount, max_amount in extremes.get(tuple(cell), ()):
            if slice_id > current_slice:
                _push_monotonic(stacks, min_amount, max_amount, slice_id, None)
        for *_, timestamp, role, transaction_id, amount in slice_rows:
            if role == OUTGOING:
                _push_monotonic(
                    stacks,
                    amount,
                    amount,
                    current_slice,
                    (timestamp, transaction_id, amount),
                )
                continue
            bound = amount if role == AT_MOST else amount // 10 - amount
            if num_candidates := bisect_right(stacks[role], bound, key=itemgetter(0)):
                _, target_slice, transfer = stacks[role][num_candidates - 1]
                if transfer is None:
                    yield "sent_on", (
                        *cell,
                        target_slice,
                        timestamp,
                        role,
                        transaction_id,
                        amount,
                    )
                elif transfer[0] <= timestamp + window:
                    yield "match", (transaction_id, cell[0], amount, *transfer)


def _push_monotonic(
    stacks: dict[int, list], min_amount: int, max_amount: int, *candidate: object
) -> None:
    for stack, value in (
        (stacks[AT_MOST], min_amount),
        (stacks[AT_LEAST], -max_amount),
    ):
        while stack and stack[-1][0] >= value:
            stack.pop()
        stack.append((value, *candidate))
