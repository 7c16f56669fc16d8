"""Resolve long chains of dependent requests, one *stretch* (range of consecutive requests) at a time.

When accounts are processed independently, a rejection propagates one hop per pass. Processing the
linked accounts of a stretch in lockstep lets them see each other's decisions immediately, whichever
rule links them. They start from the state implied by the current offers, and the resulting offers
are only improved estimates that later passes must verify.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from tallyhouse.operators.settlement.account import (
    CARRIED,
    CARRIED_USE,
    LEG_SCHEMA,
    SAVINGS,
    USED,
    Account,
    Card,
    Row,
    Terms,
    clamp_to_int64,
)

RECORDS = {"restated": f"{LEG_SCHEMA}, rank long, stretch long"}


def restate(rows: Iterable[tuple], terms: Terms) -> Iterator[tuple[str, tuple]]:
    """Replay each account and emit the legs of each stretch with the state needed to resume.

    The last column holds the stretch id, if any.
    """
    for _, group in groupby(rows, itemgetter(0, 1, 2)):
        account = Account(terms)
        current_stretch = None
        seen_card_ids = set()
        for *fields, leg_stretch in group:
            leg = Row._make(fields)
            if leg.at is None:
                account.prepare(leg)
                continue
            if leg.kind != USED and leg_stretch != current_stretch:
                current_stretch = leg_stretch
                seen_card_ids = set()
            if current_stretch is not None:
                for rank, row in enumerate(
                    _emit_leg_with_state(account, leg, seen_card_ids)
                ):
                    yield "restated", (*row, rank, current_stretch)
                seen_card_ids.add(leg.card_id)
            account.conclude(leg, account.consider(leg))


def walk_in_step(rows: Iterable[tuple], terms: Terms) -> Iterator[tuple[str, tuple]]:
    """Process each group of accounts in lockstep, one request at a time, and yield changed offers.

    The last two columns identify the stretch and the group within it.
    """
    for _, group in groupby(rows, itemgetter(-2, -1)):
        accounts = defaultdict(lambda: Account(terms))
        for (timestamp, _), legs in groupby(
            (Row._make(row[:-2]) for row in group), itemgetter(3, 4)
        ):
            if timestamp is None:
                for row in legs:
                    accounts[row[:3]].prepare(row)
                continue
            evaluated_legs = [
                (accounts[leg[:3]], leg, accounts[leg[:3]].consider(leg))
                for leg in legs
            ]
            for account, leg, amount in evaluated_legs:
                for offer in account.announce(leg, amount):
                    accounts[offer[:3]].offers[offer[3:5]] = offer[5]
                    yield "offer", offer
            for account, leg, amount in evaluated_legs:
                account.conclude(leg, amount)


def _emit_leg_with_state(
    account: Account, leg: Row, seen_card_ids: set[int | None]
) -> Iterator[Row]:
    """Yield any setup rows the stretch still needs, then the leg with its card's current state."""
    setup_row = leg._replace(at=None, position=None)
    if not seen_card_ids:
        gain = clamp_to_int64(account.gain.balance)
        yield setup_row._replace(
            kind=CARRIED, card_id=None, amount=gain, blocked=account.written
        )
        for card in account.savings:
            yield _with_card_state(
                card,
                setup_row._replace(
                    kind=SAVINGS, card_id=card.id, limit_amount=card.limit
                ),
            )
    if leg.card_id not in seen_card_ids:
        for timestamp in account.recent_uses(leg.card_id):
            yield setup_row._replace(kind=CARRIED_USE, amount=timestamp)
    yield leg if leg.card_id is None else _with_card_state(account.card(leg), leg)


def _with_card_state(card: Card, row: Row) -> Row:
    return row._replace(balance=clamp_to_int64(card.balance), blocked=card.blocked)
