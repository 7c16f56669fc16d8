"""Stateful scan of one account's legs, the only settlement step window functions cannot express.

With a balance of 100, debits of 80, 50 and 20 are accepted, rejected and accepted, which a running
sum cannot compute. Spark partitions and sorts the legs, and each task holds one slice of one
account at a time.
"""

from collections import defaultdict, deque, namedtuple
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

# Row kinds. Rows without a timestamp initialize a slice's state; all others are legs.
CARRIED, CARRIED_USE, SAVINGS = range(3)
USED, ENQUIRE, SEND, RECEIVE, WITHDRAW, DEPOSIT, LEND, REWARD, BLOCK = range(3, 12)
BEQUEATH, INHERIT = range(12, 14)
COUNTERPART_KINDS = {SEND: RECEIVE, RECEIVE: SEND, BEQUEATH: INHERIT, INHERIT: BEQUEATH}
DEBIT_KINDS = {SEND, WITHDRAW}
KINDS_REQUIRING_OPEN_CARD = {*DEBIT_KINDS, RECEIVE, REWARD}

LEG_SCHEMA = (
    "account long, owned boolean, slice int, at long, position long, kind int, card_id long,"
    " balance long, blocked boolean, limit_amount long, amount long,"
    " peer_account long, peer_owned boolean, peer_slice int, closed_in int"
)
Row = namedtuple("Row", LEG_SCHEMA.split()[::2])
Terms = namedtuple("Terms", "earlier_uses window_micros savings_percent")

# Records emitted by a scan: offers to a request's counterparty, a verdict per request, and the
# effect on each card. An effect with a null card_id applies to the whole account.
RECORD_SCHEMAS = {
    "offer": "account long, owned boolean, slice int, position long, kind int, amount long,"
    " wakes boolean",
    "verdict": "position long, willing boolean, agreed boolean, moved long, card_balance long,"
    " card_blocked boolean",
    "effect": "account long, owned boolean, slice int, closed_in int, card_id long, balance long,"
    " change decimal(38), lowest long, highest long, marked boolean, recent array<long>, peak long",
}

_EMPTY_CARRYOVER = Row(*[None] * len(Row._fields))._replace(amount=0, blocked=False)


def clamp_to_int64(value: int) -> int:
    """Clamp to the int64 range. A trial scan may include credits that are later rejected."""
    return max(-(2**63), min(value, 2**63 - 1))


class Balance:
    """A balance that includes an amount ``carried`` over from earlier slices.

    The carryover is an estimate. Any value from ``lowest`` to ``highest`` produces the same
    decisions, so a correction within that range does not require rescanning the slice.
    """

    def __init__(self, balance: int, carried: int) -> None:
        self.balance = self.opening = balance
        self.carried = carried
        self.lowest = -(2**63)
        self.highest = 2**63 - 1

    def reaches(self, threshold: int) -> bool:
        """Return ``balance >= threshold``, narrowing the carryover bounds to preserve the result."""
        required_carryover = self.carried + threshold - self.balance
        if self.balance >= threshold:
            self.lowest = max(self.lowest, required_carryover)
            return True
        self.highest = min(self.highest, required_carryover - 1)
        return False

    def figures(self, final: bool) -> tuple:
        """Return the final balance or, for a trial scan, the net change and carryover bounds."""
        if final:
            return self.balance, None, None, None
        return None, self.balance - self.opening, self.lowest, self.highest


class Card(Balance):
    """A card's state during a scan."""

    def __init__(self, row: Row, balance: int, carried: int, blocked: bool) -> None:
        super().__init__(balance, carried)
        self.id = row.card_id
        self.limit = row.limit_amount
        self.blocked = self.opened_blocked = blocked
        self.written = False

    def add(self, amount: int) -> None:
        """Add ``amount`` to the balance and block the card if it exceeds its limit."""
        self.balance += amount
        self.written = True
        if not self.blocked and self.limit is not None:
            self.blocked = self.reaches(self.limit + 1)


class Account:
    """Scan state for one slice of an account (an owner's cards, or a single unowned card)."""

    def __init__(self, terms: Terms) -> None:
        self.terms = terms
        self.cards: dict[int, Card] = {}
        self.emptied: dict[int, Card] = {}
        self.carried: dict[int, Row] = {}
        self.offers: dict[tuple[int, int], int] = {}
        self.savings: deque[Card] = deque()
        self.carried_uses: dict[int, list[int]] = defaultdict(list)
        self.uses: dict[int, list[int]] = {}
        self.gain = Balance(0, 0)
        self.peak_gain: int | None = None
        self.written_earlier = False
        self.closed_in: int | None = None

    @property
    def written(self) -> bool:
        """Whether any of the account's cards has been updated, which refreshes its cached total."""
        return self.written_earlier or self.peak_gain is not None

    def prepare(self, row: Row) -> None:
        """Load an initialization row: an offer, a savings card or carryover from earlier slices."""
        if row.kind in COUNTERPART_KINDS:
            self.offers[row.position, row.kind] = row.amount
        elif row.kind == SAVINGS:
            self.savings.append(self.card(row))
        elif row.kind == CARRIED_USE:
            self.carried_uses[row.card_id].append(row.amount)
        elif row.card_id is not None:
            self.carried[row.card_id] = row
        else:
            self.gain = Balance(row.amount, row.amount)
            self.written_earlier, self.closed_in = row.blocked, row.closed_in

    def card(self, row: Row) -> Card:
        """Return the state of the row's card, initializing it on first access."""
        card = self.cards.get(row.card_id)
        if card is None:
            card = self.cards[row.card_id] = self.emptied.get(row.card_id) or self.open(
                row
            )
        return card

    def open(self, row: Row) -> Card:
        """Build a card's opening state for this slice. An estate closure resets its balance."""
        carryover = self.carried.get(row.card_id, _EMPTY_CARRYOVER)
        is_closed = self.closed_in is not None
        balance = 0 if is_closed else row.balance
        if carryover.closed_in == self.closed_in:
            balance += carryover.amount
        blocked = row.blocked or carryover.blocked or is_closed
        return Card(row, balance, carryover.amount, blocked)

    def recent_uses(self, card_id: int) -> list[int]:
        """Return the timestamps of a card's most recent transactions."""
        return self.uses.get(card_id) or self.carried_uses.get(card_id, [])

    def use(self, leg: Row) -> bool:
        """Record a transaction on the leg's card and return whether it breaks the velocity rule."""
        timestamps = self.recent_uses(leg.card_id)
        in_window = [ts for ts in timestamps if ts >= leg.at - self.terms.window_micros]
        self.uses[leg.card_id] = [*in_window, leg.at][-self.terms.earlier_uses :]
        return len(in_window) >= self.terms.earlier_uses

    def consider(self, leg: Row) -> int | None:
        """Return the amount this account would accept for the leg, or None if it would not."""
        if leg.kind == BEQUEATH:
            if self.closed_in != leg.slice:
                self.gain.lowest = self.gain.highest = self.gain.carried
            total_balance = (
                leg.balance + self.gain.balance if self.written else leg.amount
            )
            return total_balance if total_balance > 0 else None
        card = self.card(leg)
        if leg.kind in (ENQUIRE, USED) or (
            card.blocked and leg.kind in KINDS_REQUIRING_OPEN_CARD
        ):
            return None
        return (
            leg.amount
            if leg.kind not in DEBIT_KINDS or card.reaches(leg.amount)
            else None
        )

    def announce(self, leg: Row, amount: int | None) -> tuple[tuple, ...]:
        """Return offer records for this account and its counterparty if the offer has changed.

        A missing offer defaults to the requested amount. An offer of 0 is a rejection.
        """
        if leg.peer_account is None:
            return ()
        if leg.kind == BEQUEATH:
            amount = clamp_to_int64(amount or 0)
        offer = leg.position, leg.kind, amount or 0
        if offer[2] == self.offers.get(offer[:2], leg.amount):
            return ()
        peer_key = leg.peer_account, leg.peer_owned, leg.peer_slice
        return (*leg[:3], *offer, False), (*peer_key, *offer, True)

    def conclude(self, leg: Row, amount: int | None) -> bool:
        """Apply the leg if both parties accept, and return whether the counterparty accepts."""
        agreed = leg.kind not in COUNTERPART_KINDS
        if leg.peer_account is not None:
            peer_amount = self.offers.get(
                (leg.position, COUNTERPART_KINDS[leg.kind]), leg.amount
            )
            agreed = peer_amount > 0 or leg.kind == BEQUEATH
            if leg.kind == INHERIT:
                amount = peer_amount
        if leg.kind == USED:
            self.use(leg)
        elif agreed and amount is not None:
            self.post(leg, amount)
        return agreed

    def verdict(self, leg: Row, amount: int | None, agreed: bool) -> tuple:
        """Build the verdict record holding a processed leg's part of the request outcome."""
        has_decision = leg.kind not in (ENQUIRE, INHERIT)
        decision = (
            (amount is not None, agreed, amount) if has_decision else (None, None, None)
        )
        card = self.cards.get(leg.card_id)
        return leg.position, *decision, card and card.balance, card and card.blocked

    def post(self, leg: Row, amount: int) -> None:
        """Apply a leg of an accepted request and any rules it triggers."""
        card = self.cards.get(leg.card_id)
        if leg.kind == BEQUEATH:
            self.close(leg)
        elif leg.kind == BLOCK:
            card.blocked = card.written = True
        else:
            delta = -amount if leg.kind in DEBIT_KINDS else amount
            card.add(delta)
            if (leg.kind in DEBIT_KINDS or leg.kind == DEPOSIT) and self.use(leg):
                card.blocked = True
            if leg.kind == SEND and self.savings:
                self.sweep(card, amount * self.terms.savings_percent // 100)
            if leg.peer_account != leg.account or leg.peer_owned != leg.owned:
                self.gain.balance += delta
        if self.peak_gain is None or self.gain.balance > self.peak_gain:
            self.peak_gain = self.gain.balance

    def sweep(self, sender: Card, amount: int) -> None:
        """Transfer ``amount`` from the sender to the oldest unblocked savings card."""
        while self.savings and self.savings[0].blocked:
            self.savings.popleft()
        if self.savings and self.savings[0] is not sender:
            sender.add(-amount)
            self.savings[0].add(amount)

    def close(self, leg: Row) -> None:
        """Zero out and block every card. Later balance changes are measured from zero."""
        self.closed_in = leg.slice
        self.gain.balance, self.gain.opening = -leg.balance, 0
        for card in self.cards.values():
            card.balance = card.opening = 0
            card.blocked = True
        self.emptied |= self.cards
        self.cards = {}

    def effects(self, as_of: int, final: bool) -> Iterator[tuple]:
        """Yield effect records up to ``as_of``, omitting the fields before ``card_id``.

        ``marked`` means newly blocked for a card, and updated for the account. Only trial scans
        include the ``recent`` transaction timestamps, which the next slice needs.
        """
        cutoff = as_of - self.terms.window_micros
        uses = {} if final else self.uses
        for card_id, card in (self.emptied | self.cards).items():
            if card.written or not final:
                newly_blocked = card.blocked and not card.opened_blocked
                recent = [ts for ts in uses.get(card_id, ()) if ts >= cutoff]
                yield card_id, *card.figures(final), newly_blocked, recent or None, None
        is_updated = self.peak_gain is not None
        if is_updated or not final:
            yield None, *self.gain.figures(final), is_updated, None, (
                self.peak_gain if final else None
            )


def walk(
    rows: Iterable[tuple], terms: Terms, final: bool
) -> Iterator[tuple[str, tuple]]:
    """Scan sorted rows one account slice at a time and yield ``(record name, fields)``.

    Trial scans emit changed offers and the effects for accounts split into slices. The final scan
    emits verdicts and the effects for all updated cards and accounts.
    """
    for slice_key, group in groupby(rows, itemgetter(0, 1, 2)):
        account = Account(terms)
        for leg in map(Row._make, group):
            if leg.at is None:
                account.prepare(leg)
                continue
            amount = account.consider(leg)
            agreed = account.conclude(leg, amount)
            if not final:
                for offer in account.announce(leg, amount):
                    yield "offer", offer
            elif leg.kind not in (RECEIVE, USED):
                yield "verdict", account.verdict(leg, amount, agreed)
        if final or leg.slice:
            for effect in account.effects(leg.at, final):
                yield "effect", (*slice_key, account.closed_in, *effect)
