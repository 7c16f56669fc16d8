"""Generate a small random bank dataset with a high proportion of edge cases.

All data is synthetic, including contact details and one-time codes. It covers nulls, ties,
duplicate rows, orphaned foreign keys, 64-bit IDs and boundary values for every threshold. Keys are
skewed: one card, one user and one transaction each get about a third of their table's references.
"""

import random
from datetime import datetime
from decimal import Decimal

from tests.support.tables import at

MILLION = 1_000_000
UNKNOWN_ID = 987_654
HUGE_ID = 2**62 + 1

_AMOUNTS = (1, 19, 199, 1_000, 15 * MILLION, 45 * MILLION, 50 * MILLION, 80 * MILLION)
_EDGE_CASE_AMOUNTS = (None, 0, -5, 150 * MILLION - 1, 150 * MILLION, 700 * MILLION)
_BALANCES = (
    0,
    100,
    60 * MILLION,
    140 * MILLION,
    150 * MILLION,
    400 * MILLION,
    850 * MILLION,
)
_PHONES = (
    "998",
    "",
    "n/a",
    "56-78",
    "+998 (00) 123-45-67",
    "8 00 123 45 67",
    "９９８００１",
)
_EMAILS = (
    "",
    "  ",
    " A@bank.example ",
    "a@bank.example",
    "Ä@bank.example",
    "ä@bank.example",
)
_TEXTS = ("velocity", "Zebra", "étoile", "\U0001f4b3", "～", "two\nlines, 'quoted'", "")


class EdgeCaseBankGenerator:
    """Generate the twelve input tables from a random seed."""

    def __init__(self, seed: int, n_customers: int = 30) -> None:
        self.random = random.Random(seed)
        self.scale = n_customers
        self.user_ids = [*range(1, n_customers), HUGE_ID]
        self.card_ids = [*range(1, 3 * n_customers), -7, HUGE_ID + 2]
        self.entry_ids = self.random.sample(
            range(-20, 100 * n_customers), 30 * n_customers
        )

    def pick(self, default: object, *edge_cases: object) -> object:
        return (
            self.random.choice(edge_cases) if self.random.random() < 0.12 else default
        )

    def one_of(self, *options: object) -> object:
        return self.random.choice(options)

    def pointer(self, ids: list[int], nullable: bool = True) -> int | None:
        valid_id = ids[1] if self.random.random() < 0.3 else self.random.choice(ids)
        return self.pick(
            valid_id, valid_id, UNKNOWN_ID, None if nullable else UNKNOWN_ID
        )

    def amount(self) -> int | None:
        return self.pick(self.one_of(*_AMOUNTS), *_EDGE_CASE_AMOUNTS)

    def past(self) -> datetime:
        day_offset = self.one_of(0, 0, 0, -1, -1, -7, -31, -70, -130)
        jitter = self.pick(0, 1e-6, -1e-6)
        return at(150 * self.random.randint(-60, 8) + jitter, days=day_offset)

    def soon(self) -> datetime:
        return at(150 * self.random.randint(0, 570) + self.pick(0, 1e-6))

    def repeated(self, rows: list[dict]) -> list[dict]:
        return [*rows, *self.random.choices(rows, k=len(rows) // 10)]

    def card_fields(self) -> dict:
        return dict(
            user_id=self.pointer(self.user_ids),
            card_number=self.pick(f"{self.random.randrange(10**9):016d}", None),
            balance=self.pick(self.one_of(*_BALANCES), None, -30, -200 * MILLION),
            is_blocked=self.pick(False, True, False),
            created_at=at(days=-self.random.randint(200, 203)),
            card_type=self.pick(
                self.one_of("debit", "credit", "savings"), None, "Savings"
            ),
            limit_amount=self.pick(self.one_of(150, 450, 2_000, 9_000) * MILLION, None),
        )

    def tables(self) -> dict[str, list[dict]]:
        scale = self.scale
        cards = [dict(id=card_id, **self.card_fields()) for card_id in self.card_ids]
        cards[0] |= dict(is_blocked=False, balance=0, limit_amount=40 * scale * MILLION)
        cards[1] |= dict(
            is_blocked=False, balance=900 * MILLION, limit_amount=2_000 * MILLION
        )
        return dict(
            bank_users=[self.user(user_id) for user_id in self.user_ids],
            cards=cards,
            card_transactions=[self.entry(entry_id) for entry_id in self.entry_ids],
            scheduled_payments=[self.payment(n) for n in self.shuffled(8 * scale)],
            fraud_cases=self.repeated([self.case() for _ in range(3 * scale)]),
            blocked_users=self.repeated([self.block_event() for _ in range(scale)]),
            vip_users=[
                dict(user_id=n, reason="founder")
                for n in [*self.user_ids[::7], UNKNOWN_ID]
            ],
            audit_logs=self.repeated([self.log() for _ in range(8 * scale)]),
            money_requests=self.repeated(
                [self.call(n) for n in self.shuffled(10 * scale)]
            ),
            service_requests=self.repeated(
                [self.service(n) for n in self.shuffled(10 * scale)]
            ),
            card_changes=self.repeated(
                [self.change(n) for n in self.shuffled(6 * scale)]
            ),
            signups=self.repeated([self.signup(n) for n in self.shuffled(2 * scale)]),
        )

    def shuffled(self, count: int) -> list[int]:
        return self.random.sample(range(-5, 2 * count), count)

    def contact(self) -> tuple[str | None, str | None]:
        phone = f"99800{self.random.randrange(2 * self.scale):07d}"
        email = f"p{self.random.randrange(3 * self.scale)}@bank.example"
        return (
            self.one_of(phone, phone, self.one_of(None, *_PHONES)),
            self.one_of(email, email, self.one_of(None, *_EMAILS)),
        )

    def user(self, user_id: int) -> dict:
        phone, email = self.contact()
        return dict(
            id=user_id,
            name=self.pick(f"Имя {user_id % 9}", None, "", " padded "),
            phone_number=phone,
            email=email,
            created_at=at(days=-self.one_of(10, 200, 230)),
            last_active_at=self.pick(
                at(days=-self.one_of(-1, 19, 20, 60, 61), hours=11), None
            ),
            status=self.pick(
                self.one_of("active", "active", "blocked"), None, "Active"
            ),
            is_vip=self.pick(self.one_of(False, False, True), None),
            total_balance=self.pick(self.one_of(*_BALANCES, 900 * MILLION), None, -4),
        )

    def entry(self, entry_id: int) -> dict:
        card_pool = self.one_of(self.card_ids, self.card_ids[:8])
        transaction_type = self.one_of(
            "transfer", "transfer", "transfer", "withdrawal", "deposit"
        )
        return dict(
            id=entry_id,
            from_card_id=self.pointer(card_pool),
            to_card_id=(
                self.pointer(card_pool)
                if transaction_type == "transfer"
                else self.pick(None, 1)
            ),
            amount=self.amount(),
            status=self.pick("success", "failed", "pending", "SUCCESS", None),
            transaction_type=self.pick(
                transaction_type, transaction_type, "Deposit", None
            ),
            created_at=self.past(),
            is_flagged=entry_id == self.entry_ids[1]
            or self.pick(self.random.random() < 0.2, None),
        )

    def payment(self, payment_id: int) -> dict:
        day_offset = self.one_of(-91, -90, -61, -60, -31, -30, -1, 0, 0, 7)
        return dict(
            id=payment_id,
            user_id=self.pointer(self.user_ids),
            card_id=self.pointer(self.card_ids),
            amount=self.amount(),
            payment_date=at(self.pick(0, 1), days=day_offset),
            status=self.pick(
                self.one_of("pending", "pending", "completed", "failed"), "Pending"
            ),
            created_at=self.pick(at(days=day_offset - 3), None),
        )

    def case(self) -> dict:
        return dict(
            transaction_id=self.pointer(self.entry_ids, nullable=False),
            user_id=self.pointer(self.user_ids),
            reason=self.one_of(*_TEXTS),
            status=self.pick("pending", "blocked", "blocked", "Blocked"),
        )

    def block_event(self) -> dict:
        reason = self.pick("card lost", None)
        return dict(
            user_id=self.pointer(self.user_ids), reason=reason, blocked_at=self.past()
        )

    def log(self) -> dict:
        unknown_entry_id = max(self.entry_ids) + self.random.randint(1, 20)
        return dict(
            transaction_id=self.pick(
                self.pointer(self.entry_ids[1:]), unknown_entry_id
            ),
            message=self.one_of(
                "cashback paid", self.one_of(None, "Cashback paid", *_TEXTS)
            ),
            created_at=self.pick(at(days=-self.random.randint(0, 2)), None),
        )

    def call(self, seq: int) -> dict:
        op_type = self.one_of(
            "transfer", "transfer", "transfer", "withdrawal", "deposit"
        )
        return dict(
            seq=seq,
            requested_at=self.pick(self.soon(), at(0), at(150)),
            op_type=self.pick(op_type, op_type, "loan", " withdrawal", None),
            from_card_id=self.pointer(self.card_ids[1:]),
            to_card_id=self.pointer(self.card_ids),
            amount=self.amount(),
            otp_code=self.one_of(None, 1, 1, 2),
            expected_otp=self.pick(1, None),
        )

    def service(self, seq: int) -> dict:
        request_types = (
            "loan",
            "loan",
            "estate",
            "cashback",
            "cashback",
            "cashback",
            "status",
            "status",
        )
        return dict(
            seq=seq,
            requested_at=self.pick(self.soon(), at(0), at(150)),
            request_type=self.pick(
                self.one_of(*request_types), "block", "block", "Block"
            ),
            user_id=self.pointer(self.user_ids),
            card_id=self.pointer(self.card_ids),
            transaction_id=self.pointer(self.entry_ids[: 3 * self.scale]),
            amount=self.amount(),
            pct=self.pick(
                Decimal(self.one_of("0", "1.00", "2.75", "99.99")), None, Decimal(-1)
            ),
            reason=self.one_of(None, *_TEXTS),
            new_status=self.one_of("success", "failed", "SUCCESS", None),
        )

    def change(self, seq: int) -> dict:
        is_delete = self.pick(False, True)
        fields = self.card_fields() | dict(is_blocked=self.pick(False, True, None))
        return dict(
            seq=seq,
            changed_at=self.pick(self.soon(), at(0), at(days=-500)),
            card_id=self.pointer(self.card_ids, nullable=False),
            is_delete=is_delete,
            **(self.pick({}, fields) if is_delete else fields),
        )

    def signup(self, signup_id: int) -> dict:
        phone, email = self.contact()
        cards = [
            self.pick(self.card_fields(), None)
            for _ in range(self.random.randint(0, 3))
        ]
        return dict(
            signup_id=signup_id,
            submitted_at=at(days=-self.random.randint(1, 4)),
            name=self.pick("New Person", None, ""),
            raw_phone=phone,
            email=email,
            new_cards=self.pick(cards, None),
        )
