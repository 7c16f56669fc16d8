"""Sequential reference implementation used as the test oracle for the parallel jobs."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from operator import itemgetter

from tallyhouse import Bank, Policy
from tests.support.tables import to_multiset, read_bank

_LEDGER_SORT_KEY = itemgetter("created_at", "id")
_LEDGER_VALUE_COLUMNS = (
    "from_card_id",
    "to_card_id",
    "amount",
    "status",
    "transaction_type",
    "created_at",
    "is_flagged",
)


class ReferenceBank:
    """In-memory model of an exported bank, updated in place one request at a time."""

    def __init__(self, path: str, policy: Policy = Policy()) -> None:
        self.policy = policy
        self.tables = tables = read_bank(path)
        self.users = {row["id"]: row for row in tables["bank_users"]}
        self.cards = {row["id"]: row for row in tables["cards"]}
        self.ledger = {row["id"]: row for row in tables["card_transactions"]}
        self.next_id = 2**64
        self.vips = {row["user_id"] for row in tables["vip_users"]}
        self.paid = {
            row["transaction_id"]
            for row in tables["audit_logs"]
            if row["message"] == "cashback paid" and row["transaction_id"] is not None
        }
        self.owned = defaultdict(list)
        self.history = defaultdict(list)
        for card in sorted(tables["cards"], key=_LEDGER_SORT_KEY):
            card["balance"] = card["balance"] or 0
            if card["user_id"] is not None:
                self.owned[card["user_id"]].append(card)
        for row in sorted(self.ledger.values(), key=_LEDGER_SORT_KEY):
            self.history[row["from_card_id"]].append(row)
        self.log_count = len(tables["audit_logs"])
        self.earned = Counter()

    def requests(self, feed: str, **filters: object) -> list[dict]:
        """Return the feed's matching rows, deduplicated by seq and sorted by time, then seq."""
        rows = {
            row["seq"]: row
            for row in self.tables[feed]
            if filters.items() <= row.items()
        }
        return sorted(rows.values(), key=itemgetter("requested_at", "seq"))

    def outcome(
        self, request: dict, card: dict | None, reason: str | None, **extra
    ) -> dict:
        state = (
            dict(card_balance=card["balance"], card_blocked=card["is_blocked"])
            if card
            else {}
        )
        return dict(
            seq=request["seq"], accepted=reason is None, reason=reason, **state, **extra
        )

    def check_limits(self, *cards: dict) -> None:
        for card in cards:
            if (
                card["limit_amount"] is not None
                and card["balance"] > card["limit_amount"]
            ):
                card["is_blocked"] = True

    def refresh(self, *user_ids: int | None) -> None:
        for user in filter(None, map(self.users.get, user_ids)):
            user["total_balance"] = sum(
                card["balance"] for card in self.owned[user["id"]]
            )
            if user["total_balance"] >= self.policy.vip_total:
                user["is_vip"] = True
                self.vips.add(user["id"])

    def credit(self, card: dict, amount: int) -> None:
        card["balance"] += amount
        self.check_limits(card)
        self.refresh(card["user_id"])

    def write_ledger(self, request: dict, card: dict, receiver_id: int | None) -> None:
        policy = self.policy
        now = request["requested_at"]
        amount = request["amount"]
        history = self.history[card["id"]]
        time_key = itemgetter("created_at")
        end = bisect_right(history, now, key=time_key)
        start = bisect_left(
            history, now - timedelta(seconds=policy.velocity_seconds), key=time_key
        )
        recent_amounts = [
            row["amount"] for row in history[max(0, end - policy.anomaly_history) : end]
        ]
        non_null_amounts = [value for value in recent_amounts if value is not None]
        mean = (
            int(Fraction(sum(non_null_amounts), len(non_null_amounts)))
            if non_null_amounts
            else 0
        )
        is_anomalous = mean > 0 and amount > policy.anomaly_factor * mean
        self.log_count += is_anomalous
        if amount >= policy.large_amount:
            self.tables["fraud_cases"].append(
                dict(user_id=card["user_id"], status="pending")
            )
        if end - start + 1 >= policy.velocity_count:
            card["is_blocked"] = True
            self.tables["fraud_cases"].append(
                dict(user_id=card["user_id"], status="blocked")
            )
        self.next_id += 1
        self.ledger[self.next_id] = row = dict(
            id=self.next_id,
            from_card_id=card["id"],
            to_card_id=receiver_id,
            amount=amount,
            status="success",
            transaction_type=request["op_type"],
            created_at=now,
            is_flagged=is_anomalous or amount >= policy.large_amount,
        )
        insort(history, row, key=_LEDGER_SORT_KEY)

    def transfer(self, request: dict, verify_code: bool = False) -> dict:
        sender, receiver = map(
            self.cards.get, (request["from_card_id"], request["to_card_id"])
        )
        amount, reason = request["amount"] or 0, None
        if (
            verify_code
            and amount >= self.policy.large_amount
            and (
                request["otp_code"] is None
                or request["otp_code"] != request["expected_otp"]
            )
        ):
            reason = "invalid_otp"
        elif (
            request["to_card_id"] is not None
            and request["from_card_id"] == request["to_card_id"]
        ):
            reason = "same_card"
        elif amount <= 0:
            reason = "invalid_amount"
        elif sender is None:
            reason = "unknown_card"
        elif sender["is_blocked"] or sender["balance"] < amount:
            reason = "blocked_or_insufficient"
        elif receiver is None or receiver["is_blocked"]:
            reason = "receiver_unavailable"
        else:
            self.move(sender, receiver, amount)
            self.write_ledger(request, sender, receiver["id"])
            for card in self.owned[sender["user_id"]]:
                if card["card_type"] == "savings" and not card["is_blocked"]:
                    self.move(sender, card, amount * self.policy.savings_percent // 100)
                    break
            self.refresh(sender["user_id"], receiver["user_id"])
        return self.outcome(request, sender, reason)

    def move(self, sender: dict, receiver: dict, amount: int) -> None:
        sender["balance"] -= amount
        receiver["balance"] += amount
        self.check_limits(sender, receiver)

    def atm(self, request: dict) -> dict:
        card = self.cards.get(request["from_card_id"])
        amount = request["amount"] or 0
        is_withdrawal = request["op_type"] == "withdrawal"
        reason = None
        if amount <= 0:
            reason = "invalid_amount"
        elif request["op_type"] not in ("withdrawal", "deposit"):
            reason = "invalid_type"
        elif card is None:
            reason = "unknown_card"
        elif is_withdrawal and (card["is_blocked"] or card["balance"] < amount):
            reason = "blocked_or_insufficient"
        else:
            self.credit(card, -amount if is_withdrawal else amount)
            self.write_ledger(request, card, None)
        return self.outcome(request, card, reason)

    def money(self, request: dict, verify_code: bool = False) -> dict:
        is_transfer = request["op_type"] == "transfer"
        return self.transfer(request, verify_code) if is_transfer else self.atm(request)

    def collect(self, as_of: datetime) -> list[dict]:
        outcomes = []
        collection_card_id = self.policy.collection_card_id
        for payment in sorted(self.tables["scheduled_payments"], key=itemgetter("id")):
            if payment["status"] == "pending" and payment["payment_date"] <= as_of:
                card_ids = dict(
                    from_card_id=payment["card_id"], to_card_id=collection_card_id
                )
                request = dict(
                    seq=payment["id"],
                    requested_at=as_of,
                    op_type="transfer",
                    **card_ids,
                )
                outcome = self.transfer(request | dict(amount=payment["amount"]))
                payment["status"] = "completed" if outcome["accepted"] else "failed"
                outcomes.append(outcome | dict(status=payment["status"]))
        return outcomes

    def cashback(self, request: dict) -> dict:
        row = self.ledger.get(request["transaction_id"])
        pct = request["pct"]
        card = row and self.cards.get(row["from_card_id"])
        credit = 0
        reason = None
        if pct is None or pct < 0:
            reason = "invalid_amount"
        elif request["transaction_id"] in self.paid:
            reason = "already_paid"
        elif not card or card["is_blocked"] or row["status"] != "success":
            reason = "not_eligible"
        elif row["amount"] is None or row["amount"] < 0:
            reason = "not_eligible"
        else:
            credit = int(row["amount"] * Fraction(pct) / 100)
            self.credit(card, credit)
            self.paid.add(row["id"])
            self.earned[card["id"]] += credit
            self.log_count += 1
        return self.outcome(request, card, reason, credit=credit)

    def cashback_run(self, pct: Decimal = Decimal(1)) -> list[dict]:
        return [
            self.cashback(
                dict(seq=transaction_id, transaction_id=transaction_id, pct=pct)
            )
            | dict(card_id=row["from_card_id"])
            for transaction_id, row in sorted(self.ledger.items())
            if row["status"] == "success" and row["is_flagged"] is False
        ]

    def owned_card(self, request: dict) -> tuple[dict | None, bool]:
        card = self.cards.get(request["card_id"])
        user_id = request["user_id"]
        return (
            card,
            card is not None and user_id is not None and card["user_id"] == user_id,
        )

    def block(self, request: dict) -> dict:
        card, is_owner = self.owned_card(request)
        self.tables["blocked_users"].append(
            request | dict(blocked_at=request["requested_at"])
        )
        self.log_count += 1
        if is_owner:
            card["is_blocked"] = True
            self.refresh(card["user_id"])
        return self.outcome(request, card, None if is_owner else "not_owner")

    def loan(self, request: dict) -> dict:
        (card, is_owner), amount = self.owned_card(request), request["amount"] or 0
        reason = "invalid_amount" if amount <= 0 else None if is_owner else "not_owner"
        if reason is None:
            self.credit(card, amount)
            amount_due = amount * (100 + self.policy.loan_interest_percent) // 100
            self.next_id += 1
            repayment = dict(
                id=self.next_id,
                amount=amount_due,
                status="pending",
                payment_date=datetime.max,
            )
            self.tables["scheduled_payments"].append(request | repayment)
            self.log_count += 1
        return self.outcome(request, card, reason)

    def estate(self, request: dict) -> dict:
        deceased = self.users.get(request["user_id"])
        heir_card = self.cards.get(request["card_id"])
        estate_balance = (deceased and deceased["total_balance"]) or 0
        if estate_balance <= 0:
            return self.outcome(request, heir_card, "no_wealth", credit=0)
        if heir_card is None or heir_card["user_id"] == deceased["id"]:
            return self.outcome(request, heir_card, "invalid_heir", credit=0)
        self.credit(heir_card, estate_balance)
        for card in self.owned[deceased["id"]]:
            card.update(balance=0, is_blocked=True)
        deceased.update(status="blocked", total_balance=0)
        self.tables["blocked_users"].append(
            request | dict(blocked_at=request["requested_at"])
        )
        self.log_count += 1
        return self.outcome(request, heir_card, None, credit=estate_balance)

    def status(self, request: dict) -> dict:
        row = self.ledger.get(request["transaction_id"])
        if row:
            row["status"] = request["new_status"]
            self.log_count += 1
        return self.outcome(request, None, None if row else "unknown_transaction")

    def replay(
        self, since: datetime = datetime.min, until: datetime = datetime.max
    ) -> list[dict]:
        handlers = dict(
            block=self.block,
            loan=self.loan,
            estate=self.estate,
            cashback=self.cashback,
            status=self.status,
        )
        all_requests = [
            *self.requests("money_requests"),
            *self.requests("service_requests"),
        ]
        period_requests = [
            request
            for request in all_requests
            if since <= request["requested_at"] < until
        ]
        outcomes = []
        for request in sorted(period_requests, key=itemgetter("requested_at")):
            if "op_type" in request:
                outcomes.append(self.money(request) | dict(feed="money"))
            elif handler := handlers.get(request["request_type"]):
                outcomes.append(handler(request) | dict(feed="service"))
            else:
                outcomes.append(
                    self.outcome(request, None, "invalid_type", feed="service")
                )
        return outcomes

    def assert_same_as(self, bank: Bank) -> None:
        """Assert that the snapshot matches this model, ignoring generated IDs and message text."""
        columns_by_table = {
            "bank_users": ("id", "name", "status", "is_vip", "total_balance"),
            "scheduled_payments": ("user_id", "card_id", "amount", "status"),
            "fraud_cases": ("user_id", "status"),
            "blocked_users": ("user_id", "blocked_at"),
        }
        assert to_multiset(bank.cards.fillna(0, ["balance"])) == to_multiset(
            self.tables["cards"]
        )
        assert to_multiset(bank.ledger, *_LEDGER_VALUE_COLUMNS) == to_multiset(
            self.ledger.values(), *_LEDGER_VALUE_COLUMNS
        )
        for table, columns in columns_by_table.items():
            assert to_multiset(bank[table], *columns) == to_multiset(
                self.tables[table], *columns
            ), table
        assert to_multiset(bank["vip_users"], "user_id") == {
            (user_id,): 1 for user_id in self.vips
        }
        assert bank["audit_logs"].count() == self.log_count
        for table in (bank.ledger, bank.payments):
            assert set(to_multiset(table, "id").values()) <= {1}
