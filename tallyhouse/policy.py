"""Thresholds and rates for settlement and alerting."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    """Business parameters passed to every rule. The defaults are the bank's standard terms.

    Attributes:
        large_amount: Transactions of at least this amount are flagged and require a one-time
            password (OTP).
        vip_total: Total balance at which a customer permanently becomes a VIP.
        velocity_count: Number of transactions within ``velocity_seconds`` that blocks a card.
        anomaly_history: Number of prior transactions in a card's rolling mean.
        anomaly_factor: Amounts above this multiple of the rolling mean are flagged.
        savings_percent: Percentage of each transfer that is swept to the sender's savings card.
        loan_interest_percent: Flat interest rate on a loan, which is repaid in one installment.
        cashback_percent: Rate of the bank-wide cashback run.
        collection_card_id: ID of the card that receives scheduled payments.
    """

    large_amount: int = 150_000_000
    vip_total: int = 900_000_000
    velocity_count: int = 3
    velocity_seconds: int = 300
    anomaly_history: int = 10
    anomaly_factor: int = 10
    savings_percent: int = 5
    loan_interest_percent: int = 10
    cashback_percent: Decimal = Decimal("1.00")
    collection_card_id: int = 1

    def __post_init__(self) -> None:
        if self.velocity_count < 2:
            raise ValueError("velocity_count must be at least 2")
        if self.anomaly_history < 1 or self.anomaly_factor < 1:
            raise ValueError("anomaly_history and anomaly_factor must be at least 1")
        if (
            min(self.savings_percent, self.loan_interest_percent, self.cashback_percent)
            < 0
        ):
            raise ValueError("percentages must not be negative")

    @property
    def history_depth(self) -> int:
        """Number of prior transactions per card the fraud rules need to evaluate a new one."""
        return max(self.anomaly_history, self.velocity_count - 1)


DEFAULT_POLICY = Policy()
