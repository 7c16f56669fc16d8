"""Settlement, fraud rules and reporting for a retail bank, built on PySpark."""

from tallyhouse.policy import Policy
from tallyhouse.sources.bank import Bank, Changes
from tallyhouse.sources.run import Run

__all__ = ["Bank", "Changes", "Policy", "Run"]
