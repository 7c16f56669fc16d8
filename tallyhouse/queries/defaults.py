"""Default as-of timestamp, random seed and shared SQL for the predefined queries."""

from datetime import datetime

DEFAULT_AS_OF = datetime(2024, 1, 31, 12)
DEFAULT_SEED = 42

CLOCK_SQL = f"TIMESTAMP '{DEFAULT_AS_OF}'"

FLOWS_SQL = """
SELECT * FROM card_transactions
WHERE status = 'success' AND transaction_type = 'transfer'
  AND amount > 0 AND from_card_id <> to_card_id
"""
