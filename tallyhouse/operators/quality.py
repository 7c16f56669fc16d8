"""Data quality checks that run on exported rows before loading."""

from pyspark.sql import DataFrame

from tallyhouse.operators.settlement.screening import IS_INVALID_AMOUNT
from tallyhouse.sources.bank import Bank
from tallyhouse.sources.schemas import FOREIGN_KEY_COLUMNS, STORED_SCHEMAS

LOADED = "loaded"

# Verdict for a foreign key violation, keyed by referenced table, in order of precedence.
_FOREIGN_KEY_VERDICTS = {
    "bank_users": "unknown_user",
    "cards": "unknown_card",
    "card_transactions": "unknown_transaction",
}


def with_verdicts(bank: Bank, table: str) -> DataFrame:
    """Add a ``verdict`` column holding each row's first failed check, or ``loaded`` if all pass.

    Foreign keys are checked against the raw tables, so rejections do not cascade to child rows.
    """
    columns = STORED_SCHEMAS[table].names
    df, verdict_exprs = bank[table], []
    for parent_table, verdict in _FOREIGN_KEY_VERDICTS.items():
        for foreign_key in (
            column for column in FOREIGN_KEY_COLUMNS[parent_table] if column in columns
        ):
            parent_ids = bank[parent_table].selectExpr(
                f"id AS {foreign_key}", f"true AS found_{foreign_key}"
            )
            df = df.join(parent_ids, foreign_key, "left")
            is_orphan = f"{foreign_key} IS NOT NULL AND found_{foreign_key} IS NULL"
            verdict_exprs.append(f"IF({is_orphan}, '{verdict}', NULL)")
    if "amount" in columns:
        verdict_exprs.append(f"IF({IS_INVALID_AMOUNT}, 'invalid_amount', NULL)")
    verdict_exprs.append(f"'{LOADED}'")
    return df.selectExpr(*columns, f"coalesce({', '.join(verdict_exprs)}) AS verdict")
