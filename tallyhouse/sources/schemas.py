"""Declared table schemas. Monetary amounts are whole units, and timestamps have no time zone."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = MONEY = COUNT = LongType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_CARD_FIELDS = dict(
    user_id=ID,
    card_number=TEXT,
    balance=MONEY,
    is_blocked=FLAG,
    created_at=TIME,
    card_type=TEXT,
    limit_amount=MONEY,
)

# Core bank tables.
STORED_SCHEMAS = {
    "bank_users": _build_schema(
        id=ID,
        name=TEXT,
        phone_number=TEXT,
        email=TEXT,
        created_at=TIME,
        last_active_at=TIME,
        status=TEXT,
        is_vip=FLAG,
        total_balance=MONEY,
    ),
    "cards": _build_schema(id=ID, **_CARD_FIELDS),
    "card_transactions": _build_schema(
        id=ID,
        from_card_id=ID,
        to_card_id=ID,
        amount=MONEY,
        status=TEXT,
        transaction_type=TEXT,
        created_at=TIME,
        is_flagged=FLAG,
    ),
    "scheduled_payments": _build_schema(
        id=ID,
        user_id=ID,
        card_id=ID,
        amount=MONEY,
        payment_date=TIME,
        status=TEXT,
        created_at=TIME,
    ),
    "fraud_cases": _build_schema(
        transaction_id=ID, user_id=ID, reason=TEXT, status=TEXT
    ),
    "blocked_users": _build_schema(user_id=ID, reason=TEXT, blocked_at=TIME),
    "vip_users": _build_schema(user_id=ID, reason=TEXT),
    "audit_logs": _build_schema(transaction_id=ID, message=TEXT, created_at=TIME),
}

# Input feeds. The first column is the deduplication key: rows that share it are redeliveries.
FEED_SCHEMAS = {
    "money_requests": _build_schema(
        seq=ID,
        requested_at=TIME,
        op_type=TEXT,
        from_card_id=ID,
        to_card_id=ID,
        amount=MONEY,
        otp_code=IntegerType(),
        expected_otp=IntegerType(),
    ),
    "service_requests": _build_schema(
        seq=ID,
        requested_at=TIME,
        request_type=TEXT,
        user_id=ID,
        card_id=ID,
        transaction_id=ID,
        amount=MONEY,
        pct=DecimalType(4, 2),
        reason=TEXT,
        new_status=TEXT,
    ),
    "card_changes": _build_schema(
        seq=ID, changed_at=TIME, card_id=ID, is_delete=FLAG, **_CARD_FIELDS
    ),
    "signups": _build_schema(
        signup_id=ID,
        submitted_at=TIME,
        name=TEXT,
        raw_phone=TEXT,
        email=TEXT,
        new_cards=ArrayType(
            _build_schema(
                card_number=TEXT, card_type=TEXT, balance=MONEY, limit_amount=MONEY
            )
        ),
    ),
}

# Job output tables. A request with a recorded outcome is never reprocessed.
OUTPUT_SCHEMAS = {
    "reports": _build_schema(
        report_type=TEXT,
        total_amount=MONEY,
        total_transactions=COUNT,
        flagged_transactions=COUNT,
        created_at=TIME,
    ),
    "money_outcomes": _build_schema(
        seq=ID,
        requested_at=TIME,
        action=TEXT,
        card_id=ID,
        to_card_id=ID,
        amount=MONEY,
        accepted=FLAG,
        reason=TEXT,
        transaction_id=ID,
        card_balance=MONEY,
        card_blocked=FLAG,
    ),
    "payment_outcomes": _build_schema(
        payment_id=ID,
        requested_at=TIME,
        status=TEXT,
        reason=TEXT,
        card_id=ID,
        amount=MONEY,
        transaction_id=ID,
        card_balance=MONEY,
    ),
    "cashback_outcomes": _build_schema(
        transaction_id=ID,
        card_id=ID,
        reason=TEXT,
        credit=MONEY,
        card_balance=MONEY,
        card_blocked=FLAG,
        owner_id=ID,
    ),
    "service_outcomes": _build_schema(
        seq=ID,
        requested_at=TIME,
        action=TEXT,
        accepted=FLAG,
        reason=TEXT,
        user_id=ID,
        card_id=ID,
        transaction_id=ID,
        credit=MONEY,
        card_balance=MONEY,
        card_blocked=FLAG,
        repayment=MONEY,
        due_at=TIME,
        old_status=TEXT,
        new_status=TEXT,
        is_final=FLAG,
    ),
    "signup_outcomes": _build_schema(
        signup_id=ID,
        email=TEXT,
        phone_number=TEXT,
        reason=TEXT,
        user_id=ID,
        total_cards=COUNT,
        blocked_cards=COUNT,
        total_balance=MONEY,
        is_vip=FLAG,
    ),
    "applied_card_changes": _build_schema(seq=ID, changed_at=TIME),
    "late_arrivals": _build_schema(feed=TEXT, seq=ID, at=TIME, arrived_after=TIME),
}

LEDGER = "card_transactions"

# Lookback history for the fraud rules: each card's last few ledger rows before a cutoff date,
# plus all rows since.
TAILS = "card_tails"
_TAIL_SCHEMAS = {
    TAILS: _build_schema(id=ID, from_card_id=ID, amount=MONEY, created_at=TIME)
}

# Maps each archivable table to the archive table for its old rows.
ARCHIVE_TABLES = {
    table: f"archived_{table}" for table in (LEDGER, "fraud_cases", "audit_logs")
}


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table that stores rejected rows and their ``verdict``."""
    return f"quarantined_{table}"


QUARANTINE_SCHEMAS = {
    quarantine_table_name(table): StructType([*schema, StructField("verdict", TEXT)])
    for table, schema in (STORED_SCHEMAS | FEED_SCHEMAS).items()
}

SCHEMAS = (
    STORED_SCHEMAS | FEED_SCHEMAS | OUTPUT_SCHEMAS | QUARANTINE_SCHEMAS | _TAIL_SCHEMAS
)
SCHEMAS |= {archive: STORED_SCHEMAS[table] for table, archive in ARCHIVE_TABLES.items()}

# Tables partitioned by the date of ``created_at``, and the name of their partition column.
DAY_PARTITIONED_TABLES = (LEDGER, ARCHIVE_TABLES[LEDGER])
LEDGER_PARTITION_COLUMN = "created_on"

# Maps each feed to the table that records its processed rows.
OUTCOME_TABLES = {
    "money_requests": "money_outcomes",
    "service_requests": "service_outcomes",
    "card_changes": "applied_card_changes",
    "signups": "signup_outcomes",
}

# Maps each table with an ``id`` to the foreign key columns that reference it.
FOREIGN_KEY_COLUMNS = {
    "bank_users": ("user_id",),
    "cards": ("card_id", "from_card_id", "to_card_id"),
    "card_transactions": ("transaction_id",),
    "scheduled_payments": (),
}


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise :class:`SchemaError` listing any declared columns that are missing or mistyped."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
