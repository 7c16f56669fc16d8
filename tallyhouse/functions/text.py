"""Normalization of phone numbers and email addresses."""

from string import ascii_lowercase, ascii_uppercase

# A normalized phone number is the country code followed by the subscriber number.
COUNTRY_CODE = "998"
SUBSCRIBER_DIGITS = 9
PHONE_DIGITS = len(COUNTRY_CODE) + SUBSCRIBER_DIGITS


def quoted(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def clean_phone(phone: str) -> str:
    """Normalize to ASCII digits prefixed with the country code. Short numbers are not padded."""
    digits = f"regexp_replace({phone}, '[^0-9]+', '')"
    return (
        f"IF(startswith({digits}, '{COUNTRY_CODE}'), left({digits}, {PHONE_DIGITS}),"
        f" concat('{COUNTRY_CODE}', right({digits}, {SUBSCRIBER_DIGITS})))"
    )


def clean_email(email: str) -> str:
    """Trim surrounding spaces from an email address and lowercase its ASCII letters only."""
    return f"translate(trim({email}), '{ascii_uppercase}', '{ascii_lowercase}')"
