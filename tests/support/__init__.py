"""Test helpers: small bank datasets and row-by-row reference implementations."""
