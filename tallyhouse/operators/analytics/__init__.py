"""Read-only analyses of customers, debts, turnover and suspicious activity."""
