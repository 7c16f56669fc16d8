"""Business logic: DataFrame transformations and functions that compute changes to bank state."""
