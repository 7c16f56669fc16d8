"""Read the bank's tables and publish updated tables as snapshots."""
